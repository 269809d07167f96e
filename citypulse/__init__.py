"""citypulse: city sensor telemetry analytics on Spark.

The package turns JSON device events into a date-partitioned table of readings
and answers operational questions about them. Everything is a plain
``DataFrame -> DataFrame`` function so the same logic serves batch jobs and
Structured Streaming queries:

* ``functions``  column helpers: JSON parsing, time parsing, periods, rounding
* ``sources``    readers and writers of the raw zone and the processed table
* ``operators``  ingest, refine, analytics, anomalies, monitoring and alarms
* ``streaming``  the continuous forms of ingest, refine and monitoring
* ``plans``      runnable jobs that read a folder of tables and run an operator
"""

__version__ = "0.1.0"
