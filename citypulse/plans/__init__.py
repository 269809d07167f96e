"""Runnable jobs: each reads the tables under a folder and runs one operator.

Every job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` (see ``citypulse.sources.tables``) and returns a DataFrame.
Reporting defaults (``AS_OF`` and friends) are the operators' parameters for the
reporting period of the shipped tables; call the operators directly to change them.
"""
