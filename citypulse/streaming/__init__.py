"""Structured Streaming forms of ingest, refine and monitoring.

Sources are folders of files read with ``readStream`` and a declared schema;
sinks are exactly-once: Spark's file sinks (a metadata log of committed
files) or ``foreachBatch`` writers that overwrite a per-batch folder, so a
replayed batch replaces its own output instead of adding to it. Every query
keeps its progress in a checkpoint folder and resumes from it after a stop.
"""
