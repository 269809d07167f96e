"""Incremental refine: new raw files are refined and appended to the processed table.

The raw zone is read as a stream of text files (the file source's log records
which files were processed, so a rerun or a restart never takes a file twice).
Each micro-batch is refined and appended to its event-date partitions of the
existing table; existing rows are never rewritten or deduplicated. A batch is
written to a folder of its own first and its files are then moved, so a batch
that is replayed after a stop at any point appends its rows once.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import refine
from citypulse.schemas import PARTITION_COLUMNS
from citypulse.sources import lake
from citypulse.streaming.runner import per_batch

log = logging.getLogger(__name__)


def raw_file_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files under ``raw_root/year=/month=/day=`` as a stream."""
    partitions = ", ".join(f"{c} string" for c in PARTITION_COLUMNS)
    reader = spark.readStream.schema(f"value string, {partitions}").option("basePath", raw_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(raw_root).select(F.col("value").alias("line"), *PARTITION_COLUMNS)


def refine_incremental(
    spark: SparkSession,
    raw_root: str,
    processed_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    events_path: str | None = None,
) -> list[dict[str, int]]:
    """Run the hourly incremental refine once over every raw file not seen before.

    With ``events_path``, the events as sent are kept there too, by arrival day. Returns
    the quality counts of each micro-batch (also logged).
    """
    name = "refine-" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    if any(q.name == name for q in spark.streams.active):
        raise RuntimeError(f"an incremental refine on {checkpoint} is already running")
    reports: list[dict[str, int]] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            counts = refine.QualityCounts()
            lake.write_processed(refine.refine(batch, counts), folder, mode="overwrite")
            report = counts.report()
            reports.append(report)
            log.info("refine batch %s: %s", batch_id, report)

        def write_events(folder: str) -> None:
            events = refine.raw_table_scan(batch).hint("rebalance", *PARTITION_COLUMNS)
            events.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(folder)

        lake.append_once(spark, write, f"{checkpoint}/staged/{batch_id}", processed_path)
        if events_path:
            lake.append_once(spark, write_events, f"{checkpoint}/staged_events/{batch_id}", events_path)

    per_batch(
        raw_file_stream(spark, raw_root, max_files_per_trigger), handle, f"{checkpoint}/stream", name=name
    )
    return reports
