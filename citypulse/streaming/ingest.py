"""Continuous ingest: request validation and publishing, and landing stream records.

* ``ingest_requests``  replies per request; accepted events published to the
  event stream keyed by device, rejected requests kept in a quarantine.
* ``land_raw``         stream records decoded, deduplicated by sequence number,
  stamped and appended as JSON lines under arrival-date folders of the raw zone;
  undecodable records are quarantined with a reason; a landing log records every
  record with the micro-batch that handled it.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import ingest
from citypulse.schemas import PARTITION_COLUMNS
from citypulse.sources.lake import append_once
from citypulse.streaming.runner import batch_folder, per_batch

log = logging.getLogger(__name__)


def ingest_requests(requests: DataFrame, out: str, checkpoint: str) -> None:
    """Validate a stream of requests into ``out``/replies, ``out``/stream, ``out``/quarantine.

    Each micro-batch overwrites its own ``batch=<id>`` folder in every output, so a
    batch replayed after a failure republishes nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        replies = ingest.reply(batch)
        replies.persist()
        try:
            replies.drop("received_at").write.mode("overwrite").parquet(
                batch_folder(f"{out}/replies", batch_id)
            )
            ingest.envelopes(replies).sortWithinPartitions("partition_key").write.mode(
                "overwrite"
            ).parquet(batch_folder(f"{out}/stream", batch_id))
            replies.filter(F.col("status_code") != 200).select(
                "request_id", "received_at", "status_code", "message"
            ).write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
        finally:
            replies.unpersist()

    per_batch(requests, handle, checkpoint, name=None)


LANDING_LOG = (
    "sequence_number bigint, partition_key string, line string, reject_reason string, arrived_at timestamp, "
    "batch_id bigint, year string, month string, day string, batch string"
)


def land_batch(records: DataFrame, batch_id: int, batch: str, raw_root: str, log_root: str, staging: str) -> int:
    """Land the records of one micro-batch that no other batch has landed; returns their number.

    Copies of a record share its arrival time, so only the landing log of the arrival
    days in this batch is searched for them, however old these days are. ``batch``
    names the batch in the log, where a replay replaces its entries; the raw files
    go through a folder of ``staging`` and are added once.
    """
    spark = records.sparkSession
    rows = ingest.land_records(records.dropDuplicates(["sequence_number"]), clock="arrived_at")
    day = F.concat_ws("-", *PARTITION_COLUMNS)
    days = [r.d for r in rows.select(day.alias("d")).distinct().collect()]
    earlier = landing_log(spark, log_root).where(day.isin(days) & (F.col("batch") != batch))
    fresh = rows.join(earlier, "sequence_number", "left_anti")
    (
        fresh.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "batch": F.lit(batch)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, "batch")
        .parquet(log_root)
    )
    lines = landing_log(spark, log_root).where(
        day.isin(days) & (F.col("batch") == batch) & F.col("reject_reason").isNull()
    )
    by_day = lines.select("line", *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    append_once(
        spark,
        lambda folder: by_day.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).text(folder),
        f"{staging}/{batch}",
        raw_root,
    )
    return lines.count()


def land_raw(records: DataFrame, raw_root: str, log_root: str, checkpoint: str) -> None:
    """Append decoded records as JSON lines under ``raw_root/year=/month=/day=``.

    Every record lands once, however late it comes and however often it is delivered.
    The landing log holds every record with its line or reject reason and batch id.
    """
    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    # An empty log for the first batch to search.
    records.sparkSession.createDataFrame([], LANDING_LOG).write.mode("append").partitionBy(
        *PARTITION_COLUMNS, "batch"
    ).parquet(log_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = land_batch(batch, batch_id, f"{run}-{batch_id}", raw_root, log_root, f"{checkpoint}/staged")
        log.info("[processor] %d records written to raw/telemetry/", written)

    per_batch(records, handle, f"{checkpoint}/stream")


def landing_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.schema(LANDING_LOG).parquet(log_root)


def batch_report(log: DataFrame) -> DataFrame:
    """Records written per micro-batch, with the processor's log line."""
    return (
        log.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("records_read"),
            F.count_if(F.col("reject_reason").isNull()).alias("records_written"),
        )
        .withColumn(
            "log_line",
            F.format_string("[processor] %d records written to raw/telemetry/", "records_written"),
        )
    )
