"""Ingest and refine jobs over ``telemetry_raw``, ``telemetry_requests`` and
``stream_records`` under ``root``.

Jobs that write keep their output under the shared folder (see
``citypulse.session.workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.sequence import global_positions
from citypulse.operators import analytics, discovery, ingest, refine
from citypulse.plans.defaults import AS_OF
from citypulse.session import workspace
from citypulse.sources import lake
from citypulse.sources.tables import read_table
from citypulse.streaming import ingest as stream_ingest
from citypulse.streaming.refine import refine_incremental
from citypulse.streaming.runner import read_stream

log = logging.getLogger(__name__)


def refine_to_table(lines: DataFrame, processed_path: str, table: str | None = None) -> dict[str, int]:
    """The hourly refine job: refine ``lines`` and append them to the processed table.

    Counts are observed during the single write and logged. When ``table`` is
    given, new partition folders are registered in the catalog.
    """
    counts = refine.QualityCounts()
    lake.write_processed(refine.refine(lines, counts), processed_path)
    report = counts.report()
    log.info("refine: %s", report)
    if table is not None:
        lake.register_processed(lines.sparkSession, table, processed_path)
    return report


def refine_raw(spark: SparkSession, root: str) -> DataFrame:
    """Refine the whole raw zone into a fresh processed table and return it."""
    out = f"{workspace(spark, 'refine')}/processed"
    refine_to_table(read_table(spark, root, "telemetry_raw"), out, lake.run_table(out))
    return lake.read_processed(spark, out)


def refine_new_files(spark: SparkSession, root: str, processed_path: str, table: str) -> DataFrame:
    """Refine raw files under ``root`` that no earlier run has seen into a standing table.

    ``root`` holds JSON lines under ``year=/month=/day=``. Readings are appended to the
    files in ``processed_path``, which ``table`` (database.name) makes available to queries.
    Progress is kept beside them, in a folder ending in ``_progress``.
    """
    refine_incremental(spark, root, processed_path, f"{processed_path.rstrip('/')}_progress")
    lake.register_processed(spark, table, processed_path)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def refine_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The data-quality counts of one refine run, observed during its write."""
    out = f"{workspace(spark, 'refine')}/processed"
    report = refine_to_table(read_table(spark, root, "telemetry_raw"), out)
    columns = ["records_read", "events_without_metrics", "exploded_rows", "dropped", "passed"]
    return spark.createDataFrame(
        [tuple(report[c] for c in columns)], ", ".join(f"{c} bigint" for c in columns)
    )


def refine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Everything refining drops, with its file and reason, kept as a quarantine table for repair and replay."""
    return lake.materialize(refine.rejects(read_table(spark, root, "telemetry_raw")), "refine-quarantine")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: events more than a day older than their arrival, and the event days they land in."""
    return refine.late_arrivals(read_table(spark, root, "telemetry_raw"))


def discover_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """The fields that events of the raw zone hold, with types, frequency and first and last day."""
    return discovery.discover_fields(read_table(spark, root, "telemetry_raw"))


def raw_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone as a typed table over every arrival day."""
    return refine.raw_table_scan(read_table(spark, root, "telemetry_raw"))


def raw_district_stats(spark: SparkSession, root: str) -> DataFrame:
    """Refine the raw zone and report the seven-day district statistics of the result."""
    readings = refine.refine(read_table(spark, root, "telemetry_raw"))
    return analytics.district_stats(readings, AS_OF)


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Reply to every request, publish accepted events, quarantine rejected ones."""
    requests = read_table(spark, root, "telemetry_requests")
    base = workspace(spark, "ingest")
    replies = lake.materialize(ingest.reply(requests), "ingest-replies")
    lake.publish(ingest.envelopes(replies), f"{base}/stream")
    replies.filter(F.col("status_code") != 200).select(
        "request_id", "received_at", "status_code", "message"
    ).write.mode("append").parquet(f"{base}/quarantine")
    return replies.drop("received_at")


def raw_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every JSON-object body into the raw zone as of the load time."""
    requests = read_table(spark, root, "telemetry_requests")
    raw_root = f"{workspace(spark, 'bulk-load')}/raw/telemetry"
    return lake.bulk_load(ingest.bulk_lines(requests, AS_OF), raw_root, "raw/telemetry")


def requests_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """Requests validated, landed by arrival date and refined, in one job."""
    requests = read_table(spark, root, "telemetry_requests")
    base = workspace(spark, "requests-to-readings")
    replies = lake.materialize(ingest.reply(requests), "requests-replies")
    landed = ingest.accepted_events(replies)
    landed.select("line", "year", "month", "day").write.partitionBy("year", "month", "day").text(
        f"{base}/raw"
    )
    lines = lake.read_raw_zone(spark, f"{base}/raw")
    out = f"{base}/processed"
    refine_to_table(lines, out)
    return lake.read_processed(spark, out)


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: stream records read, landed and rejected as undecodable."""
    records = read_table(spark, root, "stream_records").dropDuplicates(["sequence_number"])
    decoded = ingest.decode_envelopes(records)
    return decoded.groupBy(F.date_trunc("hour", "arrived_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("records_written"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("records_rejected"),
    )


BATCH_SIZE = 10


def batch_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """The consumer's log per delivered batch of up to ten records.

    Records are taken once each in arrival order (ties by sequence number) and
    cut into batches of ten; positions come from a range-partitioned sort, so
    a burst of arrivals is spread over many tasks. Each batch reports its
    records written, as the processor's log line.
    """
    records = read_table(spark, root, "stream_records").dropDuplicates(["sequence_number"])
    decoded = ingest.decode_envelopes(records).select(
        "sequence_number", "arrived_at", (F.col("reject_reason").isNull()).alias("_written")
    )
    placed = global_positions(decoded, ["arrived_at", "sequence_number"], out="_pos")
    batches = placed.groupBy(F.floor(F.col("_pos") / BATCH_SIZE).alias("batch")).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).alias("records_read"),
        F.count_if("_written").alias("records_written"),
    )
    return batches.withColumn(
        "log_line",
        F.format_string("[processor] %d records written to raw/telemetry/", "records_written"),
    )


def rebuild_event_partitions(lines: DataFrame, processed_path: str) -> dict[str, int]:
    """Full refine that replaces every event-date partition the new output touches.

    Partitions the raw input does not reach keep all their rows. The write uses
    dynamic partition overwrite: new files are staged and each touched partition
    is swapped in at job commit, so readers never see a half-written partition
    and a rerun yields the same table.
    """
    counts = refine.QualityCounts()
    lake.write_processed(refine.refine(lines, counts), processed_path, mode="overwrite", dynamic=True)
    report = counts.report()
    log.info("rebuild: %s", report)
    return report


def requests_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """End to end ingest: reply, publish to the event stream, consume and land raw lines.

    Receipt time is every clock: it stamps missing timestamps, becomes the
    stream arrival time, stamps ``processed_at`` and picks the arrival folder.
    """
    base = workspace(spark, "requests-to-raw")
    replies = lake.materialize(ingest.reply(read_table(spark, root, "telemetry_requests")), "r2r-replies")
    lake.publish(ingest.envelopes(replies), f"{base}/stream")
    records = read_stream(spark, f"{base}/stream", "stream_records")
    stream_ingest.land_raw(records, f"{base}/raw/telemetry", f"{base}/landing-log", f"{base}/checkpoints")
    landed = stream_ingest.landing_log(spark, f"{base}/landing-log").filter(F.col("reject_reason").isNull())
    return landed.select(
        F.col("sequence_number").alias("request_id"), "partition_key", "line", "year", "month", "day"
    )
