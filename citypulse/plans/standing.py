"""Jobs that keep a standing lake in order: tables that persist between runs and are queried by name."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.plans.defaults import DATABASE
from citypulse.schemas import PARTITION_COLUMNS, RAW_EVENT, READINGS
from citypulse.session import use_utc
from citypulse.sources import lake, partitions
from citypulse.streaming import recovery
from citypulse.streaming.refine import refine_incremental

log = logging.getLogger(__name__)

RAW_LINES = f"value string, {', '.join(f'{c} string' for c in PARTITION_COLUMNS)}"
MEGABYTE = 1 << 20
SHARE = 1_000_000  # readings of a day that a task compares at once


def refresh_lake(spark: SparkSession, root: str, db: str = DATABASE, home: str | None = None) -> DataFrame:
    """Bring the standing tables of ``db`` up to date with the raw folder ``root``; rows and devices per day.

    ``root`` holds JSON lines under ``year=/month=/day=`` arrival folders and is left as it is. Files
    that no earlier run has read are added to two tables, by arrival and by event day: ``telemetry_raw`` holds the
    events as sent, typed, without lines that are not one JSON object; ``telemetry_processed``
    holds the refined readings. Files, and the record of what has been read, lie under ``home``,
    by default the database's folder in the warehouse; a run without new files changes nothing.
    """
    use_utc(spark)
    home = home or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{db}.db"
    tables = {f"{db}.telemetry_raw": RAW_EVENT, f"{db}.telemetry_processed": READINGS}
    raw, processed = (f"{home}/{name.split('.')[1]}" for name in tables)
    refine_incremental(spark, root, processed, f"{home}/refresh_progress", events_path=raw)
    reports = []
    for (name, schema), path in zip(tables.items(), (raw, processed), strict=True):
        partitions.declare(spark, name, lake.column_list(schema), "parquet", path)
        by_day = spark.table(name).groupBy(F.lit(name.split(".")[1]).alias("table_name"), *PARTITION_COLUMNS)
        reports.append(by_day.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("device_id").alias("device_count")))
    return reports[0].unionByName(reports[1])


def recover_rejects(spark: SparkSession, root: str, processed: str, home: str | None = None) -> DataFrame:
    """Repair and replay what refining dropped from new files of the raw folder ``root``, after the refine job has run.

    Recovered readings are added to the files in ``processed``. Progress and outcomes are kept in
    ``home``, by default beside them in a folder ending in ``_recovery``. Returns the outcomes of all runs: rows
    with a reason stay lost, the others are the recovered readings.
    """
    use_utc(spark)
    return recovery.recover_rejects(spark, root, processed, home or f"{processed.rstrip('/')}_recovery")


def declare_raw_lines(spark: SparkSession, table: str, root: str) -> None:
    """A table of the text lines under ``root/year=/month=/day=``, each as it was written."""
    partitions.declare(spark, table, RAW_LINES, "text", root, r"OPTIONS (lineSep '\n')")


def compact_raw_zone(
    spark: SparkSession, root: str, table: str = f"{DATABASE}.raw_lines", home: str | None = None, size: int = 128 * MEGABYTE
) -> DataFrame:
    """Let ``table``, the lines under ``root``, read few large files a day instead of many small ones.

    A day of up to ``size`` bytes ends in one file, a larger one in about a file for each ``size``. New files
    go to ``home`` (by default a folder beside ``root``) and are compared with the old ones; then each day is
    switched in the catalog, so readers of the table see a day before or after, and a job that
    stops midway has lost nothing. Days that already have few files are left alone. The
    files under ``root`` stay, so an incremental refine that has read them finds nothing new.
    Compact days that are over: lines that arrive for a compacted day are not in its new files.

    Returns a row per day compacted: year, month, day, lines, files_before and files_after.
    """
    declare_raw_lines(spark, table, root)
    folder = f"{home or root.rstrip('/') + '_compacted'}/{uuid.uuid4().hex}"
    before = _held(spark.table(table))
    wanted = F.ceil(F.greatest(F.col("bytes"), F.lit(1)) / size)
    todo = lake.materialize(before.withColumn("wanted", wanted).where(F.col("files") > wanted), "days-to-compact")
    chosen = partitions.days(todo)
    if chosen:
        lines = spark.table(table).where(partitions.on_days(chosen)).join(F.broadcast(todo.select(*PARTITION_COLUMNS, "wanted")), PARTITION_COLUMNS)
        # Lines are dealt in turn, so that equal ones are spread too. A task's share of a day becomes one file.
        dealt = lines.withColumn("turn", F.monotonically_increasing_id() % F.col("wanted"))
        tasks = int(todo.agg(F.sum("wanted")).first()[0])
        (
            dealt.repartition(min(tasks, 100_000), *PARTITION_COLUMNS, "turn").select("value", *PARTITION_COLUMNS)
            .write.partitionBy(*PARTITION_COLUMNS).text(folder)
        )
    written = spark.read.schema(RAW_LINES).option("lineSep", "\n").text(folder) if chosen else spark.table(table).limit(0)
    after = lake.materialize(_held(written), "days-compacted")
    both = todo.alias("b").join(after.alias("a"), PARTITION_COLUMNS, "left")
    if not both.where("not (a.lines <=> b.lines and a.checksum <=> b.checksum)").isEmpty():
        raise RuntimeError(f"the files in {folder} do not hold the lines of {table}; the table is unchanged")
    partitions.switch(spark, table, folder, chosen)
    return both.select(*PARTITION_COLUMNS, "b.lines", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))


def _held(lines: DataFrame) -> DataFrame:
    """Per day: lines, bytes, files and a checksum that does not depend on order."""
    return lines.groupBy(*PARTITION_COLUMNS, F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("checksum"),
    ).groupBy(*PARTITION_COLUMNS).agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.sum("checksum").alias("checksum"), F.count(F.lit(1)).alias("files")
    )


def repair_repeated_readings(spark: SparkSession, root: str, table: str = f"{DATABASE}.telemetry_processed", home: str | None = None) -> DataFrame:
    """Leave each reading of the processed table in ``root`` once; rows removed per day.

    Rows equal in all columns but ``processed_at`` are one reading, which keeps its earliest
    ``processed_at``; null equals null, NaN equals NaN and 0.0 equals -0.0. Only days that
    hold copies are written, under ``home`` (by default a folder beside ``root``), and then switched in the
    catalog, so no reader of ``table`` sees a day half replaced. A second run finds no copies.
    """
    use_utc(spark)
    partitions.declare(spark, table, lake.column_list(READINGS), "parquet", root)
    readings = spark.table(table)
    told_by = [c for c in readings.columns if c != "processed_at"]
    # Adding zero turns -0.0 into 0.0. Checksums are enough to find the days; their rows are compared in full.
    exact = [F.col(c) + 0.0 if dict(readings.dtypes)[c] == "double" else F.col(c) for c in told_by]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in told_by])
    by_reading = readings.groupBy(*PARTITION_COLUMNS, F.xxhash64(*exact, nulls).alias("reading")).count()
    by_day = by_reading.groupBy(*PARTITION_COLUMNS).agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("readings"))
    shares = lake.materialize(
        by_day.where("rows > readings").select(*PARTITION_COLUMNS, F.ceil(F.col("rows") / SHARE).alias("shares")), "days-to-repair"
    )
    todo = partitions.days(shares)
    removed = spark.createDataFrame([], f"{RAW_LINES.removeprefix('value string, ')}, removed long")
    if todo:
        folder = f"{home or root.rstrip('/') + '_repaired'}/{uuid.uuid4().hex}"
        held = readings.where(partitions.on_days(todo))
        # Rows move once: a task gets a share of a day with all copies of its readings, compares and writes them.
        # Readings of one event stay side by side, which keeps what is moved and written small.
        share = F.pmod(F.xxhash64("device_id", "event_timestamp"), F.col("shares")).alias("share")
        dealt = held.join(F.broadcast(shares), PARTITION_COLUMNS).select(*readings.columns, share)
        dealt = dealt.repartition(min(int(shares.agg(F.sum("shares")).first()[0]), 100_000), *PARTITION_COLUMNS, "share")
        once = dealt.groupBy(*told_by, "share").agg(F.min("processed_at").alias("processed_at"))
        lake.write_processed(once, folder, clustered=True)
        old, new = (df.groupBy(*PARTITION_COLUMNS).count() for df in (held, lake.read_processed(spark, folder)))
        removed = lake.materialize(
            old.join(new.withColumnRenamed("count", "left"), PARTITION_COLUMNS).select(*PARTITION_COLUMNS, (F.col("count") - F.col("left")).alias("removed")),
            "readings-removed",
        )
        partitions.switch(spark, table, folder, todo)
        for row in removed.orderBy(*PARTITION_COLUMNS).collect():
            log.info("%s-%s-%s: %d repeated readings removed", *row)
    return removed
