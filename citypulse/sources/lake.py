"""Sinks and catalog operations of the lake.

* ``export_result``     a query's result as headered CSV
* ``materialize``       a result written once to the shared folder and read back
* ``write_processed``   the processed table: Snappy Parquet by event date
* ``append_once``       files added to a partitioned table exactly once
* ``register_tables``   the database and both external tables, described
* ``recover_partitions`` new date folders made visible in the catalog
* ``lake_audit``        both zones hold data and both tables exist
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.sequence import positions
from citypulse.functions.timecols import on_partition_day
from citypulse.operators.refine import parse_events
from citypulse.schemas import PARTITION_COLUMNS, RAW_EVENT, RAW_LINES, READINGS
from citypulse.session import workspace
from citypulse.sources import partitions

log = logging.getLogger(__name__)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used for small results that are both saved and returned, so the plan runs
    once, and to cut long lineage so a lost executor only recomputes from here.
    """
    spark = df.sparkSession
    path = f"{workspace(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def export_result(df: DataFrame, path: str) -> str:
    """Save a query result as headered CSV: one file for a small report, several for a large one.

    A null is an empty field and an empty text is ``""``; quotes in text are doubled and outer spaces kept.
    """
    (
        df.write.mode("overwrite")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path


def run_once(df: DataFrame, name: str) -> DataFrame:
    """The stored rows of ``df`` with their place in its order as ``_place``."""
    return materialize(df.withColumn("_place", F.monotonically_increasing_id()), f"{name}-result")


def saved_query(df: DataFrame, name: str) -> DataFrame:
    """Run a saved query once, keep it as CSV and return it, both in the query's order.

    Each run has its own folder under ``citypulse/results/<name>`` of the shared folder;
    the path is logged.
    """
    result = run_once(df, name).orderBy("_place").drop("_place")
    log.info("%s saved in %s", name, export_result(result, workspace(df.sparkSession, f"results/{name}")))
    return result


def publish_file(df: DataFrame, name: str, folder: str) -> tuple[int, str]:
    """Run a query once and keep it in ``folder`` as one CSV file in its order; its rows and the file's path."""
    stored = run_once(df, name)
    export_result(stored.coalesce(1).sortWithinPartitions("_place").drop("_place"), folder)
    found = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder, "part-*.csv")
    files = found.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).globStatus(found)
    return stored.count(), files[0].getPath().toString()


def write_processed(
    readings: DataFrame, path: str, mode: str = "append", dynamic: bool = False, clustered: bool = False
) -> None:
    """Write readings as Snappy Parquet partitioned by event year/month/day.

    Rows are clustered by partition before writing with a REBALANCE hint: AQE
    coalesces small days into few tasks and splits a large day into tasks of
    the advisory size, so each task writes few files of a sensible size even
    when one day or one device dominates. ``clustered`` rows already lie in tasks
    that hold few days each, and are written from there.
    """
    spark = readings.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    rows = readings.select(*[f.name for f in READINGS.fields])
    (
        (rows if clustered else rows.hint("rebalance", *PARTITION_COLUMNS))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", "snappy")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def append_once(spark: SparkSession, write: Callable[[str], None], staged: str, target: str) -> None:
    """Append files to the date folders of ``target`` exactly once, even if repeated after a stop.

    ``write`` fills the folder ``staged``, laid out like ``target``; the finished files
    are then moved. A repeated call writes only if the first did not finish writing,
    and moves what has not moved yet.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(staged)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(staged, "_SUCCESS")):
        write(staged)
    listed, found = files.listFiles(root, True), []
    while listed.hasNext():
        found.append(listed.next().getPath())
    for file in (f for f in found if not f.getName().startswith(("_", "."))):
        below = file.getParent().toUri().getPath().removeprefix(root.toUri().getPath()).strip("/")
        folder = path(target, below)
        files.mkdirs(folder)
        if not files.rename(file, path(folder, file.getName())):
            raise OSError(f"cannot move {file} to {folder}")


def read_processed(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The processed table at ``path``, optionally one event day (``yyyy-MM-dd``).

    The day filter is on the partition columns, so only that folder is read.
    """
    df = spark.read.schema(READINGS).parquet(path)
    if day is not None:
        df = df.filter(on_partition_day(day))
    return df


def raw_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON line of every file under ``path``, typed by the raw event schema.

    Folders are walked recursively and partition folders are not interpreted,
    as a job that refines a whole prefix needs. Lines that are not one JSON
    object give a row of nulls (they are counted, then dropped by refining).
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return parse_events(lines.select(F.col("value").alias("line"))).drop("_barrier")


def column_list(schema) -> str:
    """Names and types as SQL declares them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_tables(
    spark: SparkSession, db: str, raw_path: str, processed_path: str
) -> DataFrame:
    """Declare ``db`` with the raw (JSON lines) and processed (Parquet) tables.

    Both are external tables over existing folders, partitioned by year, month
    and day, with the date folders found there; nothing is moved. Declaring again changes
    nothing, or with other folders lets the tables read those. Returns one row per
    table and column in declared order.
    """
    partitions.declare(spark, f"{db}.telemetry_raw", column_list(RAW_EVENT), "json", raw_path)
    partitions.declare(spark, f"{db}.telemetry_processed", column_list(READINGS), "parquet", processed_path)
    rows = []
    for table in ("telemetry_raw", "telemetry_processed"):
        columns = spark.catalog.listColumns(f"{db}.{table}")
        for ordinal, column in enumerate(columns, start=1):
            rows.append((table, column.name, ordinal, column.dataType, bool(column.isPartition)))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, ordinal int, data_type string, is_partition boolean",
    )


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register partition folders found on storage, then count rows per partition."""
    partitions.add_new(spark, table)
    return (
        spark.table(table)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(*PARTITION_COLUMNS)
    )


def lake_audit(
    spark: SparkSession, raw_lines: DataFrame, readings: DataFrame, db: str
) -> DataFrame:
    """Audit the lake: objects and lines in the raw zone, processed rows, tables.

    Counts run as one aggregation per zone over every object; nothing is listed
    on the driver and no listing is cut short.
    """
    def checks(df: DataFrame, named: dict) -> DataFrame:
        """One aggregation over ``df`` turned into (check, value) rows."""
        wide = df.agg(*[expr.alias(name) for name, expr in named.items()])
        rows = F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("value")) for n in named])
        )
        return wide.select(rows.alias("c")).select("c.check", "c.value")

    registered = spark.createDataFrame(
        [
            ("raw_table", int(spark.catalog.tableExists(f"{db}.telemetry_raw"))),
            ("processed_table", int(spark.catalog.tableExists(f"{db}.telemetry_processed"))),
        ],
        "check string, value bigint",
    )
    audit = (
        checks(raw_lines, {"raw_objects": F.countDistinct("object_key"), "raw_lines": F.count(F.lit(1))})
        .unionByName(checks(readings, {"processed_rows": F.count(F.lit(1))}))
        .unionByName(registered)
    )
    return audit.withColumn("ok", F.col("value") > 0)


def run_table(path: str, db: str = "telemetry") -> str:
    """A catalog name for the processed table of one run, derived from its folder."""
    return f"{db}.processed_{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def register_processed(spark: SparkSession, table: str, path: str) -> None:
    """Declare ``table`` over the processed folder (once) and register new partitions."""
    partitions.declare(spark, table, column_list(READINGS), "parquet", path)


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone as lines: object_key, line, year, month, day.

    Reads every text file under ``year=/month=/day=`` folders of ``path`` with
    partition discovery (no catalog registration needed); a filter on the
    partition columns prunes folders. ``object_key`` is the file's path.
    """
    partitions = ", ".join(f"{c} string" for c in PARTITION_COLUMNS)
    df = (
        spark.read.schema(f"value string, {partitions}")
        .option("basePath", path)
        .text(path)
    )
    return df.select(
        F.input_file_name().alias("object_key"), F.col("value").alias("line"), *PARTITION_COLUMNS
    ).select(*[f.name for f in RAW_LINES.fields])


def publish(envelopes: DataFrame, path: str) -> None:
    """Append stream records to the event stream folder, clustered by partition key."""
    envelopes.sortWithinPartitions("partition_key", "sequence_number").write.mode("append").parquet(path)


def bulk_load(lines: DataFrame, raw_root: str, key_prefix: str, max_lines: int = 50) -> DataFrame:
    """Write JSON lines into the raw zone in files of at most ``max_lines`` lines.

    ``lines`` holds request_id, line, year, month, day. Files go under
    ``raw_root/year=/month=/day=``. Returns the load manifest: each request with
    the object key its line went to. Lines are matched back to files by text and
    occurrence number; identical lines are interchangeable, so any pairing among
    them is exact. Occurrence numbers come from ``positions`` over hashed chunks,
    so a flood of identical bodies is still spread over many tasks.
    """
    spark = lines.sparkSession
    staged = materialize(lines, "bulk-lines")
    (
        staged.select("line", *PARTITION_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", max_lines)
        .partitionBy(*PARTITION_COLUMNS)
        .text(raw_root)
    )
    written = read_raw_zone(spark, raw_root)
    rel = F.regexp_extract("object_key", r"(year=[^/]+/month=[^/]+/day=[^/]+/[^/]+)$", 1)
    written = written.select(
        F.concat(F.lit(key_prefix.rstrip("/") + "/"), rel).alias("object_key"), "line"
    )
    chunks = 256
    left = positions(
        staged, ["line"], F.pmod(F.xxhash64("request_id"), F.lit(chunks)), ["request_id"], out="_k"
    )
    right = positions(
        written, ["line"], F.pmod(F.xxhash64("object_key"), F.lit(chunks)), ["object_key"], out="_k"
    )
    return left.join(right, ["line", "_k"]).select(
        "request_id", "object_key", "line", *PARTITION_COLUMNS
    )
