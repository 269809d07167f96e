"""Read the telemetry tables with their declared schemas.

Each table lives at ``<root>/<name>.parquet``, a single file or a folder, and a
folder may be partitioned by ``year=/month=/day=``. Passing the schema keeps
partition values as zero-padded strings and skips schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.schemas import TABLE_SCHEMAS
from citypulse.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the telemetry tables under ``root``, with its declared schema."""
    use_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_readings")
