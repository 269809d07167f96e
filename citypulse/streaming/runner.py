"""Start, drain and read back streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citypulse.schemas import TABLE_SCHEMAS
from citypulse.session import use_utc


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, typed as ``table``."""
    use_utc(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything available."""
    query.awaitTermination()
    exception = query.exception()
    if exception is not None:
        raise exception
    return query


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` shuffle/state partitions.

    Stateful streaming operators keep one state store per shuffle partition and
    fix that number in the checkpoint at the first start; AQE does not resize
    them. The default is the cluster's parallelism rather than the batch-oriented
    session setting. The query clones the session from its own thread, so the
    value is held until the run has finished and then restored.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink (exactly once) and run it over all available input."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return drain(writer.start())


def per_batch(
    df: DataFrame, handler, checkpoint: str, name: str | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch over all available input.

    Handlers must be idempotent per ``batch_id`` (a batch is replayed after a
    failure); ``batch_folder`` gives them a folder to overwrite.
    """
    writer = (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return drain(writer.start())


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch; overwriting it makes a replay idempotent."""
    return f"{root.rstrip('/')}/batch={int(batch_id)}"
