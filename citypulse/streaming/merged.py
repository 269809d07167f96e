"""Running aggregates of a stream, kept as one table partitioned by day.

A micro-batch is first condensed by itself, then merged into the days that it touches; other days
are not read or written, so the cost of a run follows what has arrived, not the stream's history.
Points may come in any order and however late. A day is replaced as a whole and remembers the
last batch in it, so a batch that is replayed after a stop is not counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.streaming.runner import per_batch

Step = Callable[[DataFrame], DataFrame]


def merged_days(
    stream: DataFrame, condense: Step, merge: dict[str, Callable[[str], Column]], time: str, folder: str, derive: Step | None = None
) -> DataFrame:
    """Consume what has arrived and return the aggregates of the whole stream.

    ``condense`` turns a batch into rows with mergeable columns, each with its aggregate function in
    ``merge``; the other columns are the key (nulls are equal) and ``time`` gives the day. Rows without a time are
    left out. With ``derive``, that function of a day's merged rows is kept and returned instead.
    """
    spark, states, results = stream.sparkSession, f"{folder}/days", f"{folder}/derived"

    def save(rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)

    def condensed(batch: DataFrame) -> DataFrame:
        return condense(batch).withColumn("day", F.to_date(time)).where("day is not null")

    nothing = condensed(spark.createDataFrame([], stream.schema)).withColumn("batch", F.lit(0).cast("long"))
    state_schema, keys = nothing.schema, [c for c in nothing.columns if c not in (*merge, "batch")]
    finish = derive or (lambda rows: rows)
    result_schema = finish(nothing.drop("batch")).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = condensed(batch).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            held = spark.read.schema(state_schema).parquet(states).where(F.col("day").isin(days))
            seen = [r.day for r in held.where(F.col("batch") >= batch_id).select("day").distinct().collect()]
            both = held.drop("batch").unionByName(new).where(~F.col("day").isin(seen))
            merged = both.groupBy(*keys).agg(*[how(c).alias(c) for c, how in merge.items()])
            save(merged.withColumn("batch", F.lit(batch_id).cast("long")), states)
            if derive is not None and days:
                now = spark.read.schema(state_schema).parquet(states).where(F.col("day").isin(days))
                save(finish(now.drop("batch")), results)
        finally:
            new.unpersist()

    # Empty tables, for a stream that has brought nothing yet.
    nothing.write.mode("append").partitionBy("day").parquet(states)
    finish(nothing.drop("batch")).write.mode("append").partitionBy("day").parquet(results)
    per_batch(stream, handle, f"{folder}/checkpoint")
    if derive is None:
        return spark.read.schema(state_schema).parquet(states).drop("batch", "day")
    return spark.read.schema(result_schema).parquet(results).drop("day")
