"""Anomaly reports: z-score outliers and spikes against a rolling mean.

``preceding_mean`` is the one operator here Spark has no single primitive for
at scale. A window ``partitionBy(device, metric).orderBy(time)`` would put a
whole series in one task, and one device may carry a large share of all
readings. Instead the window runs per (series, hour), and the few rows at the
start of each hour take their missing predecessors from a small table of the
last ``n`` values of earlier hours. Hours in which a series is very busy are cut
into shorter stretches, so a task holds a bounded share however hot the device.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import round_half_away
from citypulse.functions.timecols import instant, since
from citypulse.sources.lake import materialize


def _zscore_rows(scored: DataFrame, stats: DataFrame, threshold: float) -> DataFrame:
    # Statistics hold one row per device type and metric. They are written first, so
    # the planner knows their size and broadcasts them from the start: the readings are
    # never shuffled on these few, skewed keys. Null types never match an equi-join key.
    stats = materialize(stats, "zscore-statistics")
    joined = scored.join(stats, ["device_type", "metric_name"], "inner")
    z = F.abs(F.col("metric_value") - F.col("_mean")) / F.col("_sd")
    return joined.filter((F.col("_sd") > 0) & (z > F.lit(float(threshold)))).withColumn("_z", z)


def _group_stats(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("device_type").isNotNull() & F.col("metric_name").isNotNull())
        .groupBy("device_type", "metric_name")
        .agg(F.avg("metric_value").alias("_mean"), F.stddev_samp("metric_value").alias("_sd"))
    )


def _top(df: DataFrame, columns: list[str], k: int) -> DataFrame:
    order = [F.desc("z_score")] + [F.asc_nulls_last(c) for c in columns if c != "z_score"]
    return df.orderBy(*order).limit(k)


def zscore_anomalies(
    readings: DataFrame,
    as_of: datetime | str,
    lookback: timedelta = timedelta(hours=24),
    threshold: float = 2.0,
    k: int = 100,
) -> DataFrame:
    """Readings in the lookback more than ``threshold`` sample deviations from their
    device type and metric mean over the same window; the top ``k`` by z."""
    window_rows = readings.filter(since(as_of, lookback))
    hits = _zscore_rows(window_rows, _group_stats(window_rows), threshold)
    columns = [
        "device_id", "device_type", "district", "metric_name", "raw_value",
        "mean_val", "stddev_val", "z_score", "event_timestamp",
    ]
    out = hits.select(
        "device_id",
        "device_type",
        "district",
        "metric_name",
        round_half_away("metric_value", 3).alias("raw_value"),
        round_half_away("_mean", 3).alias("mean_val"),
        round_half_away("_sd", 3).alias("stddev_val"),
        round_half_away("_z", 2).alias("z_score"),
        "event_timestamp",
    )
    return _top(out, columns, k)


def zscore_year_baseline(
    readings: DataFrame, as_of: datetime | str, threshold: float = 2.0, k: int = 100
) -> DataFrame:
    """Every reading of all time scored against statistics of as_of's year partition."""
    year = f"{instant(as_of).year:04d}"
    stats = _group_stats(readings.filter(F.col("year") == year))
    hits = _zscore_rows(readings, stats, threshold)
    columns = [
        "device_id", "device_type", "district", "metric_name", "metric_value",
        "mean_val", "stddev_val", "z_score", "event_timestamp",
    ]
    out = hits.select(
        "device_id",
        "device_type",
        "district",
        "metric_name",
        "metric_value",
        F.col("_mean").alias("mean_val"),
        F.col("_sd").alias("stddev_val"),
        round_half_away("_z", 2).alias("z_score"),
        "event_timestamp",
    )
    return _top(out, columns, k)


def preceding_mean(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
    n: int,
    out_col: str = "rolling_avg",
    busy: int = 200_000,
) -> DataFrame:
    """Mean of ``value_col`` over up to ``n`` rows before each row of its series.

    Series are ``keys``, ordered by ``time_col`` then ``value_col``; the row
    itself is excluded and a series' first row gets null. Equivalent to
    ``avg(value) OVER (PARTITION BY keys ORDER BY time, value ROWS BETWEEN n
    PRECEDING AND 1 PRECEDING)`` but skew-proof:

    1. a series is cut into hours, and an hour of more than ``busy`` rows into equal
       stretches, one for each ``busy`` rows; the few such hours are counted first;
    2. one window per stretch gives each row its frame inside it, its rank
       and the stretch's row count (the only shuffle of the full data);
    3. the last ``n`` values of every stretch form a small "tail" table, from which
       each stretch gets the ``n`` values that precede it in its series (newest last);
    4. the first ``n`` rows of each stretch complete their frame from that context.

    Null keys form series of their own. Rows of one instant are never parted.
    """
    # Structs of keys are equal also where a key is null.
    rows = df.withColumns({"_series": F.struct(*keys), "_hour": F.unix_micros(F.date_trunc("hour", F.col(time_col)))})
    counted = rows.groupBy("_series", "_hour").agg(F.ceil(F.count(F.lit(1)) / busy).alias("_parts"))
    cut = materialize(counted.where("_parts > 1"), "busy-hours")
    part = F.floor((F.unix_micros(time_col) - F.col("_hour")) / F.lit(3_600_000_000) * F.coalesce("_parts", F.lit(1)))
    rows = rows.join(cut, ["_series", "_hour"], "left").withColumn("_chunk", F.col("_hour") + part).drop("_hour", "_parts")
    in_chunk = Window.partitionBy("_series", "_chunk").orderBy(time_col, value_col)
    frame = in_chunk.rowsBetween(-n, -1)
    whole_chunk = Window.partitionBy("_series", "_chunk")
    rows = rows.withColumns(
        {
            "_r": F.row_number().over(in_chunk) - 1,
            "_cnt": F.count(F.lit(1)).over(whole_chunk),
            "_sum_in": F.sum(value_col).over(frame),
            "_n_in": F.count(value_col).over(frame),
        }
    )

    tails = (
        rows.filter(F.col("_cnt") - F.col("_r") <= n)
        .groupBy("_series", "_chunk")
        .agg(F.array_sort(F.collect_list(F.struct("_r", F.col(value_col).alias("v")))).alias("_tail"))
    )
    # Each stretch holds at least one row, so the n stretches before one hold the
    # n values before it (or all the series has).
    earlier = Window.partitionBy("_series").orderBy("_chunk").rowsBetween(-n, -1)
    context = tails.select(
        "_series",
        "_chunk",
        F.flatten(F.collect_list("_tail").over(earlier)).alias("_ctx"),
    )

    needs = F.col("_r") < n
    with_ctx = rows.join(context, ["_series", "_chunk"], "left")
    take = F.lit(n) - F.col("_r")
    ctx = F.coalesce(F.col("_ctx.v"), F.array())
    last = F.when(F.size(ctx) > take, F.slice(ctx, -take, take)).otherwise(ctx)
    ctx_sum = F.aggregate(last, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    ctx_n = F.size(F.filter(last, lambda x: x.isNotNull()))
    total = F.coalesce(F.col("_sum_in"), F.lit(0.0)) + F.when(needs, ctx_sum).otherwise(F.lit(0.0))
    count = F.col("_n_in") + F.when(needs, ctx_n).otherwise(F.lit(0))
    return with_ctx.withColumn(out_col, F.when(count > 0, total / count)).drop(
        "_series", "_chunk", "_r", "_cnt", "_sum_in", "_n_in", "_ctx"
    )


def spike_detection(
    readings: DataFrame,
    as_of: datetime | str,
    lookback: timedelta = timedelta(hours=2),
    rows: int = 10,
    factor: float = 3.0,
) -> DataFrame:
    """Readings above ``factor`` times the mean of up to ``rows`` earlier readings of
    the same device and metric inside the lookback."""
    recent = readings.filter(since(as_of, lookback)).select(
        "device_id", "metric_name", "metric_value", "event_timestamp"
    )
    with_mean = preceding_mean(
        recent, ["device_id", "metric_name"], "event_timestamp", "metric_value", rows
    )
    spikes = with_mean.filter(
        (F.col("rolling_avg") > 0)
        & (F.col("metric_value") > F.lit(float(factor)) * F.col("rolling_avg"))
    )
    return spikes.select(
        "device_id",
        "metric_name",
        "metric_value",
        "event_timestamp",
        "rolling_avg",
        round_half_away(F.col("metric_value") / F.col("rolling_avg"), 2).alias("spike_ratio"),
    ).orderBy(
        F.desc("spike_ratio"),
        F.asc_nulls_last("device_id"),
        F.asc_nulls_last("metric_name"),
        F.asc("event_timestamp"),
        F.asc("metric_value"),
    )
