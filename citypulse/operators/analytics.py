"""Reports over the processed readings.

Every operator takes the readings DataFrame and an explicit ``as_of`` instant
instead of reading the wall clock, so reruns are stable. Lookbacks keep rows with
``event_timestamp >= as_of - lookback`` and no upper bound (devices with clocks
ahead stay in), and add a partition predicate so the scan skips older folders.
Counts are counts of readings: an event with three metrics counts three times.

All of them are single aggregations with map-side partial aggregation, so a hot
device or district never lands in one task as raw rows; only partial aggregates
are shuffled.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.numeric import round_half_away
from citypulse.functions.timecols import (
    instant,
    on_partition_day,
    since,
    ts_lit,
    utc_day,
    whole_seconds_between,
)


def device_overview(readings: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per device type in today's partition: distinct devices, readings, latest time."""
    today = readings.filter(on_partition_day(utc_day(as_of)))
    return (
        today.groupBy("device_type")
        .agg(
            F.countDistinct("device_id").alias("device_count"),
            F.count(F.lit(1)).alias("total_events"),
            F.max("event_timestamp").alias("last_event"),
        )
        .orderBy(F.desc("total_events"), F.asc_nulls_last("device_type"))
    )


def device_summary(readings: DataFrame, as_of: datetime | str) -> DataFrame:
    """``device_overview`` plus the mean over all metrics of a type mixed together."""
    today = readings.filter(on_partition_day(utc_day(as_of)))
    return (
        today.groupBy("device_type")
        .agg(
            F.countDistinct("device_id").alias("device_count"),
            F.count(F.lit(1)).alias("total_readings"),
            F.max("event_timestamp").alias("last_seen"),
            F.avg("metric_value").alias("avg_metric_value"),
        )
        .orderBy(F.desc("total_readings"), F.asc_nulls_last("device_type"))
    )


def stale_devices(
    readings: DataFrame, as_of: datetime | str, silence: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Device, type and district groups whose latest reading is before ``as_of - silence``.

    A device that moved district is reported for its old district once that
    group has gone quiet. Needs all history: there is no partition filter.
    """
    cutoff = ts_lit(instant(as_of) - silence)
    return (
        readings.groupBy("device_id", "device_type", "district")
        .agg(F.max("event_timestamp").alias("last_seen"))
        .filter(F.col("last_seen") < cutoff)
        .orderBy("last_seen", F.asc_nulls_last("device_id"))
    )


def _district_summary(readings: DataFrame, as_of, lookback: timedelta, names: tuple[str, ...]):
    avg_name, min_name, max_name = names
    recent = readings.filter(since(as_of, lookback))
    return (
        recent.groupBy("district", "device_type", "metric_name")
        .agg(
            F.avg("metric_value").alias("_avg"),
            F.min("metric_value").alias("_min"),
            F.max("metric_value").alias("_max"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .select(
            "district",
            "device_type",
            "metric_name",
            round_half_away("_avg", 2).alias(avg_name),
            round_half_away("_min", 2).alias(min_name),
            round_half_away("_max", 2).alias(max_name),
            "sample_count",
        )
        .orderBy(F.asc_nulls_last("district"), F.desc(avg_name))
    )


def district_stats(
    readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Per district, type and metric over the lookback: mean, min, max (2 places) and count."""
    return _district_summary(readings, as_of, lookback, ("avg_val", "min_val", "max_val"))


def district_heatmap(
    readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """``district_stats`` under the heatmap's column names."""
    return _district_summary(readings, as_of, lookback, ("avg_value", "min_value", "max_value"))


def top_districts(
    readings: DataFrame, as_of: datetime | str, metric: str = "temperature", k: int = 5
) -> DataFrame:
    """The ``k`` districts with the highest mean of ``metric`` in as_of's year partition."""
    year = f"{instant(as_of).year:04d}"
    rows = readings.filter((F.col("year") == year) & (F.col("metric_name") == metric))
    return (
        rows.groupBy("district")
        .agg(round_half_away(F.avg("metric_value"), 2).alias("avg_metric"))
        .orderBy(F.desc("avg_metric"), F.asc_nulls_last("district"))
        .limit(k)
    )


def hourly_volume(
    readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Readings per event hour and device type over the lookback; empty hours are absent."""
    recent = readings.filter(since(as_of, lookback))
    return (
        recent.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_bucket"), "device_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("hour_bucket", F.desc("event_count"), F.asc_nulls_last("device_type"))
    )


def bucket_average(
    readings: DataFrame,
    as_of: datetime | str,
    width: timedelta = timedelta(minutes=15),
    lookback: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Mean (3 places) and count per metric in tumbling, epoch-aligned buckets."""
    seconds = int(width.total_seconds())
    recent = readings.filter(since(as_of, lookback))
    return (
        recent.groupBy(
            F.window("event_timestamp", f"{seconds} seconds").start.alias("bucket_15m"),
            "metric_name",
        )
        .agg(
            round_half_away(F.avg("metric_value"), 3).alias("avg_value"),
            F.count(F.lit(1)).alias("samples"),
        )
        .orderBy(F.desc("bucket_15m"), F.asc_nulls_last("metric_name"))
    )


def day_over_day(
    readings: DataFrame, as_of: datetime | str, metric: str = "co2_ppm"
) -> DataFrame:
    """Hourly mean of ``metric`` today against the same hour yesterday.

    One scan with conditional aggregation instead of two scans and a join; the
    two days are pruned to their partitions. Hours seen only yesterday are
    dropped; ``delta`` is the difference of the rounded means.
    """
    today = utc_day(as_of)
    yesterday = today - timedelta(days=1)
    event_day = F.to_date("event_timestamp")
    rows = readings.filter(
        (on_partition_day(today) | on_partition_day(yesterday))
        & (F.col("metric_name") == metric)
        & (event_day >= F.lit(yesterday))
        & (event_day <= F.lit(today))
    )
    is_today = event_day == F.lit(today)
    hourly = (
        rows.groupBy(F.hour("event_timestamp").cast("bigint").alias("hr"))
        .agg(
            F.count(F.when(is_today, F.lit(1))).alias("_n_today"),
            F.avg(F.when(is_today, F.col("metric_value"))).alias("_avg_today"),
            F.avg(F.when(~is_today, F.col("metric_value"))).alias("_avg_yesterday"),
        )
        .filter(F.col("_n_today") > 0)
    )
    avg_today = round_half_away("_avg_today", 2)
    avg_yesterday = round_half_away("_avg_yesterday", 2)
    return hourly.select(
        "hr",
        avg_today.alias("avg_today"),
        avg_yesterday.alias("avg_yesterday"),
        round_half_away(avg_today - avg_yesterday, 2).alias("delta"),
    ).orderBy("hr")


def processing_latency(
    readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Per event hour: readings, devices, mean (1 place) and max whole-second latency."""
    recent = readings.filter(since(as_of, lookback))
    latency = whole_seconds_between("event_timestamp", "processed_at")
    return (
        recent.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_bucket"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.countDistinct("device_id").alias("unique_devices"),
            round_half_away(F.avg(latency), 1).alias("avg_latency_secs"),
            F.max(latency).alias("max_latency_secs"),
        )
        .orderBy(F.desc("hour_bucket"))
    )


def processing_health(readings: DataFrame, as_of: datetime | str) -> DataFrame:
    """Today's partition per event hour and device type: readings, devices, mean latency."""
    today = readings.filter(on_partition_day(utc_day(as_of)))
    latency = whole_seconds_between("event_timestamp", "processed_at")
    return (
        today.groupBy(
            F.date_trunc("hour", "event_timestamp").alias("hour_bucket"), "device_type"
        )
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.countDistinct("device_id").alias("unique_devices"),
            round_half_away(F.avg(latency), 1).alias("avg_processing_latency_secs"),
        )
        .orderBy(F.desc("hour_bucket"), F.desc("record_count"), F.asc_nulls_last("device_type"))
    )


def _hour_grid(readings: DataFrame, as_of: datetime | str, days: int) -> DataFrame:
    """The hourly grid from midnight ``days`` days back through today's midnight.

    Built from the readings' own session with ``sequence``; it has 24 * days + 1
    rows whatever the data size.
    """
    midnight = datetime.combine(utc_day(as_of), datetime.min.time())
    start = midnight - timedelta(days=days)
    spark = readings.sparkSession
    return spark.range(1).select(
        F.explode(
            F.sequence(ts_lit(start), ts_lit(midnight), F.expr("INTERVAL 1 HOUR"))
        ).alias("expected_hour")
    )


def _grid_report(grid: DataFrame, counts: DataFrame) -> DataFrame:
    joined = grid.join(counts, grid.expected_hour == counts.hour, "left")
    count = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "expected_hour",
        count.alias("record_count"),
        F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit("MISSING"))
        .otherwise(F.lit("OK"))
        .alias("status"),
    ).orderBy(F.desc("expected_hour"))


def coverage_gaps(readings: DataFrame, as_of: datetime | str, days: int = 7) -> DataFrame:
    """Hourly coverage grid, keeping the original's misaligned ranges.

    The grid starts at midnight ``days`` ago while counts start at ``as_of - days``,
    so early grid hours read MISSING even when readings exist.
    """
    grid = _hour_grid(readings, as_of, days)
    counts = (
        readings.filter(since(as_of, timedelta(days=days)))
        .groupBy(F.date_trunc("hour", "event_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _grid_report(grid, counts)


def coverage_gaps_aligned(readings: DataFrame, as_of: datetime | str, days: int = 7) -> DataFrame:
    """Hourly coverage grid whose counted range is the grid itself: only real gaps show."""
    midnight = datetime.combine(utc_day(as_of), datetime.min.time())
    start = midnight - timedelta(days=days)
    end = midnight + timedelta(hours=1)
    grid = _hour_grid(readings, as_of, days)
    counts = (
        readings.filter(
            (F.col("event_timestamp") >= ts_lit(start))
            & (F.col("event_timestamp") < ts_lit(end))
            & (F.concat("year", "month", "day") >= F.lit(start.strftime("%Y%m%d")))
            & (F.concat("year", "month", "day") <= F.lit(midnight.strftime("%Y%m%d")))
        )
        .groupBy(F.date_trunc("hour", "event_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _grid_report(grid, counts)


def daily_volume(readings: DataFrame, k: int = 30) -> DataFrame:
    """Newest ``k`` partition days: readings, distinct devices, estimated megabytes.

    The size estimate sums the length of each value written as text (Java's
    shortest round-trip form) and divides by 1024 squared. The newest days are found
    from the partition columns first, so older partitions are not read.
    """
    date = F.concat_ws("-", "year", "month", "day")
    newest = readings.select(date.alias("date")).distinct().orderBy(F.desc("date")).limit(k)
    oldest = newest.agg(F.min("date")).first()[0]
    per_day = readings.filter(date >= F.lit(oldest or "")).groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct("device_id").alias("unique_devices"),
        F.sum(F.length(F.col("metric_value").cast("string"))).alias("_chars"),
    )
    return (
        per_day.select(
            "year",
            "month",
            "day",
            "record_count",
            "unique_devices",
            round_half_away(F.col("_chars") / F.lit(1048576.0), 2).alias("est_mb"),
        )
        .orderBy(F.desc("year"), F.desc("month"), F.desc("day"))
        .limit(k)
    )


def daily_volume_approx(readings: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per partition day over all history: exact readings, approximate distinct devices.

    HyperLogLog++ keeps a fixed-size sketch per day, so the shuffle carries one
    sketch per day and map task instead of every (day, device) pair. At the
    default relative error (8,192 registers, standard error about 1.2%) an
    estimate more than 5% off is a four-sigma event.
    """
    return (
        readings.groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_unique_devices"),
        )
        .orderBy(F.desc("year"), F.desc("month"), F.desc("day"))
    )


def latency_percentiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partition day: approximate p50, p95 and p99 of whole-second latency."""
    latency = whole_seconds_between("event_timestamp", "processed_at")
    with_latency = readings.select("year", "month", "day", latency.alias("latency"))
    pct = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (
        with_latency.groupBy("year", "month", "day")
        .agg(F.count("latency").alias("samples"), pct.alias("_p"))
        .select(
            "year",
            "month",
            "day",
            "samples",
            F.col("_p")[0].cast("bigint").alias("p50"),
            F.col("_p")[1].cast("bigint").alias("p95"),
            F.col("_p")[2].cast("bigint").alias("p99"),
        )
        .orderBy(F.desc("year"), F.desc("month"), F.desc("day"))
    )


def device_daily_average(readings: DataFrame, day: str) -> DataFrame:
    """Unrounded mean per device and metric for one partition day (``yyyy-MM-dd``)."""
    return (
        readings.filter(on_partition_day(day))
        .groupBy("device_id", "metric_name")
        .agg(F.avg("metric_value").alias("avg_val"))
    )


def device_relocations(readings: DataFrame) -> DataFrame:
    """Devices seen in more than one district, with each district's time span and readings.

    Districts are compared exactly as stored; readings without a district are
    left out (an unknown location is not a move). Two aggregations: per device
    and district first, then a count of districts per device over that small
    result, so a busy device never ships its raw rows to one task.
    """
    per_district = (
        readings.filter(F.col("district").isNotNull())
        .groupBy("device_id", "district")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    moved = (
        per_district.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("_districts"))
        .filter(F.col("_districts") > 1)
        .select("device_id")
    )
    return per_district.join(moved, "device_id").orderBy("device_id", "first_seen", "district")


def district_key(district: str = "district") -> Column:
    """A grouping key that folds spelling variants of a district name.

    Runs of white space become one space and the ends are trimmed; the result
    uses the case-insensitive Unicode collation, under which 'OLD TOWN' equals
    'Old Town' and a decomposed 'É' equals the composed one. Null stays null.
    """
    spaced = F.trim(F.regexp_replace(F.col(district), r"(?U)\s+", " "))
    return F.collate(spaced, "UNICODE_CI")


def district_stats_normalized(
    readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """``district_stats`` with district spelling variants folded together.

    Each folded district is labelled with its most frequent spelling in the
    window (ties to the larger text). Labels come from a per-spelling count,
    one row per spelling, joined back on the folded key.
    """
    recent = readings.filter(since(as_of, lookback)).withColumn("_key", district_key())
    labels = (
        recent.groupBy("_key", "district")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_key")
        .agg(F.max_by("district", F.struct("_n", "district")).alias("_label"))
    )
    stats = recent.groupBy("_key", "device_type", "metric_name").agg(
        F.avg("metric_value").alias("_avg"),
        F.min("metric_value").alias("_min"),
        F.max("metric_value").alias("_max"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    return (
        stats.join(labels, stats["_key"].eqNullSafe(labels["_key"]), "left")
        .select(
            F.collate(F.col("_label"), "UTF8_BINARY").alias("district"),
            "device_type",
            "metric_name",
            round_half_away("_avg", 2).alias("avg_val"),
            round_half_away("_min", 2).alias("min_val"),
            round_half_away("_max", 2).alias("max_val"),
            "sample_count",
        )
        .orderBy(F.asc_nulls_last("district"), F.desc("avg_val"))
    )


def silent_devices_by_district(
    readings: DataFrame,
    as_of: datetime | str,
    active: timedelta = timedelta(days=7),
    silence: timedelta = timedelta(days=1),
) -> DataFrame:
    """Per district, devices that reported in the week before the last day but not since.

    Only readings from ``as_of - silence - active`` on are read (partition
    pruned), unlike ``stale_devices``, which needs all history. A device that
    moved district shows up for the district it left. Districts and ids are
    compared exactly; null districts form their own group.
    """
    quiet_from = instant(as_of) - silence
    recent = readings.filter(since(as_of, silence + active))
    return (
        recent.groupBy("district", "device_id")
        .agg(
            F.max("event_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
        )
        .filter(F.col("last_seen") < ts_lit(quiet_from))
        .orderBy(F.asc_nulls_last("district"), "last_seen", "device_id")
    )
