"""Recover readings that refining drops, where the event itself or the device's history allows it.

Three faults are repaired: metrics sent as top-level fields instead of a ``metrics`` object, metrics
of which some are unreadable, and a position that is missing or impossible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import jsonparse as J
from citypulse.functions.timecols import partition_columns
from citypulse.operators.refine import reject_reason, typed_events
from citypulse.schemas import PARTITION_COLUMNS, READING_COLUMNS
from citypulse.sources.lake import materialize

# Top-level fields that describe an event and are no metrics, even if they hold numbers.
EVENT_FIELDS = ("device_id", "device_type", "location", "timestamp", "status", "processed_at")


def readable_metrics(v: Column) -> Column:
    """The metrics of an event: unreadable values are null; without a metrics key, all other numbers at the top."""
    def numbers(path: str) -> Column:
        return F.transform_values(F.try_variant_get(v, path, "map<string,variant>"), lambda _k, x: J.number_of(x, "$"))

    flat = F.map_filter(numbers("$"), lambda k, x: ~k.isin(*EVENT_FIELDS) & x.isNotNull())
    return F.when(J.has_key(v, "metrics"), numbers("$.metrics")).otherwise(flat)


def last_known_positions(events: DataFrame, readings: DataFrame) -> DataFrame:
    """``events`` with latitude, longitude and district of their device's latest reading up to then, else its first after.

    Of readings at one time, the lowest latitude, longitude and district count. Events of devices without
    readings get nulls. Nearest readings are looked for within each hour of a device and
    then among its hours, so a device with a large share of all readings is spread over many tasks.
    """
    place = F.min(F.struct("latitude", "longitude", F.col("district").isNull().alias("unnamed"), "district")).alias("place")
    known = readings.join(events.select("device_id").distinct(), "device_id", "left_semi").groupBy("device_id", "event_timestamp").agg(place)
    asked = events.select("device_id", "event_timestamp", F.struct(*events.columns).alias("event"))
    line = materialize(known.unionByName(asked, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "event_timestamp")), "positions")

    placed = F.when(F.col("place").isNotNull(), F.col("event_timestamp"))
    hours = line.groupBy("device_id", "hour").agg(F.min_by("place", placed).alias("first"), F.max_by("place", placed).alias("last"))
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    hours = hours.select(
        "device_id", "hour",
        F.last("last", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    # A reading at the event's own time comes before it.
    within = Window.partitionBy("device_id", "hour").orderBy("event_timestamp", F.col("event").isNotNull())
    nearest = line.select(
        "device_id", "hour", "event",
        F.last("place", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("place", ignorenulls=True).over(within.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    found = nearest.where("event is not null").join(hours, ["device_id", "hour"]).select("event.*", F.coalesce("before", "earlier", "after", "later").alias("place"))
    return found.withColumns({c: F.col(f"place.{c}") for c in ("latitude", "longitude", "district")}).select(*events.columns)


def recover(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """What becomes of everything that refining ``lines`` drops, given the ``readings`` known so far.

    Returns the columns of a reading, then line and reason. Rows without a reason are readings
    that a repair has recovered; the others stay lost for that reason, which is the first rule that still
    fails. Readings that refining keeps are not returned. Repeated lines repeat their rows.
    """
    typed = typed_events(lines.where(F.regexp_like("line", F.lit(r"\S"))), keep=("line", "_v"))
    located = F.coalesce(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0), F.lit(False))
    events = typed.select(
        *[c for c in typed.columns if c not in ("metrics", "_v")], F.col("_v").isNull().alias("malformed"), located.alias("located"),
        (F.col("metrics").isNull() | ~located).alias("repaired"), F.coalesce("metrics", readable_metrics(F.col("_v"))).alias("metrics"),
    )
    complete = F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull()
    kept = ~F.col("repaired") & complete & (F.size("metrics") > 0) & F.forall(F.map_values("metrics"), lambda x: x.isNotNull())
    lost = materialize(events.where(~F.coalesce(kept, F.lit(False)) & (F.col("_barrier") >= 0)).drop("_barrier"), "lost-events")
    astray = ~F.col("located") & complete & (F.size("metrics") > 0)
    astray = F.coalesce(astray, F.lit(False))
    events = lost.where(~astray).unionByName(last_known_positions(lost.where(astray), readings))
    entries = events.select("*", F.explode_outer("metrics").alias("metric_name", "metric_value")).withColumn("reason", reject_reason(F.col("malformed")))
    return entries.where("reason is not null or repaired").select(
        *[c for c in READING_COLUMNS if c not in PARTITION_COLUMNS], *[c.alias(n) for n, c in partition_columns("event_timestamp").items()], "line", "reason"
    )
