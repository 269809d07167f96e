"""Refine raw JSON event lines into one processed row per event and metric.

The steps are separate ``DataFrame -> DataFrame`` functions so the batch job
and the incremental stream share them:

``parse_events`` -> ``flatten_location`` -> ``parse_timestamps`` ->
``explode_metrics`` -> ``quality_filter`` -> ``with_partition_columns``.

Lines are parsed with a fixed schema read out of a VARIANT (never inferred);
a malformed line only yields nulls and is dropped by the quality filter, it
never fails the job. Everything is a narrow transformation: refining is one
scan and one write with no shuffle besides the writer's clustering.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from citypulse.functions import jsonparse as J
from citypulse.functions.timecols import parse_event_time, partition_columns
from citypulse.schemas import LOCATION, PARTITION_COLUMNS, READING_COLUMNS


def event_fields(v):
    """The raw event fields of a parsed JSON object ``v``, typed by the raw schema.

    Text fields take a non-text JSON value as its JSON text (4123 becomes
    '4123'); ``location`` is null unless it is an object; ``metrics`` is null
    unless every entry is a number or null.
    """
    loc = J.field(v, "$.location")
    location = F.when(
        J.type_of(loc).startswith("OBJECT"),
        F.struct(
            J.number_of(loc, "$.lat").alias("lat"),
            J.number_of(loc, "$.lon").alias("lon"),
            J.text_of(loc, "$.district").alias("district"),
        ).cast(LOCATION),
    )
    return [
        J.text_of(v, "$.device_id").alias("device_id"),
        J.text_of(v, "$.device_type").alias("device_type"),
        location.alias("location"),
        J.text_of(v, "$.timestamp").alias("timestamp"),
        J.metrics_of(v).alias("metrics"),
        J.text_of(v, "$.status").alias("status"),
        J.text_of(v, "$.processed_at").alias("processed_at"),
    ]


def _parsed(lines: DataFrame, text: str) -> DataFrame:
    # The parsed VARIANT is computed once per line and every field reads it. The
    # non-deterministic partition id in the same projection keeps the optimizer
    # from pushing later filters (quality rules) below the parse, which would
    # inline the whole parse into each predicate and parse every line again.
    return lines.withColumns({"_v": J.parse_object(text), "_barrier": F.spark_partition_id()})


def parse_events(lines: DataFrame, text: str = "line") -> DataFrame:
    """Raw events of JSON lines; lines that are not one JSON object give null fields."""
    keep = [c for c in lines.columns if c != text]
    return _parsed(lines, text).select(*keep, *event_fields(F.col("_v")), "_barrier")


def raw_table_scan(lines: DataFrame, day: str | None = None) -> DataFrame:
    """The raw zone as a typed table by arrival date, skipping lines that are not objects.

    ``day`` (``yyyy-MM-dd``) restricts the scan to one arrival partition; the
    predicate is on the partition columns so only that folder is read.
    """
    if day is not None:
        y, m, d = day[:4], day[5:7], day[8:10]
        lines = lines.filter((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    return (
        _parsed(lines.select("line", "year", "month", "day"), "line")
        .filter(F.col("_v").isNotNull())
        .select(*event_fields(F.col("_v")), "year", "month", "day")
    )


def flatten_location(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "latitude": F.col("location.lat"),
            "longitude": F.col("location.lon"),
            "district": F.col("location.district"),
        }
    ).drop("location")


def parse_timestamps(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "event_timestamp": parse_event_time("timestamp"),
            "processed_at": parse_event_time("processed_at"),
        }
    ).drop("timestamp")


def explode_metrics(events: DataFrame) -> DataFrame:
    """One row per metrics entry; a null or empty map gives no row."""
    keep = [c for c in events.columns if c != "metrics"]
    return events.select(*keep, F.explode("metrics").alias("metric_name", "metric_value"))


def quality_rule():
    """Rows kept: device id, event time and value present, coordinates in range.

    Null coordinates fail; '' as a device id passes; NaN values pass.
    """
    return (
        F.col("device_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.col("metric_value").isNotNull()
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )


def quality_filter(rows: DataFrame) -> DataFrame:
    return rows.filter(quality_rule())


def with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(partition_columns("event_timestamp"))


class QualityCounts:
    """Counts observed while the refined rows are written (no extra scan).

    When a run keeps no rows at all, adaptive execution may replace the empty
    part of the plan and its observed metrics with it; the counts are then
    taken by a direct aggregation over the same lines.
    """

    def __init__(self) -> None:
        self.lines = Observation("refine_lines")
        self.exploded = Observation("refine_exploded")
        self.passed = Observation("refine_passed")
        self.source: DataFrame | None = None

    def report(self) -> dict[str, int]:
        try:
            lines = self.lines.get
            exploded = int(self.exploded.get["exploded_rows"])
            passed = int(self.passed.get["passed"])
            read, without = int(lines["records_read"]), int(lines["events_without_metrics"])
        except (KeyError, Py4JJavaError):  # no metrics were observed
            if self.source is None:
                raise
            return recount(self.source)
        return {
            "records_read": read,
            "events_without_metrics": without,
            "exploded_rows": exploded,
            "dropped": exploded - passed,
            "passed": passed,
        }


def recount(lines: DataFrame) -> dict[str, int]:
    """The quality counts of refining ``lines``, by aggregation instead of observation."""
    events = _parsed(lines.select("line"), "line").select(
        F.coalesce(F.regexp_like("line", F.lit(r"\S")), F.lit(False)).alias("_read"),
        J.metrics_of(F.col("_v")).alias("metrics"),
    )
    entries = F.coalesce(F.size("metrics"), F.lit(0))
    row = events.agg(
        F.count_if("_read").alias("read"),
        F.count_if(F.col("_read") & (entries <= 0)).alias("without"),
        F.sum(F.when(entries > 0, entries).otherwise(0)).alias("exploded"),
    ).first()
    passed = refine(lines).count()
    exploded = int(row["exploded"] or 0)
    return {
        "records_read": int(row["read"]),
        "events_without_metrics": int(row["without"]),
        "exploded_rows": exploded,
        "dropped": exploded - passed,
        "passed": passed,
    }


def typed_events(lines: DataFrame, counts: QualityCounts | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed reading columns of each line, before metrics are exploded; ``keep`` names columns to pass on.

    One projection reads every field out of the parsed VARIANT and parses the
    times, so Spark analyses and compiles a few compact steps. The partition id
    is stated again here: it keeps the later quality filter on these columns.
    """
    parsed = _parsed(lines.select("line", *[c for c in keep if c in lines.columns and c != "line"]), "line")
    v = F.col("_v")
    loc = J.field(v, "$.location")
    is_object = J.type_of(loc).startswith("OBJECT")
    columns = [
        J.text_of(v, "$.device_id").alias("device_id"),
        J.text_of(v, "$.device_type").alias("device_type"),
        F.when(is_object, J.number_of(loc, "$.lat")).alias("latitude"),
        F.when(is_object, J.number_of(loc, "$.lon")).alias("longitude"),
        F.when(is_object, J.text_of(loc, "$.district")).alias("district"),
        parse_event_time(J.text_of(v, "$.timestamp")).alias("event_timestamp"),
        J.metrics_of(v).alias("metrics"),
        J.text_of(v, "$.status").alias("status"),
        parse_event_time(J.text_of(v, "$.processed_at")).alias("processed_at"),
        F.spark_partition_id().alias("_barrier"),
        *keep,
    ]
    if counts is None:
        return parsed.select(*columns)
    nonblank = F.coalesce(F.regexp_like("line", F.lit(r"\S")), F.lit(False)).alias("_nonblank")
    typed = parsed.select(*columns, nonblank)
    empty = F.col("metrics").isNull() | (F.size("metrics") == 0)
    return typed.observe(
        counts.lines,
        F.count_if("_nonblank").alias("records_read"),
        F.count_if(F.col("_nonblank") & empty).alias("events_without_metrics"),
    ).drop("_nonblank")


def refine(lines: DataFrame, counts: QualityCounts | None = None) -> DataFrame:
    """Whole refinement of a DataFrame with a ``line`` column into readings.

    Equivalent to ``parse_events`` -> ``flatten_location`` -> ``parse_timestamps``
    -> ``explode_metrics`` -> ``quality_filter`` -> ``with_partition_columns``.
    With ``counts``, the lines read, events without metrics, exploded rows and
    passed rows are observed on the way; they are filled once the result has
    been written or otherwise fully consumed.
    """
    if counts is not None:
        counts.source = lines
    rows = explode_metrics(typed_events(lines, counts))
    if counts is not None:
        rows = rows.observe(counts.exploded, F.count(F.lit(1)).alias("exploded_rows"))
    # The filter names the barrier column so it stays above the parse.
    kept = rows.filter(quality_rule() & (F.col("_barrier") >= 0))
    kept = kept.select(
        *[c for c in READING_COLUMNS if c not in ("year", "month", "day")],
        *[c.alias(n) for n, c in partition_columns("event_timestamp").items()],
    )
    if counts is not None:
        kept = kept.observe(counts.passed, F.count(F.lit(1)).alias("passed"))
    return kept


def reject_reason(malformed: Column) -> Column:
    """Why a metric entry, or a line without any, gives no reading: the first rule it fails, or null."""
    return (
        F.when(malformed, "malformed")
        .when(F.col("metric_name").isNull(), "no_metrics")
        .when(F.col("device_id").isNull(), "device_id")
        .when(F.col("event_timestamp").isNull(), "event_timestamp")
        .when(F.col("metric_value").isNull(), "metric_value")
        .when(~F.coalesce(F.col("latitude").between(-90.0, 90.0), F.lit(False)), "latitude")
        .when(~F.coalesce(F.col("longitude").between(-180.0, 180.0), F.lit(False)), "longitude")
    )


def rejects(lines: DataFrame) -> DataFrame:
    """What refining ``lines`` (object_key, line) drops, with the first reason that applies.

    A line without metric entries gives one row: ``malformed`` if it is not one JSON object,
    else ``no_metrics``. Every dropped entry gives one row, whose reason is the column that
    fails. Blank lines are ignored.
    """
    typed = typed_events(lines.where(F.regexp_like("line", F.lit(r"\S"))), keep=("object_key", "line", "_v"))
    columns = [c for c in typed.columns if c != "metrics"]
    entries = typed.select(*columns, F.explode_outer("metrics").alias("metric_name", "metric_value"))
    reason = reject_reason(F.col("_v").isNull())
    found = entries.select("object_key", "line", "device_id", "metric_name", reason.alias("reason"), "_barrier")
    return found.where(F.col("reason").isNotNull() & (F.col("_barrier") >= 0)).drop("_barrier")


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per arrival and event day: events that arrived more than 24 hours after they happened.

    Only events of which refining keeps a reading count. They arrived at ``processed_at`` if that
    lies on their arrival day, else at its start, as clients may set that time themselves.
    """
    events = typed_events(lines, keep=PARTITION_COLUMNS)
    kept = F.size(F.filter(F.map_values("metrics"), lambda x: x.isNotNull()))
    located = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    day = F.to_date(F.concat_ws("-", *PARTITION_COLUMNS))
    arrival = F.when(F.to_date("processed_at") == day, F.col("processed_at")).otherwise(day.cast("timestamp"))
    late = F.col("event_timestamp") < arrival - F.expr("INTERVAL 24 HOURS")
    return (
        events.where(F.col("device_id").isNotNull() & located & late & (kept > 0) & (F.col("_barrier") >= 0))
        .groupBy(day.alias("arrival_date"), F.to_date("event_timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("late_events"), F.sum(kept).cast("bigint").alias("late_readings"), F.countDistinct("device_id").alias("late_devices"))
    )
