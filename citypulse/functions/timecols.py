"""Time helpers: reporting instants, lookbacks, partition predicates and periods.

All helpers assume a UTC session (see ``citypulse.session.use_utc``).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape accepted for event and processing times: a date, optionally followed by
# 'T' or a space and a time with up to 6 fraction digits, optionally 'Z' or an
# offset of +/-HH:MM. No offset means UTC; a date alone means midnight UTC.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"
_CANONICAL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def instant(value: datetime | str) -> datetime:
    """A UTC-aware ``datetime`` from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(instant(value)).cast("timestamp")


def date_parts(day: date | datetime) -> tuple[str, str, str]:
    """Zero-padded year, month and day strings, as the partition folders spell them."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def on_partition_day(day: date | datetime | str) -> Column:
    """Rows of one date partition; pushes down as a partition or Parquet filter."""
    if isinstance(day, str):
        day = date.fromisoformat(day[:10])
    y, m, d = date_parts(day)
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)


def partitions_from(day: date | datetime) -> Column:
    """Partitions dated on or after ``day``.

    The processed table is partitioned by the UTC date of ``event_timestamp``, so
    this is implied by any lower bound on the event time; adding it lets Spark
    prune whole folders instead of reading every file's footer.
    """
    y, m, d = date_parts(day)
    return F.concat(F.col("year"), F.col("month"), F.col("day")) >= F.lit(y + m + d)


def since(as_of: datetime | str, lookback: timedelta, column: str = "event_timestamp") -> Column:
    """``column >= as_of - lookback`` with no upper bound, plus partition pruning."""
    start = instant(as_of) - lookback
    return (F.col(column) >= ts_lit(start)) & partitions_from(start)


def utc_day(as_of: datetime | str) -> date:
    return instant(as_of).date()


def period_window(ts: Column | str, seconds: int) -> Column:
    """The epoch-aligned tumbling window of ``seconds`` holding ``ts``, named ``window``."""
    return F.window(ts, f"{int(seconds)} seconds").alias("window")


def floor_to_period(ts: Column | str, step_micros: Column | int) -> Column:
    """Start of the epoch-aligned period holding ``ts``, for a period given in
    microseconds (a literal or a per-row column, e.g. each rule's own period)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = step_micros if isinstance(step_micros, Column) else F.lit(int(step_micros))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def iso_utc(ts: Column | str) -> Column:
    """ISO 8601 text of a UTC instant, as Python's ``isoformat`` writes it.

    ``2026-03-30T23:30:00.120000+00:00``; the fraction is left out when it is zero.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def parse_event_time(text: Column | str) -> Column:
    """Parse event/processing time text; anything outside ``EVENT_TIME_SHAPE`` is null.

    A leading ``yyyy-MM-dd`` is required so reruns never depend on today's date.
    """
    text = F.col(text) if isinstance(text, str) else text
    dated = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).otherwise(
        F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    )
    with_zone = F.when(dated.rlike(r"(Z|[+-]\d{2}:\d{2})$"), dated).otherwise(
        F.concat(dated, F.lit("Z"))
    )
    return F.when(
        text.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(with_zone, F.lit(_CANONICAL_PATTERN)),
    )


def partition_columns(ts: Column | str) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of the UTC date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; may be negative."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)
