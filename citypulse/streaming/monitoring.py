"""Continuous monitoring: period series, log counts, alarms and job alerts.

Each micro-batch is condensed to a few rows a period and merged into the days it
touches (``streaming.merged``), so a run costs what has arrived. Points may come in any
order and however late: one that comes after its period was reported corrects it.

Each job consumes what has arrived and returns the periods that are over at ``until``.
A running service passes the current time, so a silent hour shows without any further
point. Without it the input has ended, and every period is over.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timecols import floor_to_period, instant, ts_lit
from citypulse.operators import alarms, monitoring
from citypulse.sources.lake import materialize
from citypulse.streaming.merged import merged_days

SERIES = ["period_start", "source", "metric"]


def _over(rows: DataFrame, period: int, until: datetime | str | None) -> DataFrame:
    """Rows of periods that have ended at ``until``."""
    if until is None:
        return rows
    return rows.where(F.col("period_start") <= ts_lit(instant(until) - timedelta(seconds=period)))


def metric_sum(stream: DataFrame, folder: str, period: int = 300, until: datetime | str | None = None) -> DataFrame:
    """Per source, metric and period: sum of non-null values."""
    sums = merged_days(stream, lambda batch: monitoring.metric_sum(batch, period), {"value": F.sum}, "period_start", folder)
    return _over(sums, period, until)


def metric_percentile(
    stream: DataFrame, folder: str, period: int = 300, p: float = 0.99, until: datetime | str | None = None
) -> DataFrame:
    """Per source, metric and period: exact nearest-rank percentile, from counts of equal values."""

    def counts(batch: DataFrame) -> DataFrame:
        start = floor_to_period("ts", period * 1_000_000).alias("period_start")
        return batch.where("ts is not null and value is not null").groupBy(start, "source", "metric", "value").count()

    def ranked(counted: DataFrame) -> DataFrame:
        series = Window.partitionBy("day", *SERIES)
        places = counted.select(
            "day", *SERIES, "value",
            F.sum("count").over(series.orderBy("value")).alias("reached"),
            F.ceil(F.lit(Decimal(str(p))) * F.sum("count").over(series)).alias("rank"),
        )
        return places.where("reached >= rank").groupBy("day", *SERIES).agg(F.min("value").alias("value"))

    return _over(merged_days(stream, counts, {"count": F.sum}, "period_start", folder, derive=ranked), period, until)


def log_error_counts(
    stream: DataFrame, folder: str, period: int = 300, until: datetime | str | None = None
) -> DataFrame:
    """Per function and period: lines containing ERROR."""
    counts = merged_days(stream, lambda batch: monitoring.log_error_counts(batch, period), {"value": F.sum}, "period_start", folder)
    return _over(counts, period, until)


def job_failure_alerts(stream: DataFrame, job: str) -> DataFrame:
    """Alerts for the job's failure states as events arrive; malformed bodies are skipped."""
    return alarms.job_failure_alerts(stream, job)


def condense_points(points: DataFrame, rules=alarms.ALL_ALARMS) -> DataFrame:
    """Fewer rows from which ``rules`` can be evaluated: ts, source, metric, exact, total, n.

    Every metric becomes one sum for each stretch of time that divides all alarm periods;
    points of which an alarm needs a percentile are counted by their ``exact`` value.
    """
    whole = F.lit(False)
    for rule in rules:
        if rule.statistic != "sum":
            whole = whole | (F.col("source").eqNullSafe(rule.source) & F.col("metric").eqNullSafe(rule.metric))
    stretch = reduce(gcd, (rule.period for rule in rules)) * 1_000_000
    exact = F.when(whole, F.col("value")).alias("exact")
    return points.groupBy(floor_to_period("ts", stretch).alias("ts"), "source", "metric", exact).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")
    )


def condensed_points(rows: DataFrame) -> DataFrame:
    """Data points on which alarms evaluate as on those that ``condense_points`` was given."""
    values = F.when(F.col("exact").isNull(), F.array("total")).otherwise(F.array_repeat("exact", F.col("n").cast("int")))
    return rows.select("ts", "source", "metric", F.explode(values).alias("value"))


def alarm_states(
    stream: DataFrame, folder: str, rules=alarms.ALL_ALARMS, until: datetime | str | None = None
) -> DataFrame:
    """State history of ``rules``: alarm, period_start, period_seconds, value, state."""
    merge = {"total": F.sum, "n": F.sum}
    points = condensed_points(merged_days(stream, lambda batch: condense_points(batch, rules), merge, "ts", folder))
    span = alarms.data_span(points)
    if until is None or span is None:
        return alarms.evaluate(points, rules, span)
    now = int(instant(until).timestamp()) * 1_000_000
    ended = F.unix_micros("period_start") + F.col("period_seconds").cast("bigint") * 1_000_000 <= now
    return alarms.evaluate(points, rules, (span[0], now)).where(ended)


def alarm_notices(
    stream: DataFrame, folder: str, rules=alarms.ALL_ALARMS, until: datetime | str | None = None
) -> DataFrame:
    """Notified state changes, each added once to the log under ``folder``; returns the log.

    A change that a late point undoes stays in the log, as its notice has been sent.
    """
    spark, log = stream.sparkSession, f"{folder}/notices"
    states = materialize(alarm_states(stream, folder, rules, until), "alarm-states")
    changes = alarms.alarm_transitions(states, rules)
    changes.limit(0).write.mode("append").parquet(log)
    sent = spark.read.parquet(log)
    changes.join(sent, ["alarm", "period_start", "to_state"], "left_anti").select(*sent.columns).write.mode(
        "append"
    ).parquet(log)
    return spark.read.parquet(log)
