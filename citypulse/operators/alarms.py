"""Threshold alarms, their transitions and status, job-failure alerts, the outbox.

Alarm evaluation (our definition of the hosted monitor's behaviour):

* periods are epoch-aligned; every alarm has one row per period of its own
  length from the period holding the earliest data point of the whole metrics
  table through the period holding the latest;
* a period's value is the sum (or nearest-rank p99) of the alarm metric's
  non-null points, null when there are none;
* a period breaches on a strict comparison; missing data breaches only when the
  rule says so;
* the state is ALARM when the period and the ``periods - 1`` before it all
  breach, otherwise OK; the first state is OK.

"n consecutive breaches" is evaluated without an ordered window over an
alarm's whole history (which would put every period of one alarm in one task):
each breaching period is copied forward onto the next ``n - 1`` periods and the
copies are counted per period, a plain distributed aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import jsonparse as J
from citypulse.functions.numeric import nearest_rank
from citypulse.functions.timecols import floor_to_period


@dataclass(frozen=True)
class AlarmRule:
    name: str
    source: str
    metric: str
    statistic: str  # "sum" or "p99"
    period: int  # seconds
    threshold: float
    above: bool  # breach when value > threshold (True) or value < threshold (False)
    periods: int  # consecutive breaching periods for ALARM
    missing_breaches: bool
    notify_recovery: bool


# The five alarms: name, metric, statistic, period, threshold, comparison,
# consecutive periods, whether missing data breaches, whether recovery notifies.
INGESTION_ERRORS = AlarmRule("ingestion_errors", "ingest", "errors", "sum", 300, 5, True, 2, False, True)
PROCESSOR_ERRORS = AlarmRule("processor_errors", "processor", "errors", "sum", 300, 5, True, 2, False, True)
API_5XX = AlarmRule("api_5xx", "api", "errors_5xx", "sum", 300, 10, True, 2, False, True)
CONSUMER_LAG = AlarmRule("consumer_lag", "stream", "iterator_age_ms", "p99", 60, 60000, True, 3, False, False)
STALL = AlarmRule("stall", "processor", "invocations", "sum", 3600, 1, False, 1, True, False)

ERROR_ALARMS = (INGESTION_ERRORS, PROCESSOR_ERRORS, API_5XX)
ALL_ALARMS = (INGESTION_ERRORS, PROCESSOR_ERRORS, API_5XX, CONSUMER_LAG, STALL)
JOB_FAILURE_STATES = ("FAILED", "TIMEOUT", "STOPPED")
# Source and detail type carried by the scheduler's job state-change events, and
# the alert text sent to subscribers (job name, state, start time).
JOB_EVENT_SOURCE = "aws.glue"
JOB_EVENT_TYPE = "Glue Job State Change"
JOB_ALERT_TEMPLATE = "ALERT: Glue job %s entered state %s (started: %s)"


def _micros(seconds: int) -> int:
    return int(seconds) * 1_000_000


def data_span(metrics: DataFrame) -> tuple[int, int] | None:
    """Earliest and latest data point as epoch microseconds (one small aggregate)."""
    row = metrics.agg(
        F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def period_grid(spark: SparkSession, span: tuple[int, int] | None, rules) -> DataFrame:
    """One row per alarm and period of its length covering ``span``.

    The periods come from ``spark.range``, so the grid is generated in parallel
    slices rather than as one array in one row.
    """
    frames = []
    for rule in rules:
        step = _micros(rule.period)
        if span is None:
            continue
        first = span[0] - span[0] % step
        last = span[1] - span[1] % step
        frames.append(
            spark.range(first, last + 1, step).select(
                F.lit(rule.name).alias("alarm"),
                F.timestamp_micros("id").alias("period_start"),
                F.lit(rule.period).alias("period_seconds"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "alarm string, period_start timestamp, period_seconds int")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _period_values(metrics: DataFrame, rules) -> DataFrame | None:
    """alarm, period_start, value for every rule: one pass per statistic.

    Each point is tagged with the rules watching its metric (a CASE per rule on
    the literal rule list, no join), its period start is taken at that rule's
    period, and all sum rules (or all percentile rules) aggregate together.
    """
    out = None
    for statistic in ("sum", "p99"):
        chosen = [r for r in rules if r.statistic == statistic]
        if not chosen:
            continue
        tags = [
            F.when(
                (F.col("source") == r.source) & (F.col("metric") == r.metric),
                F.struct(F.lit(r.name).alias("alarm"), F.lit(_micros(r.period)).alias("step")),
            )
            for r in chosen
        ]
        points = (
            metrics.filter(F.col("value").isNotNull())
            .select("ts", "value", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
            .select(
                F.col("t.alarm").alias("alarm"),
                floor_to_period("ts", F.col("t.step")).alias("period_start"),
                "value",
            )
        )
        agg = F.sum("value") if statistic == "sum" else nearest_rank("value", 0.99)
        values = points.groupBy("alarm", "period_start").agg(agg.alias("value"))
        out = values if out is None else out.unionByName(values)
    return out


def _breach(rule: AlarmRule) -> Column:
    value = F.col("value")
    hit = value > F.lit(float(rule.threshold)) if rule.above else value < F.lit(float(rule.threshold))
    if rule.missing_breaches:
        return value.isNull() | hit
    return value.isNotNull() & hit


def evaluate(metrics: DataFrame, rules=ALL_ALARMS, span: tuple[int, int] | None = None) -> DataFrame:
    """State history of ``rules``: alarm, period_start, period_seconds, value, state."""
    spark = metrics.sparkSession
    if span is None:
        span = data_span(metrics)
    grid = period_grid(spark, span, rules)
    values = _period_values(metrics, rules)
    if values is None:
        return grid.withColumn("value", F.lit(None).cast("double")).withColumn("state", F.lit("OK"))
    rows = grid.join(values, ["alarm", "period_start"], "left")

    def per_rule(expression) -> Column:
        """A CASE on the alarm name choosing each rule's expression."""
        out = None
        for rule in rules:
            match = F.col("alarm") == rule.name
            out = F.when(match, expression(rule)) if out is None else out.when(match, expression(rule))
        return out

    breaching = rows.filter(per_rule(_breach).otherwise(F.lit(False)))

    # Copy each breaching period onto itself and the next n - 1 periods; a period
    # that receives n copies closes a run of n breaching periods.
    need = per_rule(lambda rule: F.lit(rule.periods))
    step = F.col("period_seconds").cast("bigint") * F.lit(1_000_000)
    copies = breaching.select(
        "alarm",
        "period_start",
        step.alias("_step"),
        need.alias("_need"),
        F.explode(F.sequence(F.lit(0), need - 1)).alias("_k"),
    ).select(
        "alarm",
        "_need",
        F.timestamp_micros(
            F.unix_micros("period_start") + F.col("_k").cast("bigint") * F.col("_step")
        ).alias("period_start"),
    )
    covered = (
        copies.groupBy("alarm", "period_start")
        .agg(F.count(F.lit(1)).alias("_run"), F.max("_need").alias("_need"))
        .filter(F.col("_run") >= F.col("_need"))
        .select("alarm", "period_start", F.lit(True).alias("_alarm"))
    )
    return rows.join(covered, ["alarm", "period_start"], "left").select(
        "alarm",
        "period_start",
        F.col("period_seconds").cast("int").alias("period_seconds"),
        F.col("value").cast("double").alias("value"),
        F.when(F.col("_alarm"), F.lit("ALARM")).otherwise(F.lit("OK")).alias("state"),
    )


def error_alarm(metrics: DataFrame) -> DataFrame:
    """The three error-count alarms: two consecutive 5-minute sums above threshold."""
    return evaluate(metrics, ERROR_ALARMS).drop("period_seconds")


def lag_alarm(metrics: DataFrame) -> DataFrame:
    """Consumer lag: p99 iterator age above one minute for three 1-minute periods."""
    return evaluate(metrics, (CONSUMER_LAG,)).drop("period_seconds")


def stall_alarm(metrics: DataFrame) -> DataFrame:
    """Pipeline stall: an hour with fewer than one processor invocation, or no data."""
    return evaluate(metrics, (STALL,)).drop("period_seconds")


def alarm_transitions(states: DataFrame, rules=ALL_ALARMS) -> DataFrame:
    """Notified state changes: every entry into ALARM, recoveries where the rule notifies.

    The previous state comes from an equi-join on the previous period start, not
    an ordered window, so history of one alarm is spread over all tasks.
    """
    prev = states.select(
        "alarm",
        F.timestamp_micros(
            F.unix_micros("period_start") + F.col("period_seconds").cast("bigint") * F.lit(1_000_000)
        ).alias("period_start"),
        F.col("state").alias("from_state"),
    )
    recovering = [r.name for r in rules if r.notify_recovery]
    changes = (
        states.join(prev, ["alarm", "period_start"], "left")
        .withColumn("from_state", F.coalesce("from_state", F.lit("OK")))
        .filter(F.col("state") != F.col("from_state"))
    )
    notified = (F.col("state") == "ALARM") | F.col("alarm").isin(recovering)
    return changes.filter(notified).select(
        "alarm", "period_start", "from_state", F.col("state").alias("to_state")
    )


def alarm_status(states: DataFrame) -> DataFrame:
    """Current state of each alarm and the start of its final unbroken run."""
    last = states.groupBy("alarm").agg(
        F.max_by("state", "period_start").alias("state"),
        F.min("period_start").alias("_first"),
    )
    other = (
        states.join(F.broadcast(last.select("alarm", F.col("state").alias("_last"))), "alarm")
        .filter(F.col("state") != F.col("_last"))
        .groupBy("alarm")
        .agg(
            F.max_by(
                F.timestamp_micros(
                    F.unix_micros("period_start")
                    + F.col("period_seconds").cast("bigint") * F.lit(1_000_000)
                ),
                "period_start",
            ).alias("_after_change")
        )
    )
    return last.join(other, "alarm", "left").select(
        "alarm", "state", F.coalesce("_after_change", "_first").alias("since")
    )


def job_failure_alerts(job_events: DataFrame, job: str) -> DataFrame:
    """Alert text for each state change of ``job`` into FAILED, TIMEOUT or STOPPED."""
    v = F.col("_v")
    source = J.text_of(v, "$.source")
    detail_type = J.text_of(v, "$['detail-type']")
    job_name = J.text_of(v, "$.detail.jobName")
    state = J.text_of(v, "$.detail.state")
    started = F.coalesce(J.text_of(v, "$.detail.startedOn"), F.lit(""))
    typed = (
        J.is_text(J.field(v, "$.source"))
        & J.is_text(J.field(v, "$['detail-type']"))
        & J.is_text(J.field(v, "$.detail.jobName"))
        & J.is_text(J.field(v, "$.detail.state"))
    )
    parsed = J.parse_once(job_events, "body").select("ts", source.alias("_source"), detail_type.alias("_type"),
                               job_name.alias("job_name"), state.alias("state"),
                               started.alias("_started"), typed.alias("_typed"))
    matched = parsed.filter(
        F.col("_typed")
        & (F.col("_source") == JOB_EVENT_SOURCE)
        & (F.col("_type") == JOB_EVENT_TYPE)
        & (F.col("job_name") == job)
        & F.col("state").isin(*JOB_FAILURE_STATES)
    )
    return matched.select(
        "ts",
        "job_name",
        "state",
        F.format_string(JOB_ALERT_TEMPLATE, "job_name", "state", "_started").alias("message"),
    )


def alert_outbox(job_alerts: DataFrame, transitions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One outbox row per alert and distinct email/SMS subscriber."""
    alerts = job_alerts.select(
        "ts", F.lit("job").alias("kind"), F.col("job_name").alias("subject"), "state"
    ).unionByName(
        transitions.select(
            F.col("period_start").alias("ts"),
            F.lit("alarm").alias("kind"),
            F.col("alarm").alias("subject"),
            F.col("to_state").alias("state"),
        )
    )
    subs = (
        subscribers.filter(F.col("protocol").isin("email", "sms") & F.col("endpoint").isNotNull())
        .select("protocol", "endpoint")
        .distinct()
    )
    return alerts.crossJoin(subs).select("ts", "kind", "subject", "state", "protocol", "endpoint")
