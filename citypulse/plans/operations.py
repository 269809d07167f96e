"""Monitoring and alerting jobs over ``ops_metrics``, ``function_logs``,
``job_events`` and ``alert_subscribers`` under ``root``; incidents also count readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import alarms, incidents, monitoring
from citypulse.plans.defaults import REFINE_JOB
from citypulse.sources.lake import materialize
from citypulse.sources.tables import read_table, readings


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ops_metrics")


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "function_logs")


def metric_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each service metric per source in 5-minute periods."""
    return monitoring.metric_sum(_metrics(spark, root))


def metric_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank p99 of each service metric per source in 5-minute periods."""
    return monitoring.metric_percentile(_metrics(spark, root))


def metric_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p99 of each service metric per source in 5-minute periods, with counts."""
    return monitoring.metric_percentile_approx(_metrics(spark, root))


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    """All operations dashboard charts as one table of points."""
    return monitoring.dashboard_series(_metrics(spark, root))


def log_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log lines containing ERROR per function and 5-minute period."""
    return monitoring.log_error_counts(_logs(spark, root))


def log_phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Processor log lines reporting records written, per 5-minute period (batches)."""
    return monitoring.log_phrase_counts(_logs(spark, root))


def records_written_total(spark: SparkSession, root: str) -> DataFrame:
    """Batches and the total records the processor reports writing, per 5-minute period."""
    return monitoring.records_written_total(_logs(spark, root))


def error_alarm(spark: SparkSession, root: str) -> DataFrame:
    """The three error-count alarms over their 5-minute period grid."""
    return alarms.error_alarm(_metrics(spark, root))


def lag_alarm(spark: SparkSession, root: str) -> DataFrame:
    """The consumer-lag alarm over its 1-minute period grid."""
    return alarms.lag_alarm(_metrics(spark, root))


def stall_alarm(spark: SparkSession, root: str) -> DataFrame:
    """The pipeline-stall alarm over its hourly grid; empty hours breach."""
    return alarms.stall_alarm(_metrics(spark, root))


def alarm_states(spark: SparkSession, root: str) -> DataFrame:
    """State history of all five alarms, each on its own period grid."""
    return alarms.evaluate(_metrics(spark, root))


def _states(spark: SparkSession, root: str) -> DataFrame:
    # Transitions and status both read the state history twice; keep it once.
    return materialize(alarms.evaluate(_metrics(spark, root)), "alarm-states")


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Notified alarm state changes: entries into ALARM and recoveries of the error alarms."""
    return alarms.alarm_transitions(_states(spark, root))


def alarm_status(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each alarm and since when it has held."""
    return alarms.alarm_status(_states(spark, root))


def job_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert text for each failure state change of the refine job."""
    return alarms.job_failure_alerts(read_table(spark, root, "job_events"), REFINE_JOB)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Fan alerts out to subscribers and keep the outbox table in the shared folder."""
    outbox = alarms.alert_outbox(
        job_failure_alerts(spark, root),
        alarm_transitions(spark, root),
        read_table(spark, root, "alert_subscribers"),
    )
    return materialize(outbox, "alert-outbox")


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Post-incident report: alarms that were on together, with the errors, job failures and readings meanwhile."""
    return incidents.incident_report(alarm_states(spark, root), _logs(spark, root), job_failure_alerts(spark, root), readings(spark, root))
