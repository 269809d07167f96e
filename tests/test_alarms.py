"""Alarm rules on hand-made data points."""

from datetime import datetime, timedelta

from citypulse.operators import alarms, monitoring

SCHEMA = "ts timestamp, source string, metric string, value double"
T0 = datetime(2026, 3, 2, 0, 0)


def points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def states(df, name):
    return [r.state for r in df.filter(df.alarm == name).orderBy("period_start").collect()]


def test_two_breaches_in_a_row(spark):
    five = timedelta(minutes=5)
    rows = [(T0 + i * five, "ingest", "errors", v) for i, v in enumerate([6.0, 6.0, 5.0])]
    rows += [(T0 + (3 + i) * five, "processor", "errors", v) for i, v in enumerate([6.0, None, 6.0])]
    out = alarms.error_alarm(points(spark, rows))
    assert states(out, "ingestion_errors") == ["OK", "ALARM", "OK", "OK", "OK", "OK"]
    assert "ALARM" not in states(out, "processor_errors")


def test_stall_alarm_missing_breaches_and_transitions(spark):
    rows = [
        (T0, "api", "requests", 1.0),
        (T0 + timedelta(hours=1, minutes=5), "processor", "invocations", 1.0),
    ]
    st = alarms.evaluate(points(spark, rows))
    assert states(st, "stall") == ["ALARM", "OK"]
    changes = alarms.alarm_transitions(st).filter("alarm = 'stall'").collect()
    assert [(c.from_state, c.to_state) for c in changes] == [("OK", "ALARM")]
    status = {r.alarm: r for r in alarms.alarm_status(st).collect()}
    assert status["stall"].state == "OK" and status["stall"].since == T0 + timedelta(hours=1)


def test_lag_alarm_needs_three_breaching_minutes(spark):
    rows = [(T0 + timedelta(minutes=i), "stream", "iterator_age_ms", 70000.0) for i in range(4)]
    out = alarms.lag_alarm(points(spark, rows))
    assert states(out, "consumer_lag") == ["OK", "OK", "ALARM", "ALARM"]


def test_nearest_rank_percentile(spark):
    import math

    rows = []
    for n in (1, 2, 3, 99, 100, 101, 150, 250):
        t = T0 + timedelta(hours=n)
        rows += [(t, "api", "latency_ms", float(v)) for v in range(n, 0, -1)]
    out = {r.period_start: r.value for r in monitoring.metric_percentile(points(spark, rows)).collect()}
    for n in (1, 2, 3, 99, 100, 101, 150, 250):
        assert out[T0 + timedelta(hours=n)] == float(math.ceil(99 * n / 100))


def test_job_failure_alerts(spark):
    def body(state, job="city-telemetry-refine-prod", started=True):
        detail = f'"jobName": "{job}", "state": "{state}"' + (', "startedOn": "2026-03-02T00:00:00Z"' if started else "")
        return '{"source": "aws.glue", "detail-type": "Glue Job State Change", "detail": {' + detail + "}}"

    # Made-up job state events for the test.
    rows = [(T0, body(s)) for s in ("STOPPED", "ERROR", "SUCCEEDED", "failed")]
    rows += [(T0, body("FAILED", started=False)), (T0, body("TIMEOUT", job=" city-telemetry-refine-prod")), (T0, "{trunc")]
    df = spark.createDataFrame(rows, "ts timestamp, body string")
    out = alarms.job_failure_alerts(df, "city-telemetry-refine-prod").collect()
    assert sorted(r.message for r in out) == [
        "ALERT: Glue job city-telemetry-refine-prod entered state FAILED (started: )",
        "ALERT: Glue job city-telemetry-refine-prod entered state STOPPED (started: 2026-03-02T00:00:00Z)",
    ]
