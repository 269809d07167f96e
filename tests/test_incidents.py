"""Incidents equal those found by walking through the alarms' history in order."""

from datetime import datetime, timedelta, timezone

import pytest

from citypulse.operators.incidents import incident_report
from citypulse.plans import operations
from citypulse.sources.tables import read_table

STATES = "alarm string, period_start timestamp, period_seconds int, state string"


def by_walking(states, errors, failures, readings):
    found = []
    for s in sorted((r for r in states if r.state == "ALARM"), key=lambda r: r.period_start):
        end = s.period_start + timedelta(seconds=s.period_seconds)
        if found and s.period_start <= found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
            found[-1][2].add(s.alarm)
        else:
            found.append([s.period_start, end, {s.alarm}])
    within = lambda times, a, b: sum(a <= t < b for t in times)
    return [(a, b, ",".join(sorted(names)), within(errors, a, b), within(failures, a, b), within(readings, a, b)) for a, b, names in found]


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_given_tables(spark, request, scale):
    root = request.getfixturevalue(scale)
    logs = read_table(spark, root, "function_logs").where("message like '%ERROR%'")
    times = lambda df, c: [r[0] for r in df.select(c).collect()]
    expected = by_walking(
        operations.alarm_states(spark, root).collect(), times(logs, "ts"), times(operations.job_failure_alerts(spark, root), "ts"),
        times(read_table(spark, root, "telemetry_readings"), "event_timestamp"),
    )
    got = [tuple(r) for r in operations.incident_report(spark, root).orderBy("started_at").collect()]
    assert got == expected and len(got) > 3


def test_periods_that_touch_over_days_are_one_incident(spark):
    at = lambda *t: datetime(2026, 3, *t, tzinfo=timezone.utc)
    states = [("stall", at(1, 22) + timedelta(hours=h), 3600, "ALARM") for h in range(30)]
    states += [("lag", at(3, 4), 60, "ALARM"), ("lag", at(3, 4, 1), 60, "OK"), ("api", at(3, 4, 5), 300, "ALARM")]
    naive = lambda t: t.replace(tzinfo=None)
    logs = spark.createDataFrame([(t, m) for t in (at(1, 22), at(3, 4, 0), at(3, 4, 1)) for m in ("an ERROR", "no error")] * 2, "ts timestamp, message string")
    none = spark.createDataFrame([], "ts timestamp, event_timestamp timestamp")
    got = [tuple(r) for r in incident_report(spark.createDataFrame(states, STATES), logs, none, none).orderBy("started_at").collect()]
    assert got == [(naive(at(1, 22)), naive(at(3, 4, 1)), "lag,stall", 4, 0, 0), (naive(at(3, 4, 5)), naive(at(3, 4, 10)), "api", 0, 0, 0)]
    assert incident_report(spark.createDataFrame([], STATES), logs, none, none).count() == 0
