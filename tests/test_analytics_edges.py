"""Hand-computed edge cases of the reports."""

from datetime import datetime, timedelta

from citypulse.operators import analytics
from tests.test_anomalies import COLUMNS, reading

AS_OF = datetime(2026, 3, 30, 23, 30)


def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_stale_boundary_is_strict(spark):
    rows = [
        reading("exact", "t", "m", 1, AS_OF - timedelta(minutes=30)),
        reading("older", "t", "m", 1, AS_OF - timedelta(minutes=30, microseconds=1)),
        reading("moved", "t", "m", 1, AS_OF - timedelta(days=2), district="Old"),
        reading("moved", "t", "m", 1, AS_OF - timedelta(minutes=1), district="New"),
    ]
    out = analytics.stale_devices(frame(spark, rows), AS_OF).collect()
    assert {(r.device_id, r.district) for r in out} == {("older", "North"), ("moved", "Old")}


def test_bucket_boundaries(spark):
    rows = [
        reading("a", "t", "m", 1, datetime(2026, 3, 30, 22, 14, 59, 999000)),
        reading("a", "t", "m", 3, datetime(2026, 3, 30, 22, 15)),
    ]
    out = analytics.bucket_average(frame(spark, rows), AS_OF).collect()
    assert [(r.bucket_15m, r.avg_value) for r in out] == [
        (datetime(2026, 3, 30, 22, 15), 3.0),
        (datetime(2026, 3, 30, 22, 0), 1.0),
    ]


def test_day_over_day_hours(spark):
    rows = [
        reading("a", "t", "co2_ppm", 400, datetime(2026, 3, 30, 5, 10)),
        reading("a", "t", "co2_ppm", 401.005, datetime(2026, 3, 30, 6, 10)),
        reading("a", "t", "co2_ppm", 390, datetime(2026, 3, 29, 6, 50)),
        reading("a", "t", "co2_ppm", 380, datetime(2026, 3, 29, 7, 50)),
        reading("a", "t", "pm25", 10, datetime(2026, 3, 30, 8, 0)),
    ]
    out = analytics.day_over_day(frame(spark, rows), AS_OF).collect()
    assert [(r.hr, r.avg_today, r.avg_yesterday, r.delta) for r in out] == [
        (5, 400.0, None, None),
        (6, 401.01, 390.0, 11.01),
    ]


def test_latency_truncates_toward_zero(spark):
    event = datetime(2026, 3, 30, 12, 0, 0, 900000)
    row = list(reading("a", "t", "m", 1, event))
    row[9] = datetime(2026, 3, 30, 12, 0, 2, 100000)
    late = list(reading("b", "t", "m", 1, event))
    late[9] = event - timedelta(seconds=1, microseconds=500000)
    out = analytics.processing_latency(frame(spark, [tuple(row), tuple(late)]), AS_OF).collect()
    assert [(r.record_count, r.max_latency_secs, r.avg_latency_secs) for r in out] == [(2, 1, 0.0)]


def test_coverage_grid_has_169_hours_and_marks_gaps(spark):
    rows = [reading("a", "t", "m", 1, datetime(2026, 3, 29, h, 30)) for h in range(24) if h != 5]
    out = analytics.coverage_gaps_aligned(frame(spark, rows), AS_OF).collect()
    assert len(out) == 169
    missing = {r.expected_hour for r in out if r.status == "MISSING"}
    assert datetime(2026, 3, 29, 5) in missing and datetime(2026, 3, 29, 6) not in missing
    assert out[0].expected_hour == datetime(2026, 3, 30)


def test_top_districts_ties_break_by_name_nulls_last(spark):
    t = datetime(2026, 3, 10)
    rows = [reading("a", "t", "temperature", 20, t, district=d) for d in ("b", "a", None, "c")]
    rows.append(reading("a", "t", "temperature", 30, t, district="z"))
    out = analytics.top_districts(frame(spark, rows), AS_OF, k=4).collect()
    assert [r.district for r in out] == ["z", "a", "b", "c"]
