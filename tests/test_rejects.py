"""What refining drops, and events that arrive late. All events are made up."""

import json
from collections import Counter
from datetime import date

from citypulse.operators.refine import late_arrivals, rejects
from citypulse.plans import refinery

GOOD = {"device_id": "a", "location": {"lat": 1, "lon": 2}, "timestamp": "2026-03-02T10:00:00Z", "metrics": {"x": 1}}


def line(**changes):
    return json.dumps({k: v for k, v in (GOOD | changes).items() if v != "gone"})


def test_first_reason_of_every_dropped_entry(spark):
    lines = {
        "ok": line(), "bad": "{bad", "list": "[1]", "blank": " \t", "none": line(metrics={}), "text": line(metrics={"x": "n/a", "y": 1}),
        "missing": line(metrics="gone"), "id": line(device_id=None, timestamp="never", metrics={"x": None, "y": 2}),
        "time": line(timestamp="never", metrics={"x": None}), "value": line(metrics={"x": None, "y": 2}, location={"lat": 91, "lon": 2}),
        "lat": line(location="gone"), "lon": line(location={"lat": 90, "lon": 180.5}), "twin": line(location={"lat": 90, "lon": None}),
    }
    rows = [(f"raw/{k}", v) for k, v in lines.items()] + [("raw/twin", lines["twin"])]
    got = rejects(spark.createDataFrame(rows, "object_key string, line string")).collect()
    assert all(r.line == lines[r.object_key[4:]] for r in got)
    assert Counter((r.object_key[4:], r.device_id, r.metric_name, r.reason) for r in got) == Counter({
        ("bad", None, None, "malformed"): 1, ("list", None, None, "malformed"): 1, ("none", "a", None, "no_metrics"): 1,
        ("text", "a", None, "no_metrics"): 1, ("missing", "a", None, "no_metrics"): 1, ("id", None, "x", "device_id"): 1,
        ("id", None, "y", "device_id"): 1, ("time", "a", "x", "event_timestamp"): 1, ("value", "a", "x", "metric_value"): 1,
        ("value", "a", "y", "latitude"): 1, ("lat", "a", "x", "latitude"): 1, ("lon", "a", "x", "longitude"): 1, ("twin", "a", "x", "longitude"): 2,
    })


def test_rejects_number_what_the_quality_report_counts(spark, odd_root):
    report = refinery.refine_quality_report(spark, odd_root).first()
    found = refinery.refine_rejects(spark, odd_root)
    assert found.where("metric_name is null").count() == report.events_without_metrics > 0
    assert found.where("metric_name is not null").count() == report.dropped > 0


def test_late_by_more_than_a_day(spark):
    stamped = lambda event, processed: line(timestamp=event, processed_at=processed, metrics={"x": 1, "y": 2, "z": None})
    lines = [
        stamped("2026-03-04T10:00:00Z", "2026-03-05T10:00:00Z"),  # exactly 24 hours
        stamped("2026-03-04T09:59:59Z", "2026-03-05T10:00:00Z"),
        stamped("2026-03-04T09:59:59Z", "2026-03-05T10:00:00Z"),
        stamped("2026-03-04T00:00:00Z", "2026-03-09T10:00:00Z"),  # the client's time is not believed
        stamped("2026-03-03T23:00:00Z", None),
        stamped("2026-03-09T00:00:00Z", "2026-03-05T10:00:00Z"),
        line(timestamp="2026-03-01T00:00:00Z", metrics={"x": None}), line(timestamp="2026-03-01T00:00:00Z", device_id=None), "{bad",
    ]
    rows = spark.createDataFrame([(x, "2026", "03", "05") for x in lines], "line string, year string, month string, day string")
    day = lambda d: date(2026, 3, d)
    assert sorted(map(tuple, late_arrivals(rows).collect())) == [(day(5), day(3), 1, 2, 1), (day(5), day(4), 2, 4, 1)]
