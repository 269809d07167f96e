"""Readings recovered from events that refining drops. Events written here are made up."""

import json
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timezone

from citypulse.functions.timecols import EVENT_TIME_SHAPE
from citypulse.operators.recovery import EVENT_FIELDS, recover
from citypulse.sources import lake
from citypulse.sources.tables import read_table
from citypulse.streaming.recovery import recover_rejects

NOON = datetime(2026, 3, 2, 12)
KNOWN = "device_id string, event_timestamp timestamp, latitude double, longitude double, district string"


def event(hour=12, gone=(), **changes):
    whole = {"device_id": "a", "location": {"lat": 1, "lon": 2, "district": "old"}, "timestamp": f"2026-03-02T{hour:02d}:00:00Z", "metrics": {"x": 1}} | changes
    return json.dumps({k: v for k, v in whole.items() if k not in gone})


def outcomes(spark, lines, known=()):
    rows = recover(spark.createDataFrame([(x,) for x in lines], "line string"), spark.createDataFrame(list(known), KNOWN)).collect()
    return Counter((r.metric_name, r.metric_value, r.district, r.reason) for r in rows)


def test_metrics_at_the_top_and_partly_unreadable(spark):
    flat = event(gone=["metrics"], pm25=4.5, lux=float("nan"), note="7", status=3, on=True)
    got = outcomes(spark, [event(), flat.replace("NaN", "8"), flat.replace("NaN", "8"), event(metrics={"x": "n/a", "y": 2, "z": None}), event(metrics=None, w=1)])
    assert got == {
        ("pm25", 4.5, "old", None): 2, ("lux", 8.0, "old", None): 2, ("y", 2.0, "old", None): 1,
        ("x", None, "old", "metric_value"): 1, ("z", None, "old", "metric_value"): 1, (None, None, "old", "no_metrics"): 1,
    }


def test_position_of_the_latest_reading_up_to_the_event_else_the_first_after(spark):
    at = lambda hour, minute=0: NOON.replace(hour=hour, minute=minute)
    known = [
        ("a", at(9), 5.0, 5.0, "nine"), ("a", at(9), 5.0, 5.0, None), ("a", at(9), 6.0, 1.0, "above"), ("a", at(12), 1.0, 1.0, "noon"),
        ("a", at(12, 1), 1.0, 1.0, "past noon"), ("b", at(23), 1.0, 1.0, "late"), ("b", at(23, 30), 1.0, 1.0, "later"), ("bad", at(1), 91.0, 1.0, "nowhere"),
    ]
    lost = {"gone": ["location"]}
    lines = [
        event(8, **lost), event(9, **lost), event(11, location={"lat": 99, "lon": 0, "district": "wrong"}), event(12, **lost), event(12, **lost), event(20, **lost),
        event(1, device_id="b", **lost), event(23, device_id="b", **lost), event(5, device_id="c", **lost), event(5, device_id="bad", **lost),
        event(5, device_id=None, **lost), event(timestamp="never", **lost), "{bad", "", event(13, metrics={"x": None}, **lost),
    ]
    assert Counter((k[2], k[3]) for k in outcomes(spark, lines, known).elements()) == {
        ("nine", None): 3, ("noon", None): 2, ("past noon", None): 1, ("late", None): 2, (None, "latitude"): 1, ("nowhere", "latitude"): 1,
        (None, "device_id"): 1, (None, "event_timestamp"): 1, (None, "malformed"): 1, ("past noon", "metric_value"): 1,
    }


def number(x):
    return isinstance(x, int | float) and not isinstance(x, bool)


def by_hand(lines, positions):
    """device, time, metric and place of every reading that only a repair lets through."""
    for line in lines:
        try:
            pairs = json.loads(line, object_pairs_hook=lambda p: dict(p) if len(dict(p)) == len(p) else 1 / 0)
            if not isinstance(pairs, dict) or pairs.get("device_id") is None or not re.match(EVENT_TIME_SHAPE, str(pairs.get("timestamp"))):
                continue
            time = datetime.fromisoformat(pairs["timestamp"])
        except (TypeError, ValueError, ZeroDivisionError):
            continue
        time = (time if time.tzinfo else time.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
        device = pairs["device_id"] if isinstance(pairs["device_id"], str) else json.dumps(pairs["device_id"], separators=(",", ":"))
        given = pairs.get("metrics", {k: v for k, v in pairs.items() if k not in EVENT_FIELDS and number(v)})
        given = given if isinstance(given, dict) else {}
        unreadable = "metrics" not in pairs or any(v is not None and not number(v) for v in given.values())
        place = pairs["location"] if isinstance(pairs.get("location"), dict) else {}
        lat, lon, district = (place.get(k) for k in ("lat", "lon", "district"))
        if not (number(lat) and number(lon) and -90 <= lat <= 90 and -180 <= lon <= 180):
            history = positions.get(device)
            if not history:
                continue
            times = sorted(history)
            lat, lon, _, district = min(history[times[max(bisect_right(times, time) - 1, 0)]])
        elif not unreadable:
            continue
        yield from ((device, time, k, lat, lon, district) for k, v in given.items() if number(v))


def test_given_tables_and_a_second_run(spark, odd_root, tmp_path):
    lines, readings = read_table(spark, odd_root, "telemetry_raw"), read_table(spark, odd_root, "telemetry_readings")
    positions = defaultdict(lambda: defaultdict(list))
    for r in readings.select("device_id", "event_timestamp", "latitude", "longitude", "district").distinct().collect():
        positions[r.device_id][r.event_timestamp].append((r.latitude, r.longitude, r.district is None, r.district or ""))
    expected = Counter((*x[:5], x[5] or None) for x in by_hand([r.line for r in lines.select("line").collect()], positions))
    raw, processed, home = (f"{tmp_path}/{n}" for n in ("raw", "processed", "home"))
    lines.select("line", "year", "month", "day").write.partitionBy("year", "month", "day").text(raw)
    lake.write_processed(readings, processed)
    for _ in range(2):
        found = recover_rejects(spark, raw, processed, home).where("reason is null")
        rows = found.select("device_id", "event_timestamp", "metric_name", "latitude", "longitude", "district").collect()
        assert Counter((*r[:5], r.district or None) for r in rows) == expected and expected.total() > 20
        assert lake.read_processed(spark, processed).count() == readings.count() + len(rows)
