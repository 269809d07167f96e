"""Plain-Python statements of the refine and ingest rules, used as brute-force
checks of the Spark operators on small inputs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$")


class Duplicate(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def load_object(text):
    """The JSON object in ``text`` or None (bad JSON, non-objects, repeated keys)."""
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=_no_dupes)
    except (ValueError, Duplicate):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
        return {True: "Infinity", False: "-Infinity"}[value > 0] if math.isinf(value) else "NaN"
    return json.dumps(value, separators=(",", ":"))


def as_number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def parse_time(text):
    if not isinstance(text, str) or not SHAPE.match(text):
        return None
    s = text.replace(" ", "T", 1) if len(text) > 10 else text + "T00:00:00"
    if not (s.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", s)):
        s += "+00:00"
    s = s.replace("Z", "+00:00")
    try:
        value = datetime.fromisoformat(s)
    except ValueError:
        return None
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def refine_line(line):
    """Readings of one raw line as tuples in the processed column order."""
    obj = load_object(line)
    if obj is None:
        return []
    metrics = obj.get("metrics")
    if not isinstance(metrics, dict):
        return []
    if any(v is not None and as_number(v) is None for v in metrics.values()):
        return []
    loc = obj.get("location")
    lat = lon = district = None
    if isinstance(loc, dict):
        lat, lon, district = as_number(loc.get("lat")), as_number(loc.get("lon")), as_text(loc.get("district"))
    device_id = as_text(obj.get("device_id"))
    ts = parse_time(obj.get("timestamp"))
    pts = parse_time(obj.get("processed_at"))
    out = []
    for name, value in metrics.items():
        value = as_number(value)
        if device_id is None or ts is None or value is None:
            continue
        if lat is None or lon is None or not (-90 <= lat <= 90) or not (-180 <= lon <= 180):
            continue
        out.append((
            device_id, as_text(obj.get("device_type")), lat, lon, district, ts, name, value,
            as_text(obj.get("status")), pts, f"{ts.year:04d}", f"{ts.month:02d}", f"{ts.day:02d}",
        ))
    return out


def _falsy(value):
    return value is None or value in ("", 0, False) or value == [] or value == {}


def isoformat(ts: datetime) -> str:
    return ts.replace(tzinfo=timezone.utc).isoformat()


def reply(request_id, received_at, body):
    obj = load_object(body)
    if obj is None:
        return (request_id, 400, "invalid JSON", None, None, None)
    added = "timestamp" not in obj
    dev = obj.get("device_id")
    if _falsy(dev) and not (isinstance(dev, float) and math.isnan(dev)):
        return (request_id, 400, "device_id is required", None, None, None)
    if not isinstance(dev, str):
        return (request_id, 400, "device_id must be a string", None, None, None)
    payload = dict(obj)
    if added:
        payload["timestamp"] = isoformat(received_at)
    return (request_id, 200, "Data ingested", dev, payload, added)


def scan_line(line):
    """The typed raw event of one line, or None when the line is not one object."""
    obj = load_object(line)
    if obj is None:
        return None
    loc = obj.get("location")
    location = None
    if isinstance(loc, dict):
        location = (as_number(loc.get("lat")), as_number(loc.get("lon")), as_text(loc.get("district")))
    metrics = obj.get("metrics")
    if isinstance(metrics, dict) and all(v is None or as_number(v) is not None for v in metrics.values()):
        metrics = tuple(sorted((k, as_number(v)) for k, v in metrics.items()))
    else:
        metrics = None
    return (
        as_text(obj.get("device_id")), as_text(obj.get("device_type")), location,
        as_text(obj.get("timestamp")), metrics, as_text(obj.get("status")), as_text(obj.get("processed_at")),
    )


def quality_counts(lines):
    read = without = exploded = passed = 0
    for line in lines:
        if line is None or not line.strip():
            continue
        read += 1
        scanned = scan_line(line)
        entries = scanned[4] if scanned else None
        if not entries:
            without += 1
            continue
        exploded += len(entries)
        passed += len(refine_line(line))
    return {"records_read": read, "events_without_metrics": without, "exploded_rows": exploded,
            "dropped": exploded - passed, "passed": passed}
