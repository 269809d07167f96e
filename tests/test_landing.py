"""Landing counts and bulk loads against plain-Python statements of the rules."""

import base64
import binascii
import json
from collections import Counter

from pyspark.sql import functions as F

from citypulse.plans import refinery
from citypulse.sources.tables import read_table
from tests import python_rules as ref


def _decodes(data):
    try:
        raw = base64.b64decode(data, validate=True)
        text = raw.decode("utf-8")
    except (binascii.Error, ValueError):
        return False
    return ref.load_object(text) is not None


def test_landing_counts_match_python(spark, odd_root):
    records = read_table(spark, odd_root, "stream_records").dropDuplicates(["sequence_number"]).collect()
    read, written = Counter(), Counter()
    for r in records:
        hour = r.arrived_at.replace(minute=0, second=0, microsecond=0)
        read[hour] += 1
        written[hour] += _decodes(r.data)
    out = refinery.landing_counts(spark, odd_root).collect()
    assert {r.arrival_hour: (r.records_read, r.records_written, r.records_rejected) for r in out} == {
        h: (read[h], written[h], read[h] - written[h]) for h in read
    }


def test_bulk_load_files_hold_at_most_fifty_lines(spark, small_root):
    manifest = refinery.raw_bulk_load(spark, small_root)
    requests = read_table(spark, small_root, "telemetry_requests").collect()
    loadable = {r.request_id: r.body for r in requests if ref.load_object(r.body) is not None}
    rows = manifest.collect()
    assert sorted(r.request_id for r in rows) == sorted(loadable)
    assert max(Counter(r.object_key for r in rows).values()) <= 50
    for r in rows:
        assert r.object_key.startswith("raw/telemetry/year=2026/month=03/day=30/")
        line, body = json.loads(r.line), json.loads(loadable[r.request_id])
        body.setdefault("processed_at", "2026-03-30T23:30:00+00:00")
        assert line == body
    per_line = manifest.groupBy("line").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(x.n for x in per_line) == len(rows)


def test_batch_report_covers_every_record(spark, small_root):
    out = refinery.batch_landing_report(spark, small_root).collect()
    records = read_table(spark, small_root, "stream_records").select("sequence_number").distinct().count()
    assert sum(r.records_read for r in out) == records
    assert all(r.records_read == 10 for r in sorted(out, key=lambda r: r.batch)[:-1])
