"""Request validation and landing: brute-force comparison and edge cases."""

import json
from tests import python_rules as ref


def _canon(row):
    rid, code, msg, key, payload, added = row
    if isinstance(payload, str):
        payload = json.loads(payload)
    return (rid, code, msg, key, json.dumps(payload, sort_keys=True) if payload is not None else None, added)


def test_requests_to_readings_match_python(spark, odd_root):
    from citypulse.plans import refinery
    from tests.helpers import normalized

    requests = spark.read.parquet(f"{odd_root}/telemetry_requests.parquet").collect()
    expected = []
    for r in requests:
        _, code, _, _, payload, _ = ref.reply(r.request_id, r.received_at, r.body)
        if code != 200:
            continue
        payload.setdefault("processed_at", ref.isoformat(r.received_at))
        expected += ref.refine_line(json.dumps(payload))
    got = refinery.requests_to_readings(spark, odd_root).collect()
    assert normalized(got) == normalized(expected)
