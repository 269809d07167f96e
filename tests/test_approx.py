"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from citypulse.operators import analytics, monitoring
from citypulse.sources.tables import read_table


def test_daily_devices_within_five_percent(spark, small_root):
    r = read_table(spark, small_root, "telemetry_readings")
    approx = {(x.year, x.month, x.day): x for x in analytics.daily_volume_approx(r).collect()}
    exact = r.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("device_id").alias("d"))
    for row in exact.collect():
        got = approx[(row.year, row.month, row.day)]
        assert got.record_count == row.n
        assert abs(got.approx_unique_devices - row.d) <= 0.05 * row.d
    assert sum(x.record_count for x in approx.values()) == r.count()


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(rk - target) <= max(1, math.ceil(0.01 * n)) for rk in ranks)


def test_latency_percentiles_within_one_percent_rank(spark, small_root):
    r = read_table(spark, small_root, "telemetry_readings")
    lat = F.timestamp_diff("SECOND", "event_timestamp", "processed_at")
    values = {}
    for row in r.select("year", "month", "day", lat.alias("l")).where("l IS NOT NULL").collect():
        values.setdefault((row.year, row.month, row.day), []).append(row.l)
    for row in analytics.latency_percentiles_approx(r).collect():
        vals = values.get((row.year, row.month, row.day), [])
        assert row.samples == len(vals)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(vals, got, q)


def test_metric_percentile_approx_rank(spark, small_root):
    m = read_table(spark, small_root, "ops_metrics")
    window = F.window("ts", "300 seconds").start
    groups = {}
    for row in m.where("value IS NOT NULL").select(window.alias("p"), "source", "metric", "value").collect():
        groups.setdefault((row.p, row.source, row.metric), []).append(row.value)
    for row in monitoring.metric_percentile_approx(m).collect():
        vals = groups[(row.period_start, row.source, row.metric)]
        assert row.samples == len(vals)
        assert _rank_ok(vals, row.value, 0.99)
