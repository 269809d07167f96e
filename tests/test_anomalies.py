"""Anomaly operators: hand-computed cases and the blocked rolling mean against a plain window."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citypulse.operators import anomalies
from tests.helpers import normalized

AS_OF = datetime(2026, 3, 30, 23, 30)
COLUMNS = (
    "device_id string, device_type string, latitude double, longitude double, district string, "
    "event_timestamp timestamp, metric_name string, metric_value double, status string, "
    "processed_at timestamp, year string, month string, day string"
)


def reading(device, dtype, metric, value, ts, district="North"):
    return (device, dtype, 0.0, 0.0, district, ts, metric, float(value), "active", ts,
            f"{ts.year:04d}", f"{ts.month:02d}", f"{ts.day:02d}")


def test_zscore_nine_tens_and_a_hundred(spark):
    t = AS_OF - timedelta(hours=1)
    rows = [reading(f"d{i}", "noise_sensor", "decibels", 10, t) for i in range(9)]
    rows.append(reading("d9", "noise_sensor", "decibels", 100, t))
    rows.append(reading("x", None, "decibels", 1000, t))  # null type never matches
    rows.append(reading("y", "water_meter", "flow_lpm", 5, t))  # one-row group: no stddev
    rows += [reading("z", "lux_meter", "lux", 3, t)] * 3  # constant group: stddev 0
    out = anomalies.zscore_anomalies(spark.createDataFrame(rows, COLUMNS), AS_OF).collect()
    assert len(out) == 1
    hit = out[0]
    assert (hit.device_id, hit.raw_value, hit.mean_val, hit.stddev_val, hit.z_score) == ("d9", 100.0, 19.0, 28.46, 2.85)


def test_zscore_year_baseline_scores_last_year_against_this_year(spark):
    this_year = [reading(f"d{i}", "noise_sensor", "decibels", 10 + (i % 2), datetime(2026, 3, 1, i)) for i in range(10)]
    last_year = [reading("old", "noise_sensor", "decibels", 500, datetime(2025, 12, 20))]
    df = spark.createDataFrame(this_year + last_year, COLUMNS)
    out = anomalies.zscore_year_baseline(df, AS_OF).collect()
    assert [r.device_id for r in out] == ["old"]
    assert out[0].mean_val == 10.5


def test_spike_series_cases(spark):
    base = AS_OF - timedelta(minutes=30)
    rows = []
    for device, values in (("a", [10, 30]), ("b", [10, 31]), ("c", [0, 5])):
        for i, v in enumerate(values):
            rows.append(reading(device, "t", "m", v, base + timedelta(minutes=i)))
    out = anomalies.spike_detection(spark.createDataFrame(rows, COLUMNS), AS_OF).collect()
    assert [(r.device_id, r.spike_ratio, r.rolling_avg) for r in out] == [("b", 3.1, 10.0)]


def test_spike_ignores_rows_before_lookback(spark):
    rows = [
        reading("a", "t", "m", 1, AS_OF - timedelta(hours=5)),
        reading("a", "t", "m", 10, AS_OF - timedelta(minutes=10)),
        reading("a", "t", "m", 100, AS_OF - timedelta(minutes=5)),
    ]
    out = anomalies.spike_detection(spark.createDataFrame(rows, COLUMNS), AS_OF).collect()
    assert [(r.metric_value, r.rolling_avg) for r in out] == [(100.0, 10.0)]


@pytest.mark.parametrize("busy", [200_000, 5])
def test_chunked_rolling_mean_equals_plain_window(spark, busy):
    rng = random.Random(7)
    start = datetime(2026, 3, 1)
    rows = []
    # One hot series spanning many hours, ties and repeated rows, sparse hours and small series.
    for i in range(700):
        ts = start + timedelta(minutes=rng.randrange(0, 60 * 30))
        rows.append(("hot", "m", float(rng.randrange(0, 50)), ts))
    for i in range(30):
        ts = start + timedelta(hours=40 + 3 * i, minutes=rng.randrange(0, 60))
        rows.append(("hot", "m", float(rng.randrange(0, 50)), ts))
    rows += rows[:40]
    rows += [(None, metric, value, ts + timedelta(minutes=7)) for _, metric, value, ts in rows[:200]]
    for d in range(20):
        for i in range(rng.randrange(1, 15)):
            rows.append((f"d{d}", "m", float(rng.randrange(0, 5)), start + timedelta(minutes=rng.randrange(0, 300))))
    df = spark.createDataFrame(rows, "device_id string, metric_name string, metric_value double, event_timestamp timestamp")
    blocked = anomalies.preceding_mean(df, ["device_id", "metric_name"], "event_timestamp", "metric_value", 10, busy=busy)
    w = Window.partitionBy("device_id", "metric_name").orderBy("event_timestamp", "metric_value").rowsBetween(-10, -1)
    plain = df.withColumn("rolling_avg", F.avg("metric_value").over(w))
    assert normalized(blocked.collect()) == normalized(plain.collect())
