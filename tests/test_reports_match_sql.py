"""Each query equals its DuckDB specification on the shipped tables."""

import pytest

from citypulse.operators import sql
from citypulse.plans import operations, reports
from tests.helpers import assert_same_rows

ORDERED = {
    "device_overview": ["total_events"],
    "device_summary": ["total_readings"],
    "stale_devices": ["last_seen"],
    "top_districts": ["district", "avg_metric"],
    "hourly_volume": ["hour_bucket", "event_count"],
    "bucket_average": ["bucket_15m"],
    "day_over_day": ["hr"],
    "processing_latency": ["hour_bucket"],
    "processing_health": ["hour_bucket", "record_count"],
    "coverage_gaps": ["expected_hour"],
    "coverage_gaps_aligned": ["expected_hour"],
    "daily_volume": ["year", "month", "day"],
    "zscore_anomalies": ["z_score"],
    "zscore_year_baseline": ["z_score"],
    "spike_detection": ["spike_ratio"],
    "spike_detection_week": ["spike_ratio"],
    "device_relocations": ["device_id", "first_seen", "district"],
    "silent_devices_by_district": ["district", "last_seen", "device_id"],
}


def plan(name):
    for module in (reports, operations):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_query_matches_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    df = plan(name)(spark, root)
    assert_same_rows(df, root, sql.load(name), ORDERED.get(name))
