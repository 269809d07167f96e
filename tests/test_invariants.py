"""Results do not depend on how the input is split into partitions."""

import pytest

from citypulse.operators import alarms, analytics, anomalies, monitoring, refine
from citypulse.sources.tables import read_table
from tests.helpers import normalized

AS_OF = "2026-03-30T23:30:00"

CASES = {
    "district_stats": ("telemetry_readings", lambda df: analytics.district_stats(df, AS_OF)),
    "stale_devices": ("telemetry_readings", lambda df: analytics.stale_devices(df, AS_OF)),
    "spikes": ("telemetry_readings", lambda df: anomalies.spike_detection(df, AS_OF)),
    "zscore": ("telemetry_readings", lambda df: anomalies.zscore_year_baseline(df, AS_OF)),
    "dashboard": ("ops_metrics", monitoring.dashboard_series),
    "alarms": ("ops_metrics", alarms.evaluate),
    "refine": ("telemetry_raw", refine.refine),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_partitioning_does_not_change_results(spark, odd_root, name):
    table, run = CASES[name]
    df = read_table(spark, odd_root, table)
    one = run(df.coalesce(1)).collect()
    many = run(df.repartition(13)).collect()
    assert normalized(one) == normalized(many)
