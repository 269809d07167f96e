"""Physical-plan properties that matter at scale."""

from datetime import datetime

import pytest

from citypulse.operators import analytics, anomalies, refine
from citypulse.sources import lake

AS_OF = datetime(2026, 3, 30, 23, 30)


@pytest.fixture(scope="module")
def partitioned(spark, small_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("processed") / "telemetry_readings")
    lake.write_processed(spark.read.schema(lake.READINGS).parquet(f"{small_root}/telemetry_readings.parquet"), path)
    return lake.read_processed(spark, path)


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_prunes_partitions(partitioned):
    plan = analytics.district_stats(partitioned, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "20260323" in plan


def test_today_reads_one_partition(partitioned):
    plan = analytics.device_overview(partitioned, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "(day#" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_zscore_statistics_are_broadcast_at_run_time(partitioned):
    plan = executed(anomalies.zscore_anomalies(partitioned, AS_OF))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan.split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]


def test_refine_parses_each_line_once_without_python(spark, small_root):
    lines = spark.read.parquet(f"{small_root}/telemetry_raw.parquet")
    plan = refine.refine(lines)._jdf.queryExecution().executedPlan().toString()
    # One strict parse, and one of the rewritten text for lines that fail it.
    assert plan.count("parseJson") == 2
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_spike_window_is_not_one_partition_per_series(partitioned):
    from datetime import timedelta

    plan = executed(anomalies.spike_detection(partitioned, AS_OF, lookback=timedelta(days=7)))
    assert "_chunk" in plan
