"""Streamed series and alarms: late points, restarts, silence."""

from datetime import datetime, timedelta, timezone

import pytest

from citypulse.operators import alarms, monitoring
from citypulse.schemas import OPS_METRICS
from citypulse.streaming import monitoring as streamed
from citypulse.streaming.runner import read_stream
from tests.helpers import normalized

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds made-up data points (hours after T0, source, metric, value) to a stream and returns it."""
    feed = str(tmp_path / "feed")

    def add(*points):
        rows = [(None if h is None else T0 + h * HOUR, s, m, v) for h, s, m, v in points]
        spark.createDataFrame(rows, OPS_METRICS).write.mode("append").parquet(feed)
        return read_stream(spark, feed, "ops_metrics", max_files_per_trigger=1)

    return add


def test_late_point_corrects_a_reported_period(arrive, tmp_path):
    folder = str(tmp_path / "sums")
    series = lambda stream, until: {
        r.period_start.hour: r.value for r in streamed.metric_sum(stream, folder, 3600, until).collect()
    }
    stream = arrive((0.1, "api", "requests", 1.0), (5.0, "api", "requests", 2.0))
    assert series(stream, T0 + 5.5 * HOUR) == {0: 1.0}
    late = arrive((0.2, "api", "requests", 10.0), (0.3, "api", "requests", None), (None, "api", "requests", 9.0))
    assert series(late, T0 + 5.5 * HOUR) == {0: 11.0}
    assert series(late, None) == {0: 11.0, 5: 2.0}


def test_percentile_over_batches_equals_the_batch_job(spark, arrive, tmp_path):
    folder = str(tmp_path / "ranks")
    values = [float(v % 37) for v in range(250)]
    for part in (values[:90], values[90:], [None, 3.0]):
        stream = arrive(*[(0.01, "api", "latency_ms", v) for v in part], (2, None, "latency_ms", 1.0))
        result = streamed.metric_percentile(stream, folder)
    points = spark.read.parquet(str(tmp_path / "feed"))
    assert normalized(result.collect()) == normalized(monitoring.metric_percentile(points).collect())


def test_silent_hour_raises_the_alarm_without_further_points(arrive, tmp_path):
    folder = str(tmp_path / "alarms")
    stream = arrive((0.2, "processor", "invocations", 1.0))
    states = lambda hours: [
        r.state for r in streamed.alarm_states(stream, folder, (alarms.STALL,), T0 + hours * HOUR)
        .orderBy("period_start").collect()
    ]
    assert states(0.5) == []
    assert states(1.5) == ["OK"]
    assert states(3) == ["OK", "ALARM", "ALARM"]


def test_condensed_points_give_the_same_states(spark, small_root):
    points = spark.read.parquet(f"{small_root}/ops_metrics.parquet")
    rows = streamed.condense_points(points)
    assert rows.count() < points.count()
    condensed = streamed.condensed_points(rows)
    assert normalized(alarms.evaluate(condensed).collect()) == normalized(alarms.evaluate(points).collect())


def test_notices_are_sent_once(arrive, tmp_path):
    folder = str(tmp_path / "notices")
    stream = arrive((0.2, "processor", "invocations", 1.0))
    sent = lambda s, hours: [
        (r.period_start.hour, r.to_state) for r in streamed.alarm_notices(s, folder, until=T0 + hours * HOUR).collect()
    ]
    assert sent(stream, 1) == []
    assert sent(stream, 2) == [(1, "ALARM")]
    assert sent(stream, 3) == [(1, "ALARM")]
    later = arrive((3.5, "processor", "invocations", 1.0), (4.5, "api", "requests", 1.0))
    assert sorted(sent(later, 5)) == [(1, "ALARM"), (4, "ALARM")]


def test_a_run_writes_only_the_days_it_touches(spark, arrive, tmp_path):
    """A replayed batch changes nothing, and days without new points keep their files."""
    folder = tmp_path / "days"
    files = lambda: {p for p in (folder / "days").rglob("*.parquet") if "day=" in str(p)}
    totals = lambda df: {(r.period_start.day, r.source): r.value for r in df.collect()}
    day = 24 * 3600
    streamed.metric_sum(arrive((1, "api", "requests", 1.0), (30, None, "requests", 2.0)), str(folder), day)
    before = files()
    got = totals(streamed.metric_sum(arrive((31, None, "requests", 3.0)), str(folder), day))
    assert got == {(2, "api"): 1.0, (3, None): 5.0}
    assert {p for p in before if "day=2026-03-02" in str(p)} <= files() and len(files()) == 2
    # The second batch is run again, as after a stop before it was marked as done.
    (last,) = (folder / "checkpoint" / "commits").glob("1")
    last.unlink()
    for checksum in (folder / "checkpoint" / "commits").glob(".1.crc"):
        checksum.unlink()
    assert totals(streamed.metric_sum(arrive(), str(folder), day)) == got
