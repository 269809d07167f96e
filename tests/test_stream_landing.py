"""Landing stream records exactly once. The records are made up."""

import base64
from datetime import datetime, timedelta

import pytest

from citypulse.schemas import TABLE_SCHEMAS
from citypulse.sources import lake
from citypulse.sources.lake import read_raw_zone
from citypulse.streaming import ingest
from citypulse.streaming.runner import read_stream

NOON = datetime(2026, 3, 10, 12)


def record(number, age_days=0, text='{"device_id":\n "d"}'):
    return (number, "d", NOON - timedelta(days=age_days), base64.b64encode(text.encode()).decode())


def frame(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["stream_records"]).coalesce(1)


def test_late_and_repeated_records_land_once(spark, tmp_path):
    feed, raw, log, checkpoint = (f"{tmp_path}/{n}" for n in ("feed", "raw", "log", "checkpoint"))
    batches = [
        [record(1), record(1), record(2)],
        [record(3, age_days=3), record(2)],
        [record(3, age_days=3), record(4, text="not JSON"), record(5, age_days=90)],
    ]
    for rows in batches:
        frame(spark, rows).write.mode("append").parquet(feed)
        ingest.land_raw(read_stream(spark, feed, "stream_records"), raw, log, checkpoint)
    entries = ingest.landing_log(spark, log).collect()
    assert sorted((r.sequence_number, r.reject_reason is None) for r in entries) == [(1, True), (2, True), (3, True), (4, False), (5, True)]
    lines = read_raw_zone(spark, raw).collect()
    assert sorted((r.year, r.month, r.day) for r in lines) == [
        ("2025", "12", "10"), ("2026", "03", "07"), ("2026", "03", "10"), ("2026", "03", "10")
    ]
    assert sorted(r.line for r in lines) == sorted(r.line for r in entries if r.line)


def test_files_are_added_once_despite_stops(spark, tmp_path):
    table, staged = f"{tmp_path}/table", f"{tmp_path}/staged"
    days = spark.range(20).selectExpr("cast(id as string) line", "id % 4 day").repartition(3)
    days.write.partitionBy("day").text(table)

    def stopped(folder):
        days.write.mode("overwrite").partitionBy("day").text(folder)
        (tmp_path / "staged/_SUCCESS").rename(tmp_path / "unfinished")
        raise KeyboardInterrupt

    def write(folder):
        days.write.mode("overwrite").partitionBy("day").text(folder)

    with pytest.raises(KeyboardInterrupt):
        lake.append_once(spark, stopped, staged, table)
    assert spark.read.text(table).count() == 20
    for _ in range(2):
        lake.append_once(spark, write, staged, table)
        assert spark.read.text(table).count() == 40


def test_replayed_batch_replaces_itself(spark, tmp_path):
    feed, raw, log = (f"{tmp_path}/{n}" for n in ("feed", "raw", "log"))
    frame(spark, [record(1)]).write.parquet(feed)
    ingest.land_raw(read_stream(spark, feed, "stream_records"), raw, log, f"{tmp_path}/checkpoint")
    rows = frame(spark, [record(1), record(2), record(3, age_days=3)])
    # As after a stop between the write and the commit of the batch.
    for _ in range(2):
        assert ingest.land_batch(rows, 1, "run-1", raw, log, f"{tmp_path}/staged") == 2
    assert read_raw_zone(spark, raw).count() == ingest.landing_log(spark, log).count() == 3
