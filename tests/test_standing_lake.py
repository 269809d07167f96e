"""Standing tables: refreshed, compacted and repaired. All events are made up."""

import json
from collections import Counter
from pathlib import Path

import pytest

from citypulse.operators.refine import raw_table_scan, refine
from citypulse.plans import standing
from citypulse.schemas import READINGS
from citypulse.sources import lake
from citypulse.streaming.refine import refine_incremental


def event(device, day="01", **more):
    place = {"lat": 1.0, "lon": 2.0, "district": "North"}
    return json.dumps({"device_id": device, "location": place, "timestamp": f"2026-03-{day}T10:00:00Z", "metrics": {"x": 1, "y": 2}} | more)


def drop(root, day, name, *lines):
    folder = Path(root, "year=2026", "month=03", f"day={day}")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines))


def files(spark, table):
    return {r[0] for r in spark.table(table).selectExpr("input_file_name()").collect()}


@pytest.fixture
def db(spark):
    name = "standing_test"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_refreshing_adds_each_file_once(spark, tmp_path, db):
    raw, home = f"{tmp_path}/raw", f"{tmp_path}/home"
    drop(raw, "02", "a.txt", event("a"), "{bad", "", "[1]", event(None), event("a", metrics={"x": "n/a"}))
    first = sorted(map(tuple, standing.refresh_lake(spark, raw, db, home).collect()))
    assert first == [("telemetry_processed", "2026", "03", "01", 2, 1), ("telemetry_raw", "2026", "03", "02", 3, 1)]
    assert sorted(map(tuple, standing.refresh_lake(spark, raw, db, home).collect())) == first
    drop(raw, "02", "b.txt", event("b"), event("b"))
    drop(raw, "03", "c.txt", event("c", "03"))
    standing.refresh_lake(spark, raw, db, home)
    lines = lake.read_raw_zone(spark, raw)
    for table, same in (("telemetry_raw", raw_table_scan(lines)), ("telemetry_processed", refine(lines))):
        got = spark.sql(f"SELECT to_json(struct(*)) FROM {db}.{table}")
        assert Counter(map(str, got.collect())) == Counter(map(str, same.selectExpr("to_json(struct(*))").collect()))


def test_compacting_keeps_every_line(spark, tmp_path, db):
    raw, table = f"{tmp_path}/raw/telemetry", f"{db}.lines"
    for i in range(9):
        drop(raw, "01", f"{i}.txt", event(f"d{i}"), "{bad", "", "  two  spaces ", event("same"))
    drop(raw, "02", "only.txt", event("z", "02"))
    readings, progress = f"{tmp_path}/readings", f"{tmp_path}/progress"
    refine_incremental(spark, raw, readings, progress)
    before = Counter(Path(p).read_text() for p in map(str, Path(raw).rglob("*.txt")))
    standing.declare_raw_lines(spark, table, raw)
    lines = Counter(spark.table(table).collect())
    assert sum(lines.values()) == 46
    report = [tuple(r) for r in standing.compact_raw_zone(spark, raw, table).collect()]
    assert report == [("2026", "03", "01", 45, 9, 1)]
    assert Counter(spark.table(table).collect()) == lines and len(files(spark, table)) == 2
    assert standing.compact_raw_zone(spark, raw, table).count() == 0
    assert Counter(Path(p).read_text() for p in map(str, Path(raw).rglob("*.txt"))) == before
    assert sum(r["records_read"] for r in refine_incremental(spark, raw, readings, progress)) == 0
    # A day larger than a file may be.
    drop(raw, "03", "big.txt", *["same line"] * 900)
    for i in range(20):
        drop(raw, "03", f"{i}.txt", "same line")
    standing.compact_raw_zone(spark, raw, table, size=2000)
    third = spark.table(table).where("day = '03'")
    assert third.count() == 920 and 2 <= third.selectExpr("input_file_name()").distinct().count() <= 10


def test_repair_moves_each_row_once(spark, tmp_path, db, monkeypatch):
    # Twelve readings of a day, five times each, compared in several shares.
    given = spark.range(60).selectExpr(
        "concat('d', id % 4) device_id", "'t' device_type", "1D latitude", "2D longitude", "'North' district",
        "timestampadd(HOUR, int(id % 3), timestamp'2026-03-01 10:00:00') event_timestamp", "'x' metric_name", "0D metric_value",
        "'active' status", "timestampadd(MINUTE, int(id), timestamp'2026-03-02 10:00:00') processed_at", "'2026' year", "'03' month", "'01' day",
    )
    lake.write_processed(given, f"{tmp_path}/t")
    write, moves = lake.write_processed, []

    def watched(readings, path, **how):
        rows = readings if how.get("clustered") else readings.hint("rebalance", "day")
        moves.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        write(readings, path, **how)

    monkeypatch.setattr(lake, "write_processed", watched)
    monkeypatch.setattr(standing, "SHARE", 10)
    assert [tuple(r) for r in standing.repair_repeated_readings(spark, f"{tmp_path}/t", f"{db}.r").collect()] == [("2026", "03", "01", 48)]
    left = spark.table(f"{db}.r").selectExpr("device_id", "hour(event_timestamp) - 10", "minute(processed_at)").collect()
    assert sorted(map(tuple, left)) == sorted((f"d{i % 4}", i % 3, i) for i in range(12))
    assert moves == [1]
