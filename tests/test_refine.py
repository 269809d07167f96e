"""Refinement of raw lines: brute-force comparison and hand-written edge cases."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from citypulse.operators import refine
from citypulse.plans import refinery
from tests import python_rules as ref
from tests.helpers import normalized


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_refine_matches_python_rules(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/telemetry_raw.parquet")
    expected = [row for (line,) in raw.select("line").collect() for row in ref.refine_line(line)]
    got = refine.refine(raw).collect()
    assert normalized(got) == normalized(expected)


def test_refine_edge_cases(spark):
    # Made-up events for the test.
    lines = [
        '{"device_id": "a", "location": {"lat": 90, "lon": -180, "district": "X"}, '
        '"timestamp": "2024-01-01T09:00:00+10:00", "metrics": {"t": 1.5, "u": null}}',
        '{"device_id": "b", "location": {"lat": 90.000001, "lon": 0}, "timestamp": "2024-01-01", "metrics": {"t": 1}}',
        '{"device_id": "", "location": {"lat": 0, "lon": 0}, "timestamp": "2024-01-01 10:00:00", "metrics": {"t": NaN}}',
        '{"device_id": 4123, "location": {"lat": 0, "lon": 0}, "timestamp": "2024-01-01T10:00:00Z", "metrics": {}}',
        '{"device_id": "c", "location": {"lat": 0, "lon": 0}, "timestamp": "2024-01-01T10:00:00Z", "metrics": {"t": "n/a", "v": 2}}',
        '{"device_id": "d", "location": {"lat": 0, "lon": 0}, "timestamp": "not-a-time", "metrics": {"t": 2}}',
        "{bad",
        "[1, 2]",
        "",
    ]
    rows = refine.refine(_lines(spark, lines)).collect()
    by_device = Counter(r.device_id for r in rows)
    assert by_device == Counter({"a": 1, "": 1})
    a = [r for r in rows if r.device_id == "a"][0]
    assert a.event_timestamp == datetime(2023, 12, 31, 23, 0)
    assert (a.year, a.month, a.day) == ("2023", "12", "31")
    nan_row = [r for r in rows if r.device_id == ""][0]
    assert nan_row.metric_value != nan_row.metric_value


def test_quality_counts_add_up(spark, small_root):
    report = refinery.refine_quality_report(spark, small_root).first().asDict()
    assert report["exploded_rows"] == report["passed"] + report["dropped"]
    assert report["events_without_metrics"] <= report["records_read"]
    passed = refine.refine(spark.read.parquet(f"{small_root}/telemetry_raw.parquet")).count()
    assert report["passed"] == passed


def test_refine_job_writes_partitioned_parquet(spark, small_root):
    out = refinery.refine_raw(spark, small_root)
    expected = refine.refine(spark.read.parquet(f"{small_root}/telemetry_raw.parquet"))
    assert normalized(out.collect()) == normalized(expected.collect())
    files = out.select(F.input_file_name().alias("f")).distinct().collect()
    assert all("/year=" in r.f and "/month=" in r.f and "/day=" in r.f for r in files)


def test_raw_table_scan_keeps_objects_only(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame(
        [
            ('{"device_id": 7, "metrics": {"a": 1, "b": null}, "location": {"lat": 1}}', "2026", "03", "01"),
            ('{"device_id": "x", "metrics": {"a": "oops"}}', "2026", "03", "02"),
            ("{bad", "2026", "03", "01"),
            ("null", "2026", "03", "01"),
        ],
        "line string, year string, month string, day string",
    )
    rows = refine.raw_table_scan(lines).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.device_id == "7"][0]
    assert first.metrics == {"a": 1.0, "b": None}
    assert first.location.lat == 1.0 and first.location.lon is None
    assert [r for r in rows if r.device_id == "x"][0].metrics is None
    assert len(refine.raw_table_scan(lines, day="2026-03-02").collect()) == 1


def test_raw_table_scan_matches_python(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/telemetry_raw.parquet")
    expected = []
    for r in raw.collect():
        scanned = ref.scan_line(r.line)
        if scanned is not None:
            expected.append((*scanned, r.year, r.month, r.day))
    got = []
    for r in refine.raw_table_scan(raw).collect():
        loc = tuple(r.location) if r.location is not None else None
        metrics = tuple(sorted(r.metrics.items())) if r.metrics is not None else None
        got.append((r.device_id, r.device_type, loc, r.timestamp, metrics, r.status, r.processed_at, r.year, r.month, r.day))

    def key(row):
        return repr(row).replace("nan", "NaN")

    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_quality_counts_match_python(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/telemetry_raw.parquet")
    counts = refine.QualityCounts()
    refine.refine(raw, counts).write.format("noop").mode("overwrite").save()
    assert counts.report() == ref.quality_counts([r.line for r in raw.select("line").collect()])


def test_raw_zone_round_trip(spark, small_root, tmp_path):
    from citypulse.sources import lake

    raw = spark.read.parquet(f"{small_root}/telemetry_raw.parquet")
    folder = str(tmp_path / "raw")
    raw.select("line", "year", "month", "day").write.partitionBy("year", "month", "day").text(folder)
    lines = lake.read_raw_zone(spark, folder)
    assert normalized(lines.select("line", "year", "month", "day").collect()) == normalized(
        raw.select("line", "year", "month", "day").collect()
    )
    day = raw.select("year", "month", "day").first()
    one = refine.raw_table_scan(lines, day=f"{day.year}-{day.month}-{day.day}")
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString()
    assert lake.raw_json_scan(spark, folder).count() == raw.count()


def test_refine_job_writes_no_data_when_nothing_passes(spark, tmp_path):
    import glob

    from citypulse.plans import refinery as jobs

    # Made-up lines that all fail: bad JSON, no device, no metrics.
    raw = str(tmp_path / "raw")
    _lines(spark, ["{bad", '{"metrics": {"a": 1}}', '{"device_id": "x"}']).write.parquet(raw)
    lines = spark.read.parquet(raw)
    out = str(tmp_path / "processed")
    report = jobs.refine_to_table(lines, out)
    assert report["passed"] == 0 and report["records_read"] == 3
    assert glob.glob(f"{out}/**/*.parquet", recursive=True) == []


def test_refine_job_registers_new_partitions(spark, small_root):
    from citypulse.plans import refinery as jobs
    from citypulse.sources import lake

    out = jobs.refine_raw(spark, small_root)
    files = out.select(F.input_file_name().alias("f")).first().f
    root = files.split("/year=")[0].replace("file://", "").replace("file:", "")
    table = lake.run_table(root)
    assert spark.table(table).count() == out.count()
    assert len(spark.sql(f"SHOW PARTITIONS {table}").collect()) == out.select("year", "month", "day").distinct().count()
