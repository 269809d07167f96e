"""The command-line runner lists jobs and writes a job's result."""

from citypulse.__main__ import jobs, main
from citypulse.operators import refine
from citypulse.session import shared_root
from citypulse.sources.lake import saved_query
from citypulse.sources.tables import read_table


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 40
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_job_result_is_written(spark, small_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_districts", small_root, "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert 0 < len(rows) <= 5 and set(rows[0].asDict()) == {"district", "avg_metric"}


def test_reporting_time_and_parameters(spark, small_root, tmp_path):
    rows = {}
    for day in ("2026-03-20 12:00:00", "2026-03-28 12:00:00"):
        out = str(tmp_path / day[:10])
        assert main(["hourly_volume", small_root, "--as-of", day, "--set", "lookback=2", "--out", out]) == 0
        rows[day] = spark.read.parquet(out).agg({"hour_bucket": "min"}).first()[0]
    assert [str(r)[:13] for r in rows.values()] == ["2026-03-20 10", "2026-03-28 10"]


def test_new_raw_files_reach_the_table_once(spark, small_root, tmp_path):
    raw, processed, table = str(tmp_path / "raw"), str(tmp_path / "processed"), "telemetry.cli_readings"
    lines = read_table(spark, small_root, "telemetry_raw")
    lines.select("line", "year", "month", "day").write.partitionBy("year", "month", "day").text(raw)
    job = ["refine_new_files", raw, "--set", f"processed_path={processed}", "--set", f"table={table}", "--rows", "1"]
    for _ in range(2):
        assert main(job) == 0
        assert spark.table(table).count() == refine.refine(lines).count() > 0


def test_saved_query_is_kept_in_order(spark, tmp_path):
    ordered = spark.range(0, 1000, 1, 7).selectExpr("id", "hash(id) AS h").orderBy("h")
    result = [r.h for r in saved_query(ordered, "ordered_for_test").collect()]
    assert result == sorted(result) and len(result) == 1000
    saved = spark.read.option("header", True).csv(f"{shared_root(spark)}/citypulse/results/ordered_for_test/*")
    assert saved.count() == 1000
