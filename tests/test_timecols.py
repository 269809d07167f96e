"""Event-time parsing and ISO 8601 text."""

from datetime import datetime

from pyspark.sql import functions as F

from citypulse.functions.timecols import iso_utc, parse_event_time, partition_columns

CASES = {
    "2024-01-01T09:00:00+10:00": datetime(2023, 12, 31, 23, 0),
    "2024-01-01T09:00:00-05:00": datetime(2024, 1, 1, 14, 0),
    "2024-01-01T09:00:00Z": datetime(2024, 1, 1, 9, 0),
    "2024-01-01 09:00:00": datetime(2024, 1, 1, 9, 0),
    "2024-01-01T09:00:00.5": datetime(2024, 1, 1, 9, 0, 0, 500000),
    "2024-01-01T09:00:00.123456Z": datetime(2024, 1, 1, 9, 0, 0, 123456),
    "2024-01-01": datetime(2024, 1, 1),
    "2024-01-01T09:00:00.1234567Z": None,
    "2024-02-30T00:00:00Z": None,
    "2024-01-01T09:00:00+1000": None,
    "09:00:00": None,
    "2024": None,
    "01/02/2024 09:00": None,
    "not-a-time": None,
    "": None,
}


def test_parse_event_time(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    assert got == CASES


def test_iso_text_and_partitions(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 30, 23, 30),), (datetime(2026, 3, 1, 0, 0, 0, 120000),)], "ts timestamp"
    )
    rows = df.select(iso_utc("ts").alias("iso"), *[c.alias(n) for n, c in partition_columns(F.col("ts")).items()]).collect()
    assert [r.iso for r in rows] == ["2026-03-30T23:30:00+00:00", "2026-03-01T00:00:00.120000+00:00"]
    assert [(r.year, r.month, r.day) for r in rows] == [("2026", "03", "30"), ("2026", "03", "01")]
