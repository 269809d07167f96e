"""Bodies that strict or line-based readers would lose. All events are made up."""

from pyspark.sql import functions as F

from citypulse.functions import jsonparse as J
from citypulse.operators import refine

BODIES = [
    '{\n  "device_id": "a",\r\n  "metrics": {"x": 1}\n}',
    '{"device_id": "b", "note": "values: x, NaN, y", "metrics": {"x": 2}}',
    '{"device_id": "c", "note": "a, NaN, \\", NaN, b", "metrics": {"x": NaN, "y": -Infinity}}',
    '{"device_id": "d", "metrics": {"x": [NaN, NaN]}}',
]


def requests(spark):
    rows = [(i, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "request_id long, body string").withColumn(
        "received_at", F.lit("2026-03-30 10:00:00").cast("timestamp")
    )


def test_long_text_with_tokens(spark):
    body = '{"device_id": "e", "x": [' + '"NaN", 1.5, ' * 20_000 + "NaN]}"
    row = spark.createDataFrame([(body,)], "body string").select(J.parse_object("body").isNotNull()).first()
    assert row[0]


def test_text_behind_an_object_makes_the_line_malformed(spark):
    whole = ['{"a": 1}', ' {"a": {"b": [1]}} \t', '{"a": NaN}', "{}"]
    more = ['{"a": 1} {"a": 1}', '{"a": 1},{"a": 1}', '{"a": 1}}', '{"a": 1}]', '{"a": 1}] {', '{"a": NaN} x', '{"a": 1}, 0', "{}{}", '{"a": 1}"']
    rows = spark.createDataFrame([(x,) for x in whole + more], "line string")
    assert {r.line for r in rows.where(J.parse_object("line").isNotNull()).collect()} == set(whole)
