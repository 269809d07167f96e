"""Fields found in raw events equal those found by walking Python's parse of each line."""

import json
from collections import defaultdict
from datetime import date

import pytest

from citypulse.operators.discovery import discover_fields
from citypulse.plans import refinery
from citypulse.sources.tables import read_table

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def unrepeated(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def by_walking(rows):
    days = defaultdict(list)
    for line, *day in rows:
        try:
            event = json.loads(line, object_pairs_hook=unrepeated)
        except (TypeError, ValueError):
            continue
        if not isinstance(event, dict):
            continue
        found, todo = set(), list(event.items())
        while todo:
            path, value = todo.pop()
            found.add((path, TYPES[type(value)]))
            if isinstance(value, dict):
                todo += [(f"{path}.{k}", v) for k, v in value.items()]
            elif isinstance(value, list):
                todo += [(f"{path}[]", v) for v in value]
        for key in found:
            days[key].append(date(*map(int, day)))
    return {(*k, len(d), min(d), max(d)) for k, d in days.items()}


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_given_tables(spark, request, scale):
    root = request.getfixturevalue(scale)
    rows = read_table(spark, root, "telemetry_raw").select("line", "year", "month", "day").collect()
    got = [tuple(r) for r in refinery.discover_raw_schema(spark, root).collect()]
    assert set(got) == by_walking(rows) and len(set(got)) == len(got) > 15


def test_odd_and_deep_events(spark):
    lines = [  # made up
        '{"a": {"b": [1, null, "x", {"c": NaN}, {"c": -Infinity}], "": {}}, "a.b": [true], "A": "\\u0001NaN"}', '{"a": {"b": 1}, "a.b": 2, "": "NaN"}',
        '{"\\u00e9": 1, "e\\u0301": 1, " a": "2020-01-01", "n": 123456789012345678901234567890123456789012}', '{"a": 1, "a": 2}', '{"x": {"a": 1, "a": 2}}',
        "{}", "[1]", "{bad", "", None, '{"a": 1} {"a": 1}', '{"d":' * 11 + "[[[0]]]" + "}" * 11, '{"a": [[], [1, [2, "x"]]]}',
    ]
    rows = [(line, "2026", "03", f"{i + 1:02d}") for i, line in enumerate(lines * 2)]
    got = discover_fields(spark.createDataFrame(rows, "line string, year string, month string, day string")).collect()
    assert {tuple(r) for r in got} == by_walking(rows)
