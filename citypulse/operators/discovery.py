"""The fields that raw events really hold, found without knowing any beforehand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions import jsonparse as J
from citypulse.schemas import PARTITION_COLUMNS
from citypulse.sources.lake import materialize

LEVELS = 4  # of nesting looked through in one pass


def _json_type(value: Column) -> Column:
    t = J.type_of(value)
    return (
        F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").when(J.is_text(value), "string")
        .when(t == "BOOLEAN", "boolean").when(t == "VOID", "null").otherwise("number")
    )


def _named(entries: Column, name) -> Column:
    """The entries of a map as fields, each called ``name`` of its key."""
    return F.transform(F.map_entries(entries), lambda e: F.struct(name(e["key"]).alias("field"), e["value"].alias("value")))


def _inside(x: Column) -> Column:
    """The fields directly inside the field ``x``; none unless it is an object or array."""
    fields = _named(F.try_variant_get(x["value"], "$", "map<string,variant>"), lambda key: F.concat(x["field"], F.lit("."), key))
    elements = F.transform(
        F.try_variant_get(x["value"], "$", "array<variant>"), lambda e: F.struct(F.concat(x["field"], F.lit("[]")).alias("field"), e.alias("value"))
    )
    return F.coalesce(fields, elements, F.array().cast("array<struct<field:string,value:variant>>"))


def discover_fields(lines: DataFrame) -> DataFrame:
    """Per field and JSON type: how many lines (line, year, month, day) hold it, and the first and last arrival day.

    ``field`` is the path from the top, names joined by ``.``, with ``[]`` after an array for its elements.
    A line counts once for a field and type, however many elements have it. Lines that are not one JSON
    object, or repeat a key in an object, are skipped.

    A line stays one row while its levels are opened one by one, so only counts are shuffled.
    Lines nested deeper than ``LEVELS`` are put aside and opened further in another pass.
    """
    rows = J.parse_once(lines.select("line", *PARTITION_COLUMNS), "line").where("_v is not null").select(
        F.to_date(F.concat_ws("-", *PARTITION_COLUMNS)).alias("date"),
        F.array().cast("array<struct<field:string,json_type:string>>").alias("seen"),
        _named(F.try_variant_get("_v", "$", "map<string,variant>"), lambda key: key).alias("unopened"),
    )
    counted, deeper = [], True
    while deeper:
        for _ in range(LEVELS):
            found = F.transform("unopened", lambda x: F.struct(x["field"].alias("field"), _json_type(x["value"]).alias("json_type")))
            rows = rows.select("date", F.array_distinct(F.concat("seen", found)).alias("seen"), F.flatten(F.transform("unopened", _inside)).alias("unopened"))
        # A line with more inside gives a single row without a field in this pass.
        unfinished = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
        fields = rows.select("date", F.explode(F.when(F.size("unopened") > 0, unfinished).otherwise(F.col("seen"))).alias("x"))
        counts = materialize(
            fields.groupBy("x.field", "x.json_type")
            .agg(F.count(F.lit(1)).alias("line_count"), F.min("date").alias("first_day"), F.max("date").alias("last_day")),
            "raw-fields",
        )
        counted.append(counts.where("field is not null"))
        deeper = not counts.where("field is null").isEmpty()
        if deeper:
            rows = materialize(rows.where(F.size("unopened") > 0), "deep-lines")
    return reduce(DataFrame.unionByName, counted).groupBy("field", "json_type").agg(
        F.sum("line_count").alias("line_count"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
