"""JSON helpers built on Spark's VARIANT type.

Event payloads are schemaless JSON objects. They are parsed once into a
VARIANT, which keeps every field, tells a JSON null from an absent key, and
rejects duplicate keys, then typed fields are read out of it with a fixed
schema. Everything runs inside whole-stage code generation; no Python UDF.

Python's ``json`` module writes NaN and Infinity as bare tokens, which strict
JSON parsers reject; ``strict_json`` quotes them behind a marker first so such
payloads still parse, and the number readers turn the marker back into the
special value. Text that itself begins with the marker gets a second one while it
is parsed (``_guarded``), so a client cannot pass text off as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker put in front of quoted non-finite number tokens.
NONFINITE_MARK = "\u0001"
# A match starts where the last one ended and passes over whole strings, so text
# inside a string is never taken for a number.
_TOKEN = r"(NaN|-?Infinity)(?=\s*[,\]}])"
_BARE_NONFINITE = (
    r'\G((?:[^"\[:,]++|"(?:[^"\\]++|\\.)*+"|[\[:,](?!\s*' + _TOKEN.replace("(NaN", "(?:NaN") + r"))*+[\[:,]\s*)" + _TOKEN
)
# JSON strings may not hold raw control characters, so the marker is written as
# the escape sequence \u0001 (doubled once more for the regex replacement).
_QUOTED_NONFINITE = '$1"\\\\u0001$2"'
# The opening quote of a text value (not of a key) that begins with the marker.
_MARKED_TEXT = r'(?<!\\)"(?=\\u0001(?:[^"\\]++|\\.)*+"\s*+(?!:))'
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column) -> Column:
    """``text`` with a second marker before every text value that begins with one."""
    return F.when(text.contains('"\\u0001'), F.regexp_replace(text, _MARKED_TEXT, '"\\\\u0001')).otherwise(text)


def _is_marked_number(s: Column) -> Column:
    return s.startswith(NONFINITE_MARK) & ~s.startswith(NONFINITE_MARK * 2)


def _unmarked(s: Column) -> Column:
    """A text value as the client sent it, and a special number as its token."""
    return F.when(s.startswith(NONFINITE_MARK), s.substr(F.lit(2), F.length(s))).otherwise(s)


def strict_json(text: Column | str) -> Column:
    """Quote bare ``NaN`` / ``Infinity`` / ``-Infinity`` tokens behind a marker."""
    text = _col(text)
    return F.when(
        text.contains("NaN") | text.contains("Infinity"),
        F.regexp_replace(text, _BARE_NONFINITE, _QUOTED_NONFINITE),
    ).otherwise(text)


def _parse_whole(text: Column) -> Column:
    """VARIANT of ``text`` if it is one JSON value and nothing else.

    The parser stops after the first value. Put in an array in front of others, text
    with more behind that value (two events on a line, say) breaks the array or changes its length.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0,0,0]"))) == 4
    return F.when(alone, F.try_parse_json(text))


def parse_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    Bad or empty text, arrays, scalars, ``null``, objects with a repeated key and
    objects with further text behind them all give null.
    """
    text = _guarded(_col(text))
    nonfinite = text.contains("NaN") | text.contains("Infinity")
    parsed = F.coalesce(_parse_whole(text), F.when(nonfinite, _parse_whole(strict_json(text))))
    return F.when(text.rlike(r"^\s*\{"), parsed)


def one_line(text: Column | str) -> Column:
    """JSON text without line breaks, for files that hold one value a line.

    JSON strings cannot hold raw line breaks, so only space between tokens changes.
    """
    return F.regexp_replace(_col(text), r"[\r\n]+", " ")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``: SQL null when absent, a VARIANT null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def has_key(v: Column, key: str) -> Column:
    """Whether the object ``v`` holds ``key`` (a JSON null value counts as present)."""
    return F.try_variant_get(v, f"$['{key}']", "variant").isNotNull()


def type_of(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def text_of(v: Column, path: str) -> Column:
    """Text of the value at ``path``: strings as they are, other values as JSON text."""
    return _unmarked(F.try_variant_get(v, path, "string"))


def number_of(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; null for anything that is not a number."""
    value = field(v, path)
    return _number(value)


def _number(value: Column) -> Column:
    t = type_of(value)
    s = F.try_variant_get(value, "$", "string")
    return (
        F.when(t.rlike(_NUMERIC_TYPES), F.try_variant_get(value, "$", "double"))
        .when((t == "STRING") & _is_marked_number(s), _unmarked(s).try_cast("double"))
    )


def _is_number_or_null(value: Column) -> Column:
    t = type_of(value)
    return (
        value.isNull()
        | (t == "VOID")
        | t.rlike(_NUMERIC_TYPES)
        | ((t == "STRING") & _is_marked_number(F.try_variant_get(value, "$", "string")))
    )


def metrics_of(v: Column, path: str = "$.metrics") -> Column:
    """``map<string,double>`` of the metrics object at ``path``.

    Null when the value is missing or not an object, or when any entry is neither
    a number nor null; JSON nulls stay null entries and NaN stays NaN.
    """
    raw = F.try_variant_get(v, path, "map<string,variant>")
    valid = F.forall(F.map_values(raw), _is_number_or_null)
    return F.when(valid, F.transform_values(raw, lambda _k, x: _number(x)))


def is_falsy(value: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, '', 0, false, [] and {} are falsy."""
    t = type_of(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        value.isNull()
        | (t == "VOID")
        | ((t == "STRING") & (text == ""))
        | ((t == "BOOLEAN") & (text == "false"))
        | (t.rlike(_NUMERIC_TYPES) & (F.try_variant_get(value, "$", "double") == 0))
        | ((t.startswith("ARRAY") | t.startswith("OBJECT")) & text.isin("[]", "{}"))
    )


def is_text(value: Column) -> Column:
    """Whether a JSON value is a string (a quoted non-finite marker is a number)."""
    return (type_of(value) == "STRING") & ~_is_marked_number(F.try_variant_get(value, "$", "string"))


def set_if_absent(obj_text: Column, present: Column, key: str, value_text: Column) -> Column:
    """Add ``"key": "value"`` to the JSON object text unless the key is present.

    The original text is kept byte for byte otherwise, so every field (unknown
    ones, nested ones, repeated precision) passes through untouched.
    """
    body = F.regexp_replace(obj_text, r"\}\s*$", "")
    empty = obj_text.rlike(r"^\s*\{\s*\}\s*$")
    entry = F.concat(F.lit(f'"{key}": "'), value_text, F.lit('"}'))
    added = F.when(empty, F.concat(F.lit("{"), entry)).otherwise(
        F.concat(body, F.lit(", "), entry)
    )
    return F.when(present, obj_text).otherwise(added)


def parse_once(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the parsed object of each row in ``_v``, computed once however many fields are read.

    Later filters would otherwise be moved below the parse and repeat it for each
    predicate; the non-deterministic partition id, which a filter uses, holds them above.
    """
    parsed = df.withColumns({"_v": parse_object(text), "_barrier": F.spark_partition_id()})
    return parsed.filter(F.col("_barrier") >= 0)
