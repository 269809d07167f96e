"""Numeric helpers: rounding and percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column | str, places: int) -> Column:
    """Round half away from zero on the decimal value of an aggregate.

    Means come out of floating-point sums with noise in the last bits (a true
    19.005 may be 19.004999999999999), so the value is first rounded to 8 places
    and then to ``places``. NaN stays NaN.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.round(F.round(value, 8), places)


def nearest_rank(value: Column | str, p: float) -> Column:
    """Exact nearest-rank percentile: the value at position ceil(p * n), from 1.

    Spark's ``percentile_disc`` returns the first value whose cumulative share
    reaches ``p``, which is the same position. Nulls are ignored.
    """
    name = value if isinstance(value, str) else None
    if name is None:
        raise TypeError("nearest_rank takes a column name")
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{name}`)")


def approx_rank(value: Column | str, p: float, accuracy: int = 10_000) -> Column:
    """Approximate percentile with rank error about n / accuracy (1% at 100)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(value, float(p), accuracy)
