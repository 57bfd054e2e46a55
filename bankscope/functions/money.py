"""Exact decimal arithmetic for money columns.

Spark's decimal ``avg`` and ``/`` round the quotient to six places before any
later ``round(..., 2)``, which rounds twice and can be off by a cent
(a mean of 1.004999 becomes 1.005000 and then 1.01). Comparing a value with a
rounded mean has the same flaw. The helpers here keep everything in integer
units so the only rounding is the final, half-up one (ties away from zero, as
SQL's ROUND does on NUMERIC).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _units(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an integral decimal(38,0); exact for values with at most ``scale`` places."""
    return (c.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")


def round_div(numerator: Column, denominator: Column, places: int = 2, scale: int = 2,
              precision: int = 38) -> Column:
    """Exact ``round(numerator / denominator, places)`` with half-up rounding.

    Both sides may be integers or decimals with at most ``scale`` places. The
    result is a ``decimal(precision, places)``, null when the denominator is
    zero or either side is null, and it does not depend on ANSI mode.
    """
    a = _units(numerator, scale)
    b = _units(denominator, scale)
    # round(|a|/|b|, places) = floor((2*|a|*10^places + |b|) / (2*|b|)) / 10^places
    n = F.abs(a) * F.lit(2 * 10**places) + F.abs(b)
    d = F.abs(b) * F.lit(2)
    q = F.when(b != 0, F.call_function("div", n, d).cast("decimal(38,0)"))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal({precision},{places})")


def mean_2(values: Column, precision: int = 18) -> Column:
    """Aggregate: mean of non-null ``values`` rounded half-up to 2 places, exactly.

    Null when there is no non-null value.
    """
    return round_div(F.sum(values), F.count(values), places=2, scale=2, precision=precision)


def pct_2(part: Column, whole: Column, precision: int = 8) -> Column:
    """``100 * part / whole`` for counts, rounded half-up to 2 places; null when ``whole`` is 0."""
    return round_div(part * F.lit(100), whole, places=2, scale=0, precision=precision)


def above_mean(value: Column, total: Column, count: Column) -> Column:
    """``value > total / count`` evaluated exactly, without forming the mean."""
    return value * count > total


def money_or_zero(c: Column, precision: int = 24) -> Column:
    """A money sum that is 0.00 instead of null when nothing was summed."""
    return F.coalesce(c, F.lit(Decimal("0.00"))).cast(f"decimal({precision},2)")


def exact_sum(c: Column, precision: int = 24) -> Column:
    """Aggregate: exact sum of a money column, null if every value is null."""
    return F.sum(c).cast(f"decimal({precision},2)")
