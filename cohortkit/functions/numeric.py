"""Exact ratio expressions.

Reports state percentages and fractions either truncated or rounded half up. Doing this on doubles
rounds twice (or misrounds binary fractions such as 1.025), so these helpers work on whole numbers and
only turn the result into a decimal at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a, b) -> Column:
    """Whole-number ``a div b`` for non-negative ``a`` and positive ``b``, without floating point."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def ratio_half_up(num, den, scale: int, factor: int = 1, precision: int = 20) -> Column:
    """``factor * num / den`` for non-negative whole numbers, rounded half up to ``scale`` places.

    Uses ``floor((2 * factor * 10^scale * num + den) / (2 * den))`` in integer arithmetic, so the
    rounding is exact. NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    unit = factor * 10 ** scale
    q = floor_div(num * F.lit(2 * unit) + den, den * F.lit(2))
    value = q.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(den > 0, value.cast(DecimalType(precision, scale)))


def whole_ratio_half_up(num, den, factor: int = 100) -> Column:
    """``factor * num / den`` rounded half up to a whole number, as a long; NULL when ``den`` is 0."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return F.when(den > 0, floor_div(num * F.lit(2 * factor) + den, den * F.lit(2)))


def truncated_percent(num, den) -> Column:
    """``num * 100 div den`` (whole-number truncation); NULL when ``den`` is 0 or NULL."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return F.when(den > 0, floor_div(num * F.lit(100), den))


def mean_half_up(total_units, count, scale: int = 2, precision: int = 4) -> Column:
    """Mean of values given as a whole-number ``total_units`` (the sum in units of 10^-scale) over
    ``count``, rounded half away from zero to ``scale`` places; NULL when ``count`` is 0."""
    t, c = _col(total_units).cast("long"), _col(count).cast("long")
    q = floor_div(F.abs(t) * 2 + c, c * 2) * F.signum(t).cast("long")
    value = q.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(c > 0, value.cast(DecimalType(precision, scale)))
