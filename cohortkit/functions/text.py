"""SQL-style text slicing used by the article feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def left_signed(s, n) -> Column:
    """``LEFT(s, n)`` where a negative ``n`` drops ``-n`` characters from the end (never below '')."""
    s = _col(s)
    n = n if isinstance(n, Column) else F.lit(n)
    keep = F.when(n < 0, F.greatest(F.length(s) + n, F.lit(0))).otherwise(n)
    return F.when(s.isNotNull(), F.substr(s, F.lit(1), keep))


def before_first(s, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` does not occur; NULL stays NULL."""
    return F.substring_index(_col(s), sep, 1)


def after_first(s, sep: str, missing: str | None = None) -> Column:
    """Text after the first ``sep``; ``missing`` when ``sep`` does not occur or ``s`` is NULL."""
    s = _col(s)
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substr(s, pos + F.lit(len(sep)), F.length(s))).otherwise(F.lit(missing))


def through_first(s, sep: str, missing: str = "") -> Column:
    """Text up to and including the first ``sep``; ``missing`` without one; NULL stays NULL."""
    s = _col(s)
    pos = F.instr(s, sep)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(pos > 0, F.substr(s, F.lit(1), pos + F.lit(len(sep) - 1)))
            .otherwise(F.lit(missing)))


def strip_leading_space(s) -> Column:
    """Remove leading white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(s), r"^\s+", "")


def strip_space(s) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def blank_to(s, value: str, blanks=("", "None")) -> Column:
    """Replace NULL and the listed placeholder texts with ``value``."""
    s = _col(s)
    return F.when(s.isNull() | s.isin(*blanks), F.lit(value)).otherwise(s)
