"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text) -> Column:
    """Read ``year-month-day`` text, one-digit month and day allowed; NULL when it does not parse."""
    return F.try_to_date(_col(text), "y-M-d")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def year_range(year: int) -> tuple[str, str]:
    """First day of ``year`` and of the next year, for a range test that reaches the Parquet scan."""
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"


def in_year(d, year: int) -> Column:
    """``d`` lies in calendar year ``year``, written as a date range so it is pushed to the scan."""
    lo, hi = year_range(year)
    d = _col(d)
    return (d >= F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date"))


def on_or_after_year(d, year: int) -> Column:
    return _col(d) >= F.lit(f"{year:04d}-01-01").cast("date")
