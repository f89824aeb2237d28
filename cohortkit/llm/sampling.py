"""Bounded samples of labelled rows for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, modulus: int) -> Column:
    """A fixed fold for each id: the CRC-32 of its text, modulo ``modulus``. Null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, all of them where there are fewer; of equal rows one.

    The choice depends only on the hash of ``key``, so it is the same in any layout of the rows. Copies share
    their hash and count once, both in the sample and in the share of a label's rows that it takes.
    ``label`` must have few distinct values: their counts pass through the driver.
    """
    place = F.xxhash64(F.lit(11), key)
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count_distinct(place)).collect()
    shares = {r[0]: min(1.0, most / r[1]) for r in sizes}
    if not shares:
        return rows.where(F.lit(False))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    return rows.where((F.pmod(place, F.lit(1_000_000)) < share * 1_000_000)).distinct()
