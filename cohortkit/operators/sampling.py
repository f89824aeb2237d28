"""Seeded, exact-size row sampling and stable row keys.

``df.sample`` keeps each row with a probability, so its size varies and the rows it keeps depend on
how the input is partitioned. The sampler here ranks rows by a seeded hash of their content instead:
the same rows, in any layout, give the same sample, and the size is exactly the requested share.

Identical rows are separate rows. They are first collapsed into (row, count) and expanded again with
a copy number, so every row has a distinct identity (content plus copy number) without relying on
file order, and a row repeated many times is collapsed map-side before the shuffle.

Finding the cut-off never sorts the table. Each row's 64-bit hash gives it a bucket (its top bits);
a histogram of bucket sizes (at most ``2**bucket_bits`` rows) locates the bucket holding the cut, and
only that bucket's rows, about ``n / 2**bucket_bits`` of them, are ranked.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.common import expand_counts


def row_identity(df: DataFrame, copy_col: str = "_copy") -> DataFrame:
    """``df`` with a ``copy_col`` numbering identical rows 1, 2, ... (content order is irrelevant)."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").alias("_n"))
    return expand_counts(counted, "_n", index_col=copy_col)


def content_text(cols: list[str]) -> Column:
    """Unambiguous text of a row's values: JSON with NULL fields left out, so (a, NULL) != (NULL, a)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def uuid_layout(hex32: Column) -> Column:
    """Lay out 32 hex digits as 8-4-4-4-12 groups."""
    return F.concat_ws("-", F.substr(hex32, F.lit(1), F.lit(8)), F.substr(hex32, F.lit(9), F.lit(4)),
                       F.substr(hex32, F.lit(13), F.lit(4)), F.substr(hex32, F.lit(17), F.lit(4)),
                       F.substr(hex32, F.lit(21), F.lit(12)))


def stable_key(seed: int, text: Column, copy: Column) -> Column:
    """A UUID-shaped key derived from the seed, the row's content and its copy number."""
    return uuid_layout(F.md5(F.concat_ws("\u001f", F.lit(str(seed)), text, copy.cast("string"))))


def exact_count(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves rounded up, computed in decimal arithmetic."""
    return int((Decimal(str(fraction)) * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def sample_exact(df: DataFrame, fraction: float, seed: int, bucket_bits: int = 20,
                 key_col: str | None = None) -> DataFrame:
    """Exactly ``round(fraction * count)`` rows of ``df``, chosen by a seeded hash of each row.

    With ``key_col``, each kept row also gets a stable UUID-shaped key in that column. Runs one
    Spark job to size the cut (the bucket histogram with running totals); the returned DataFrame is
    lazy.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    text = F.md5(content_text(cols))

    def placed(ided: DataFrame) -> DataFrame:
        return (ided.withColumn("_h", F.xxhash64(F.lit(seed), F.col("_text"), F.col("_copy")))
                .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits)))

    hashed = placed(row_identity(df).withColumn("_text", text))

    # Running totals over at most 2**bucket_bits histogram rows locate the bucket holding the cut;
    # the total count (and so the exact sample size) comes from the same pass. It counts digests, so
    # the rows' own text is shuffled only when the sample is drawn.
    hist = placed(row_identity(df.select(text.alias("_text")))).groupBy("_bucket").agg(F.count("*").alias("_size"))
    share = F.lit(str(Decimal(str(fraction)))).cast("decimal(20,18)")
    running = (hist.withColumn("_upto", F.sum("_size").over(
                   Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_n", F.sum("_size").over(Window.partitionBy())))
    wanted = F.floor(F.col("_n").cast("decimal(38,0)") * share + F.lit(0.5).cast("decimal(2,1)"))
    cut = (running.withColumn("_k", wanted.cast("long")).where(F.col("_upto") >= F.col("_k"))
           .orderBy("_bucket").first())
    k = 0 if cut is None else cut["_k"]
    if k == 0:
        kept = hashed.where(F.lit(False))
    else:
        cut_bucket, need = cut["_bucket"], k - (cut["_upto"] - cut["_size"])
        below = hashed.where(F.col("_bucket") < F.lit(cut_bucket))
        ranked = (hashed.where(F.col("_bucket") == F.lit(cut_bucket))
                  .withColumn("_rank", F.row_number().over(
                      Window.partitionBy("_bucket").orderBy("_h", "_text", "_copy")))
                  .where(F.col("_rank") <= F.lit(need)).drop("_rank"))
        kept = below.unionByName(ranked)
    if key_col:
        kept = kept.withColumn(key_col, stable_key(seed, F.col("_text"), F.col("_copy")))
        return kept.select(key_col, *cols)
    return kept.select(*cols)


def sample_fraction(df: DataFrame, fraction: float, seed: int, cols: list[str] | None = None) -> DataFrame:
    """About ``fraction`` of the rows, kept when a seeded hash of ``cols`` (default: all columns)
    falls below the matching threshold. A single filter, no shuffle; the same rows are kept in any
    layout, and identical rows are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    cols = cols or df.columns
    h = F.xxhash64(F.lit(seed), content_text(cols))
    # Compare the hash's top 53 bits (as a non-negative long) with fraction * 2**53.
    top = F.shiftrightunsigned(h, 11)
    return df.where(top < F.lit(int(fraction * (1 << 53))))


def with_surrogate_key(df: DataFrame, keys: list[str], name: str = "article_key", seed: int = 0) -> DataFrame:
    """Add ``name``: a UUID-shaped key derived from the ``keys`` columns, equal on every rerun.

    Unique when the ``keys`` values are unique; for tables without a natural key, number identical
    rows first with :func:`row_identity` and include its copy column in ``keys``.
    """
    text = content_text(keys)
    return df.withColumn(name, uuid_layout(F.md5(F.concat_ws("\u001f", F.lit(str(seed)), text))))
