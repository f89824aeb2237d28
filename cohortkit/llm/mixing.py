"""Mixing a corpus's sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import run_folder


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", seed: int = 17, copy_col: str | None = "copy") -> DataFrame:
    """Repeat or drop documents so that each source makes up its target share of the text, then shuffle all.

    A source's share follows ``weights`` (sources that it leaves out get none) or, without them, its size in
    bytes to the power ``flatten``: 1 keeps the mix, 0 makes all sources equal. The whole stays as large as it
    was. A source whose documents should occur r times on average repeats each of them by a Poisson number with
    mean r, found by inverting the distribution at a hash of the document, so a rerun gives the same copies.
    ``copy_col`` numbers them from 1. Rows come in the order of another hash.

    Null sources are a source of their own, named None in ``weights``. Empty texts count as one byte. Equal rows
    get equal numbers of copies. Other columns are kept; an empty table gives no rows.
    """
    size = F.greatest(F.coalesce(F.octet_length(text_col), F.lit(0)), F.lit(1)).cast("double")
    # A column's name can't clash with one that holds a blank.
    sources = docs.groupBy(F.col(source_col).alias("mix source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("mix source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    whole = sources.agg(F.sum("size").alias("size"), F.sum(weight).alias("weight")).first()
    if whole["size"] is None or not whole["weight"]:
        return docs.withColumn(copy_col, F.lit(1)).where(F.lit(False)) if copy_col else docs.where(F.lit(False))
    rate = weight / whole["weight"] * whole["size"] / F.col("size")
    rates = sources.select("mix source", rate.alias("mix rate")).where("`mix rate` > 0").withColumn(
        "mix steps", _poisson_steps(F.col("mix rate")))
    content = F.struct(F.lit(seed), id_col, source_col, text_col)
    # Spark knows the size of a stored table: few sources are sent to the documents, many meet them in a shuffle.
    path = f"{run_folder(docs.sparkSession, 'mixing')}/rates"
    rates.write.parquet(path)
    rates = docs.sparkSession.read.parquet(path)
    chance = F.shiftrightunsigned(F.xxhash64(content), 11) / float(1 << 53)
    count = _least(F.col("mix rate")) + F.size(F.filter("mix steps", lambda reached: reached <= chance))
    drawn = (docs.join(rates, F.col(source_col).eqNullSafe(F.col("mix source")))
             .withColumn("mix count", count.cast("int")).where("`mix count` > 0"))
    copies = drawn.select(*[drawn[c] for c in docs.columns if c != copy_col],
                          F.explode(F.sequence(F.lit(1), F.col("mix count"))).alias(copy_col or "mix copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col(copy_col or "mix copy"), F.xxhash64(id_col, text_col))
    shuffled = copies.withColumn("mix place", place).repartition("mix place").sortWithinPartitions("mix place")
    return shuffled.drop("mix place", "mix source", "mix copy")


def _least(rate: Column) -> Column:
    """Repetitions below this number have no measurable chance."""
    return F.greatest(F.lit(0.0), F.floor(rate - 12 * F.sqrt(rate)))


def _poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson number from ``_least(rate)`` on, until it is one."""
    ks = F.sequence(_least(rate).cast("long"), F.ceil(rate + 12 * F.sqrt(rate) + 20))
    return F.aggregate(
        F.transform(ks, lambda k: k.cast("double")),
        F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps")),
        lambda done, k: F.struct(
            (done["sum"] + F.exp(k * F.log(rate) - rate - _log_factorial(k))).alias("sum"),
            F.array_append(done["steps"], done["sum"] + F.exp(k * F.log(rate) - rate - _log_factorial(k))).alias("steps")),
        lambda done: done["steps"])


def _log_factorial(k: Column) -> Column:
    """Ramanujan's approximation, good to nine digits from 10 on; smaller values are exact."""
    series = k * F.log(k) - k + F.log(k * (1 + 4 * k * (1 + 2 * k)) + 1 / 30) / 6 + F.lit(1.1447298858494002) / 2
    return F.when(k < 20, F.log(F.factorial(k.cast("int")).cast("double"))).otherwise(series)
