"""Near-duplicate detection on SimHash fingerprints with covering hash tables."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.session import run_folder

BITS = 64
# Distinct fingerprints compared with each other inside one task; larger buckets are linked through
# shared neighbours instead.
BUCKET_LIMIT = 20_000


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and every shingle counts
    as often as it occurs. A bit is set if it is set in over half the shingles' XXH64 values. A text
    shorter than a shingle counts as one; null and blank texts give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:max(0, len(words) - shingle)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones, count = np.zeros(BITS, dtype=np.int64), len(starts)
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    for at in range(0, count, 1 << 16):
        hashes = np.array([digest(joined[s:e], seed) for s, e in
                           zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)], strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 4, seed: int = 42,
                     name: str = "simhash") -> DataFrame:
    """``docs`` with a column holding each whole text's fingerprint as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_col)))


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree on all bits of one of them.

    Every bit position gets a random vector of ``radius + 1`` bits, and each nonzero vector v gives
    the mask of the positions whose vector has an odd product with v. The vectors of up to ``radius``
    differing positions can't span the whole space, so some v is orthogonal to all of them, and its
    mask leaves them all out.
    """
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 1 << (radius + 1)) for _ in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits; numpy counts those of signed numbers without their sign."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def links_within(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly those of the distinct ``values`` that chains of steps of at most
    ``radius`` bits connect: one link for each value reached, not one for each pair."""
    left, found = values.copy(), []
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            one = frontier.pop()
            near = _differing(left, one) <= radius
            if near.any():
                found.append((np.full(int(near.sum()), one), left[near]))
                frontier.extend(left[near])
                left = left[~near]
    if not found:
        return values[:0], values[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprint_links(prints: DataFrame, radius: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``f`` of distinct longs. Fingerprints meet in the tables of
    :func:`covering_masks`. A bucket of up to ``bucket_limit`` of them is linked in one task. Those in
    larger buckets are linked through common neighbours: two values within ``radius`` bits share a
    value at most half as far from each, so every value is sent to all of those (2,081 for a radius
    of 4) and linked to the smallest value that arrives at the same place.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    keyed = prints.select("f", F.posexplode(masks).alias("mask_id", "mask")).select(
        F.struct("mask_id", F.col("f").bitwiseAND(F.col("mask")).alias("bits")).alias("bucket"), "f")
    # Spark guesses the size of exploded rows from those before and would send them all to every executor.
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").hint("merge")
    folder = run_folder(prints.sparkSession, "simhash")
    keyed.join(sizes, "bucket").write.parquet(f"{folder}/buckets")
    met = prints.sparkSession.read.parquet(f"{folder}/buckets")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _links_in_buckets(batch.column(0), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    small = met.where(F.col("size") <= bucket_limit).groupBy("bucket").agg(F.collect_list("f").alias("all"))
    direct = small.select("all").mapInArrow(link, "a long, b long")

    crowded = met.where(F.col("size") > bucket_limit).select("f").distinct()
    sent = crowded.select("f", F.explode(_around("f", radius // 2)).alias("place"))
    least = sent.groupBy("place").agg(F.min("f").alias("a"), F.max("f").alias("most")).where("a < most").hint("merge")
    through = sent.join(least, "place").select("a", F.col("f").alias("b")).where("a < b")
    return direct.union(through).distinct()


def _links_in_buckets(buckets: pa.ListArray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`links_within` for each list; lists of two, the most common ones, all at once."""
    values, ends = np.asarray(buckets.flatten()), np.cumsum(np.asarray(buckets.value_lengths(), dtype=np.int64))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    pairs = starts[ends - starts == 2]
    a, b = values[pairs], values[pairs + 1]
    near = _differing(a, b) <= radius
    found = [(a[near], b[near])] + [links_within(values[s:e], radius) for s, e in
                                    zip(starts.tolist(), ends.tolist(), strict=True) if e - s > 2]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_duplicates(docs: DataFrame, radius: int = 4, shingle: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or by a chain.

    Returns one row for each row of ``docs``: its id, ``simhash`` (long) and ``component_id``, the
    smallest id in its group, itself included. Null and blank texts share the fingerprint zero and are
    grouped like any other. Rows with a null id belong to groups but name none; a group of them alone
    has a null ``component_id``. Repeated rows are kept; an empty table gives no rows. Other columns
    are not read. ``radius`` must be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    spark, path = docs.sparkSession, f"{run_folder(docs.sparkSession, 'simhash')}/prints"
    only = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with_fingerprint(only, shingle=shingle, name="f").select("id", "f").write.parquet(path)
    prints = spark.read.parquet(path)
    # There can be as many fingerprints as documents, in compressed files that look small: no join copies them whole.
    distinct = prints.groupBy("f").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("f"), radius, bucket_limit), "a", "b")
    rooted = distinct.join(groups.hint("merge"), distinct.f == groups.node, "left").select(
        "f", "first", F.coalesce("component", "f").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(named.hint("merge"), "root").select("f", "component_id")
    return prints.join(known.hint("merge"), "f", "left").select(F.col("id").alias(id_col), F.col("f").alias("simhash"),
                                                  "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 4, shingle: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`, the one with the smallest id.

    Ties, also those of null ids, which come first, are settled by a hash of the text; of equal rows one stays.
    """
    # A column's name can't clash with one that holds a blank. The hash is nullable, as it is in the stored groups:
    # keys of one type let the join and the last step share one shuffle of the texts.
    nullable = F.try_add(F.xxhash64(text_col), F.lit(0).cast("long"))
    keyed = docs.withColumn("row key", F.struct(F.col(id_col).alias("id"), nullable.alias("hash")))
    groups = near_duplicates(keyed, radius, shingle, "row key", text_col)
    chosen = groups.select(F.col("component_id").alias("row key")).distinct()
    return keyed.join(chosen.hint("merge"), "row key", "left_semi").dropDuplicates(["row key"]).drop("row key")


def _around(column: str, distance: int) -> Column:
    """All values that differ from a long column's in at most ``distance`` bits."""
    bits = [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    flips = last = {0}
    for _ in range(distance):
        last = {x ^ b for x in last for b in bits}
        flips = flips | last
    listed = ",".join(f"{x}L" if x != bits[-1] else f"{x + 1}L - 1L" for x in sorted(flips))
    return F.transform(F.expr(f"array({listed})"), lambda x: F.col(column).bitwiseXOR(x))
