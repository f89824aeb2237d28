"""Removal of long byte strings that occur more than once in a corpus, by induced suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import run_folder

GRAM = 64
# Bytes hashed at once; places inside such a block fit the low bits of a key.
BLOCK = 1 << 16
PLACE_BITS = np.uint64(17)
PLACES = np.uint64((1 << 17) - 1)
# Different contexts of one seed that are sorted inside a task; seeds with more are settled by counting.
CROWD = 4000


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each place on, built from the hashes of halves."""
    count = len(text) - 7
    h = np.empty(count, np.uint64)
    for k in range(min(8, count)):
        part = text[k:k + (len(text) - k) // 8 * 8].view("<u8")
        h[k::8] = part[:len(range(k, count, 8))]
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    for step in (8, 16, 32):
        h = h[:-step] * np.uint64(0xBF58476D1CE4E5B9) + h[step:]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(30)
    return h


def seeds(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of ``length`` bytes in ``text`` into runs that share a seed.

    A string's seed is the place in it whose 64 bytes have the smallest hash, the last one of equals. It
    depends on the string alone, so equal strings have their seeds at the same distance. Returns, for each
    run, its first start, its number of starts, the distance from the first start to the seed, the seed's
    hash, and a hash of everything that the run's strings cover.
    """
    hashes = gram_hashes(text)
    places = np.arange(len(hashes), dtype=np.uint64)
    least, width, window = (hashes & ~PLACES) | (PLACES - places), 1, length - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    at = (PLACES - (least & PLACES)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    seed = at[first]
    end = first + count + length - 1
    name = (seed - first).astype(np.uint64)
    for k in range(-(-(2 * length) // GRAM)):
        name = (name ^ hashes[np.minimum(first + k * GRAM, end - GRAM)]) * np.uint64(0xD6E8FEB86659FD93)
        name ^= name >> np.uint64(32)
    return first, count, seed - first, hashes[seed].view(np.int64), name.view(np.int64)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Every run of every text: the text's hash and size, and what :func:`seeds` finds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, texts = np.asarray(batch.column(0)), np.asarray(batch.column(1)), batch.column(2)
            rows, found = [], []
            for i in np.flatnonzero(sizes >= length).tolist():
                text = np.frombuffer(texts[i].as_buffer(), np.uint8)
                for at in range(0, len(text) - length + 1, BLOCK):
                    first, *rest = seeds(text[at:at + BLOCK + length - 1], length)
                    found.append((first + at, *rest))
                    rows.append(np.full(len(first), i))
            if found:
                first, count, left, seed, name = (np.concatenate(c) for c in zip(*found, strict=True))
                rows = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[rows]), pa.array(sizes[rows], pa.int32()), pa.array(first, pa.int32()),
                     pa.array(count, pa.int32()), pa.array(left, pa.int32()), pa.array(seed), pa.array(name)],
                    ["key", "size", "first", "count", "left", "seed", "name"])

    return docs.select("key", "size", F.col("text").cast("binary")).mapInArrow(
        find, "key long, size int, first int, count int, left int, seed long, name long")


def induced_repeats(before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """For each seed and distance, whether the string of ``length`` bytes that starts so far before the seed
    is also found at another seed.

    ``before`` and ``after`` are the bytes on either side of each seed, sorted by ``after``: suffixes in order.
    Going left one byte at a time, the order of the longer suffixes is induced from that of the shorter ones,
    by their new first byte, and so is the common prefix of neighbours: one more than the least on the way from
    one to the other, or none where the first bytes differ.
    """
    n, widest = len(after), max(map(len, before), default=0)
    sizes = np.array([len(a) for a in after])
    right = np.frombuffer(b"".join(a.ljust(length, b"\0") for a in after), np.uint8).reshape(n, length)
    left = np.frombuffer(b"".join(b[::-1].ljust(widest, b"\0") for b in before), np.uint8).reshape(n, widest)
    reach = np.array([len(b) for b in before])
    same = np.concatenate([right[1:] == right[:-1], np.zeros((n - 1, 1), bool)], axis=1)
    common = np.concatenate([[0], np.minimum(same.argmin(1), np.minimum(sizes[1:], sizes[:-1]))])
    order, found = np.arange(n), np.zeros((n, widest + 1), bool)
    for distance in range(widest + 1):
        if distance:
            kept = np.flatnonzero(reach[order] >= distance)
            ranks = kept[np.argsort(left[order[kept], distance - 1], kind="stable")]
            letters = left[order[ranks], distance - 1]
            least = _least_between(common, ranks[:-1], ranks[1:])
            order = order[ranks]
            common = np.concatenate([[0], np.where(letters[1:] == letters[:-1], least + 1, 0)])[:len(order)]
        if len(order) < 2:
            break
        twice = common >= length
        found[order[twice], distance] = True
        found[order[:-1][twice[1:]], distance] = True
    return found


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low + 1:high + 1]`` where ``low < high``, and zero elsewhere."""
    span = high - low
    out = np.zeros(len(low), values.dtype)
    level, width = values, 1
    while len(low) and width <= span.max():
        fits = (span >= width) & (span < 2 * width)
        out[fits] = np.minimum(level[low[fits] + 1], level[high[fits] + 1 - width])
        level = np.minimum(level[:-width], level[width:])
        width *= 2
    return out


def repeated_starts(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``key``, ``size``, ``from`` and ``to`` of the starts in each text of strings that also start elsewhere.

    ``docs`` has ``key`` (a hash of the text), ``size`` and ``text``; equal texts share their rows. Runs whose
    seed occurs once can't hold a repeat. Runs that are equal throughout are repeats throughout. What is left
    are different runs around equal seeds, at the edges of repeats: one of each kind is sorted. Spark's external
    sort, which merges what it has spilled to disk, hands over the suffixes at the seeds in order, and
    :func:`induced_repeats` derives the others. A seed with more than ``crowd`` different contexts doesn't fit a
    task's memory; its strings are counted by their hashes instead.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    _runs(docs, length).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    # Read back from a table, the seeds get a shuffle of their own, so the join can split a common one.
    runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed").write.parquet(f"{folder}/seeds")
    runs.join(spark.read.parquet(f"{folder}/seeds"), "seed").write.parquet(f"{folder}/candidates")
    runs = spark.read.parquet(f"{folder}/candidates")

    kinds = runs.groupBy("seed", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "size", "first", "count", "left")).alias("run"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    whole = runs.join(kinds.where("n > 1").select("seed", "name"), ["seed", "name"]).select(
        "key", "size", F.col("first").alias("from"), (F.col("first") + F.col("count") - 1).alias("to"))

    mixed = kinds.groupBy("seed").agg(F.count("*").alias("contexts")).where("contexts > 1")
    wanted = kinds.join(mixed, "seed").select("run.*", "seed", "n", "contexts")
    listed = wanted.groupBy("key", "size").agg(F.collect_list(F.struct("first", "count", "left", "seed", "n", "contexts")).alias("all"))
    covered = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("count") + (length - 1))
    shown = (docs.join(listed, ["key", "size"]).select("key", "size", "text", F.inline("all"))
             .withColumn("covered", covered).drop("text").dropDuplicates(["key", "size", "first"]))
    shown.write.parquet(f"{folder}/edges")
    shown = spark.read.parquet(f"{folder}/edges")

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in _with_end(batches):
            rows = pa.Table.from_batches([b for b in (waiting, batch) if b is not None]).combine_chunks()
            if not rows.num_rows:
                continue
            rows, waiting = rows.to_batches()[0], None
            if batch is not None:
                # The last seed may go on in the next batch.
                ids = np.asarray(rows.column("seed"))
                cut = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
                rows, waiting = rows.slice(0, cut), rows.slice(cut)
            if rows.num_rows:
                yield _partial(rows, length)

    suffix = F.expr("substring(covered, left + 1)")
    edges = (shown.where(F.col("contexts") <= crowd).withColumn("after", suffix)
             .withColumn("before", F.expr("substring(covered, 1, left)")).drop("covered")
             .repartition("seed").sortWithinPartitions("seed", "after"))
    partly = edges.select("key", "size", "first", "count", "seed", "n", "before", "after").mapInArrow(
        induce, "key long, size int, `from` int, `to` int")

    strings = shown.where(F.col("contexts") > crowd).select(
        "key", "size", "first", "n", "covered", F.explode(F.expr("sequence(0, count - 1)")).alias("i")).select(
        "key", "size", (F.col("first") + F.col("i")).alias("from"), "n",
        F.md5(F.substring(F.col("covered"), F.col("i") + 1, F.lit(length))).alias("string"))
    twice = strings.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1").select("string")
    counted = strings.where("n = 1").join(twice, "string").select("key", "size", "from", F.col("from").alias("to"))
    return whole.union(partly).union(counted).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _partial(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The repeated starts of runs that occur once, as stretches."""
    first, count, n = (np.asarray(rows.column(c)) for c in ("first", "count", "n"))
    before, after = rows.column("before").to_pylist(), rows.column("after").to_pylist()
    found = induced_repeats(before, after, length)
    who, start, end = [], [], []
    for i in np.flatnonzero(found.any(1) & (n == 1)).tolist():
        own = found[i, len(before[i])::-1][:count[i]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
        who += [i] * (len(edges) // 2)
        start += (first[i] + edges[::2]).tolist()
        end += (first[i] + edges[1::2] - 1).tolist()
    picked = np.array(who, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(rows.column(c))[picked]) for c in ("key", "size")]
        + [pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["key", "size", "from", "to"])


def cut_out(text: bytes, starts: np.ndarray | None, length: int, whole_characters: bool = False) -> tuple[bytes, int]:
    """``text`` without the strings of ``length`` bytes at ``starts`` (pairs of first and last), and the number
    of gaps that leaves. With ``whole_characters``, UTF-8 characters that lose a byte go whole."""
    if starts is None or not len(starts):
        return text, 0
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, starts[::2], 1)
    np.add.at(edges, starts[1::2] + length, -1)
    gone, data = np.cumsum(edges[:-1]) > 0, np.frombuffer(text, np.uint8)
    if whole_characters:
        first = np.flatnonzero(data & 0xC0 != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return data[~gone].tobytes(), spans


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text", crowd: int = CROWD,
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes of each text that are left) and ``n_spans`` (stretches removed).

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the corpus, the same
    text included. Strings are judged on the input, never cross texts, and may overlap. So all copies of a
    passage go, not all but one. With ``whole_characters``, so do the other bytes of characters that lose some,
    and ``kept`` is valid text.

    Null texts are empty ones. Rows with equal texts lose them whole if they are long enough. Columns called
    ``kept`` and ``n_spans`` are replaced, all others and all rows are kept.
    """
    if length < 2 * GRAM or length > 1000:
        raise ValueError(f"length must lie between {2 * GRAM} and 1000")
    key, size = F.xxhash64(text_col), F.coalesce(F.octet_length(text_col), F.lit(0))
    texts = docs.select(key.alias("key"), size.alias("size"), F.col(text_col).alias("text"))
    starts = repeated_starts(texts, length, crowd).groupBy("key", "size").agg(
        F.flatten(F.collect_list(F.array("from", "to"))).alias("repeat starts")).withColumnsRenamed(
        {"key": "repeat key", "size": "repeat size"})

    @F.pandas_udf("kept binary, n_spans int")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_out((t or "").encode(), s, length, whole_characters) for t, s in zip(texts, starts, strict=True)],
                            columns=["kept", "n_spans"])

    joined = docs.join(starts, (key == F.col("repeat key")) & (size == F.col("repeat size")), "left")
    done = joined.withColumn("repeat cut", cut(F.col(text_col), F.col("repeat starts")))
    return done.withColumns({"kept": F.col("repeat cut.kept"), "n_spans": F.col("repeat cut.n_spans")}).drop(
        "repeat key", "repeat size", "repeat starts", "repeat cut")
