"""Hard negatives: threshold joins over an index that leaves out what norms already bound."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

BLOCK = 16      # dimensions whose products are added at once
TOGETHER = 128  # anchors that search at once
# How far each round lowers the thresholds, as shares of the way from the highest to the lowest useful score.
ROUNDS = (0.125, 0.25, 0.375, 0.5, 1.0)
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class NormIndex:
    """Finds every pair of a query and a row whose inner product reaches the query's threshold.

    Dimensions go by falling energy, in blocks, and each block lists the rows that matter there: a row is left
    out from the block on where its remaining norm, times any query's, can't reach the threshold alone.
    Products are added up along the lists. Pairs that the rest of both norms can't lift to the threshold are
    dropped, the others are finished block by block.

    Components are whole numbers and products exact: in doubles, or in 64-bit integers for very long vectors.
    """

    def __init__(self, vectors: np.ndarray):
        energy = (vectors.astype(float) ** 2).sum(0)
        self.order = np.argsort(-energy, kind="stable")
        self.cuts = [*range(0, len(energy), BLOCK), len(energy)]
        self.blocks = list(enumerate(zip(self.cuts, self.cuts[1:])))
        self.vectors, self.rests = self.arranged(vectors)

    def arranged(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors in the index's order, and what norm is left at each cut, rounded up."""
        moved = np.ascontiguousarray(vectors[:, self.order])
        squares = moved.astype(float) ** 2
        return moved, np.stack([np.sqrt(squares[:, cut:].sum(1)) * (1 + 1e-9) for cut in self.cuts], axis=1)

    def pairs(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the query and the row, and the product, of all pairs that reach ``least`` (one per query)."""
        asked, left = self.arranged(queries)
        exact = np.float64 if self.rests[:, 0].max(initial=0) * left[:, 0].max(initial=0) < 2**52 else np.int64
        never = np.where(least > 0, np.inf, -np.inf)[:, None]
        needed = np.divide(least[:, None], left, out=np.broadcast_to(never, left.shape).copy(), where=left > 0).min(0)
        useless = self.rests < needed
        listed = np.where(useless.any(1), useless.argmax(1), len(self.blocks))
        rows = np.flatnonzero(~useless[:, 0])
        rows = rows[np.argsort(-listed[rows], kind="stable")]
        listed, inner, asked = listed[rows], self.vectors[rows].astype(exact), asked.astype(exact)
        sums = np.zeros((len(rows), len(asked)), exact)
        for block, (start, end) in self.blocks:
            n = np.count_nonzero(listed > block)
            sums[:n] += inner[:n, start:end] @ asked[:, start:end].T
        row, query = np.nonzero(sums + self.rests[rows, listed][:, None] * left[:, listed].T >= least)
        total = sums[row, query]
        for block, (start, end) in self.blocks:
            more = listed[row] <= block
            total[more] += (inner[row[more], start:end] * asked[query[more], start:end]).sum(1)
            hope = ~more | (total + self.rests[rows[row], block + 1] * left[query, block + 1] >= least[query])
            row, query, total = row[hope], query[hope], total[hope]
        return query, rows[row], total.astype(np.int64)


def fill_windows(index: NormIndex, ids: np.ndarray, labels: np.ndarray, anchors: pd.DataFrame, k: int, alike: bool,
                 span: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The index's best ``k`` rows in each window of scores of each anchor: ``anchor``, ``top``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``tops``, one number for each window, whose lowest and
    highest score ``span`` gives. Rows with the anchor's id are left out, and so are those of other labels, or
    of its own unless ``alike``. Thresholds begin high and fall until each window holds k rows or is searched whole.
    """
    windows = anchors[["tops"]].explode("tops").astype("int64").rename_axis("query").reset_index()
    lows, highs = span(windows["tops"].to_numpy())
    windows = windows.assign(low=lows, high=highs)
    windows = windows[windows["low"] <= windows["high"]]
    vectors = np.stack(anchors["vector"].to_list())
    reach = np.sqrt((vectors.astype(float) ** 2).sum(1)) * index.rests[:, 0].max() + 1
    for share in ROUNDS:
        if windows.empty:
            return
        who = windows.groupby("query").agg(low=("low", "min"), high=("high", "max"))
        top, bottom = np.minimum(who["high"], reach[who.index]), np.maximum(who["low"], -reach[who.index])
        # The last round takes the lowest score itself, free of rounding.
        least = who["low"] if share == 1 else np.floor(top - (top - bottom) * share).clip(lower=who["low"])
        query, row, score = index.pairs(vectors[who.index], least.to_numpy())
        query = who.index.to_numpy()[query]
        fits = ((labels[row] == anchors["label"].to_numpy()[query]) == alike) & (ids[row] != anchors["id"].to_numpy()[query])
        found = pd.DataFrame({"query": query[fits], "id": ids[row[fits]], "score": score[fits]}).merge(windows, on="query")
        found = found[(found["low"] <= found["score"]) & (found["score"] <= found["high"])]
        found = found.sort_values(["query", "tops", "score", "id"], ascending=[True, True, False, True])
        found = found.groupby(["query", "tops"]).head(k)
        full = windows.merge(found.groupby(["query", "tops"]).size().rename("n").reset_index(), "left", ["query", "tops"])
        done = ((full["n"] >= k) | (share == 1)).to_numpy()
        ready = found.merge(windows[done][["query", "tops"]], on=["query", "tops"])
        yield pd.DataFrame({"anchor": anchors["id"].to_numpy()[ready["query"]], "top": ready["tops"], "id": ready["id"], "score": ready["score"]})
        windows = windows[~done]


def _search(rows: DataFrame, anchors: DataFrame, shards: int, k: int, alike: bool, span) -> DataFrame:
    """:func:`fill_windows` over all shards of ``rows``, merged: the best ``k`` of each window and their ``rank``.

    Each task reads a shard's rows first, then the anchors, a batch at a time.
    """
    part = F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")
    both = rows.select(part.alias("part"), F.lit(None).cast("array<long>").alias("tops"), "id", "label", "vector").union(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "tops", "id", "label", "vector"))
    both = both.withColumn("length", F.size("vector")).withColumn("asks", F.col("tops").isNotNull())
    dealt = both.repartition("part").sortWithinPartitions("part", "length", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, index = None, [], None
        for batch in batches:
            for (number, length, asks), some in batch.to_pandas().groupby(["part", "length", "asks"]):
                if shard != (number, length):
                    shard, waiting, index = (number, length), [], None
                if not asks:
                    waiting.append((some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["vector"].to_list())))
                    continue
                if index is None and waiting:
                    ids, labels, vectors = map(np.concatenate, zip(*waiting))
                    index, waiting = NormIndex(vectors), []
                for at in range(0, len(some) if index else 0, TOGETHER):
                    few = some.iloc[at:at + TOGETHER].reset_index(drop=True)
                    for found in fill_windows(index, ids, labels, few, k, alike, span):
                        yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = dealt.mapInArrow(search, "anchor long, top long, id long, score long")
    order = Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", shard_rows: int = 1 << 16) -> DataFrame:
    """For each row of ``anchors`` and each of its positives, the rows of other labels that come closest to it.

    A score is the inner product of two vectors whose components x became floor(scale * x). An anchor's positives
    are its ``positives`` highest-scoring rows of the same label. A positive's negatives are the ``negatives``
    highest-scoring rows of other labels between ``low`` and ``high`` percent of its score. Ties go to the smaller id,
    and there are fewer where fewer exist. Every row is a candidate for every anchor: the rows lie in shards of about
    ``shard_rows``, which all anchors visit in batches, once for positives and once for negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id, label or vector, and those with null or non-finite components, take no
    part; vectors are compared with those of equal length. Repeated rows are candidates each, but one anchor. An
    anchor without positives or negatives gives no rows, and so does an empty table. Scores must fit in a long.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "negatives")

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("given"))
        finite = F.forall("given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform("given", lambda x: F.floor(x * scale).cast("long"))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select("id", "label", whole.alias("vector"))

    usable(vectors).write.parquet(f"{folder}/rows")
    rows, asked = spark.read.parquet(f"{folder}/rows"), usable(anchors).distinct()
    shards = max(1, -(-rows.count() // shard_rows))
    every = asked.withColumn("tops", F.array(F.lit(0).cast("long")))
    near = _search(rows, every, shards, positives, True, lambda t: (np.full(len(t), LOWEST), np.full(len(t), HIGHEST)))
    near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("top")).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("top").alias("tops"))
    hard = _search(rows, asked.join(windows, "id"), shards, negatives, False, lambda t: (-(-low * t // 100), high * t // 100))
    return near.join(hard, ["anchor", "top"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
