"""Nearest neighbours by cosine, found with vantage-point trees."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

LEAF = 64
# Distances are sums of rounded products; bounds are loosened by this much, and so are the cosines that matrix products give.
SLACK = 1e-7
ROUNDING = 1e-12


class VantageTree:
    """A vantage-point tree over unit vectors.

    Each node takes one vector, orders the rest by their distance from it and halves them; its part of the
    arrays stays in one piece. ``nodes`` maps the start and end of a part to the middle and to the least and
    largest distance in each half.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], scaled(vectors[order])
        self.units = self.vectors / np.sqrt((self.vectors**2).sum(1))[:, None]
        self.nodes: dict[tuple[int, int], tuple[int, float, float, float, float]] = {}
        waiting = [(0, len(ids))]
        while waiting:
            start, end = waiting.pop()
            if end - start <= LEAF:
                continue
            far = distances(self.units[start + 1:end] @ self.units[start])
            by = np.argsort(far, kind="stable")
            for x in (self.ids, self.vectors, self.units):
                x[start + 1:end] = x[start + 1:end][by]
            half = (end - start - 1) // 2
            far, middle = far[by], start + 1 + half
            self.nodes[start, end] = (middle, far[0], far[half - 1], far[half], far[-1])
            waiting += [(start + 1, middle), (middle, end)]

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of each query's ``k`` nearest vectors, other than those with its own id.

        A part is passed over if the triangle inequality's bound on its distances, times ``factor``, exceeds
        the k-th best distance. One is exact; a larger factor skips more and may miss some. Missing places
        are -1.

        Matrix products only tell who may be near enough; :func:`cosines` ranks those, and equal ones go by id.
        """
        vectors = scaled(vectors)
        units = vectors / np.sqrt((vectors**2).sum(1))[:, None]
        best = np.full((len(ids), k), -np.inf)
        places = np.full((len(ids), k), -1)

        def look(start: int, end: int, who: np.ndarray) -> None:
            near = units[who] @ self.units[start:end].T >= best[who, -1][:, None] - ROUNDING
            near &= self.ids[start:end] != ids[who][:, None]
            some = near.any(1)
            query, place = np.nonzero(near[some])
            some = who[some]
            if not len(some):
                return
            found = np.full((len(some), end - start), -np.inf)
            found[query, place] = cosines(vectors[some[query]], self.vectors[start + place])
            scores = np.concatenate([best[some], found], axis=1)
            at = np.concatenate([places[some], np.broadcast_to(np.arange(start, end), found.shape)], axis=1)
            at = np.where(scores == -np.inf, -1, at)
            first = np.lexsort((np.where(at < 0, np.iinfo(np.int64).max, self.ids[at]), -scores), axis=-1)[:, :k]
            best[some], places[some] = np.take_along_axis(scores, first, 1), np.take_along_axis(at, first, 1)

        waiting = [(0, len(self.ids), np.arange(len(ids)), np.zeros(len(ids)))]
        while waiting:
            start, end, who, bound = waiting.pop()
            who = who[bound * factor <= distances(best[who, -1]) + SLACK]
            if not len(who) or start == end:
                continue
            if (start, end) not in self.nodes:
                look(start, end, who)
                continue
            look(start, start + 1, who)
            far = distances(units[who] @ self.units[start])
            middle, near_low, near_high, far_low, far_high = self.nodes[start, end]
            waiting += [(middle, end, who, np.maximum(far_low - far, far - far_high)),
                        (start + 1, middle, who, np.maximum(near_low - far, far - near_high))]
        return places, best


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings its largest component near one: no square is lost or too large."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of scaled rows, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def distances(cosines: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors with these cosines; infinite for minus infinity."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosines))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = 8192, block_rows: int = 2048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``, ties to smaller ids.

    Vectors are dealt into shards of about ``shard_rows`` and indexed in one tree each; blocks of about
    ``block_rows`` queries search every shard, and each shard's finds are merged. ``factor`` relaxes the
    pruning (see :class:`VantageTree`); one is exact.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the cosine in double precision.
    Rows with the query's own id are not its neighbours. Rows without an id, and vectors that are null, empty,
    zero or hold null or non-finite values, take no part; vectors are compared with those of equal length.
    Repeated rows are neighbours each, but one query. Fewer than ``k`` are returned where there are fewer, and an
    empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "neighbours")
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col).distinct()
    shards, blocks = max(1, -(-rows.count() // shard_rows)), max(1, -(-asked.count() // block_rows))

    def dealt(df: DataFrame, n: int, name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")).withColumn("length", F.size("vector"))

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [part["part"].iloc[0]], "length": [part["length"].iloc[0]],
                             "ids": [part["id"].to_numpy("<i8").tobytes()],
                             "vectors": [np.stack(part["vector"].to_list()).astype("<f8").tobytes()]})

    kept = "part int, length int, ids binary, vectors binary"
    index = dealt(rows, shards, "part").groupBy("part", "length").applyInPandas(gather, kept)
    asked = dealt(asked, blocks, "part").groupBy("part", "length").applyInPandas(gather, kept)
    asked.write.parquet(f"{folder}/queries")
    # Every block goes to every shard: as many pairs as blocks times shards, not queries times vectors.
    sent = spark.read.parquet(f"{folder}/queries").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"), "length",
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tree = None, None
        for part in parts:
            for r in part.itertuples():
                if (r.part, r.length) != last:
                    last, tree = (r.part, r.length), VantageTree(*_arrays(r.ids, r.vectors, r.length))
                ids, wanted = _arrays(r.query_ids, r.query_vectors, r.length)
                places, scores = tree.nearest(ids, wanted, k, factor)
                who, at, score = np.nonzero(places >= 0)[0], places[places >= 0], scores[places >= 0]
                marks = np.array([zlib.crc32(v.tobytes()) for v in wanted], dtype=np.int64)
                yield pd.DataFrame({"query_id": ids[who], "query": marks[who], "id": tree.ids[at], "score": score})

    # Spark doesn't foresee how much the blocks grow by going to every shard; it must not copy them all to every executor.
    # Merging also brings a shard's blocks together, with only one shard in memory.
    found = (sent.join(index.hint("merge"), ["part", "length"]).sortWithinPartitions("part", "length")
             .mapInPandas(search, "query_id long, query long, id long, score double"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _arrays(ids: bytes, vectors: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8").copy(), np.frombuffer(vectors, "<f8").reshape(-1, length).copy()


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids as longs and vectors as doubles, without the rows that take no part."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
