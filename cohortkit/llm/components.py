"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import run_folder


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of at least one link.

    Each round joins every node's larger neighbours, then its smaller ones, to the smallest node it
    sees, until nothing changes: the number of rounds grows with the logarithm of the largest
    component. Links are written to the shared folder after each round, so lineage stays short and a
    lost executor costs one round at most. Minima are combined before each shuffle, and no task holds
    a component. Null ends and self-links are ignored; an empty table gives no rows.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    now = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("low") < F.col("high"))).distinct()
    before, number = None, 0
    while True:
        path = f"{folder}/{number}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
        before, number = state, number + 1
        now = _to_smaller(_to_larger(now))


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    up = links.join(least, F.col("low") == F.col("node"), "left")
    return up.select(F.coalesce("least", "low").alias("low"), "high").distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    down = links.join(least, F.col("high") == F.col("node"))
    moved = down.select(F.col("least").alias("low"), F.col("low").alias("high")).where("low < high")
    return moved.union(least.select("least", "node")).distinct()
