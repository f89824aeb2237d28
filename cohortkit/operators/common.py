"""Generic table operators shared by the domain jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096, index_col: str | None = None) -> DataFrame:
    """Replicate each row ``count_col`` times and drop the count column.

    Used after pre-aggregating identical rows into counts: the heavy work (joins, windows) runs on
    the compact form and only the final rows are multiplied out. Large counts are split into chunks
    first and dealt over all shuffle partitions, so no generated array holds more than ``chunk`` elements and a row
    repeated very often is copied by many tasks. With ``index_col``, the copies are numbered 1..count in that column.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(count_col).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    out = (df.where(n > 0)
           .withColumn("_chunk", F.explode(chunks))
           .repartition(tasks, "_chunk", *[c for c in df.columns if c != count_col])
           .withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
           .withColumn("_copy_in_chunk", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))))
    if index_col:
        out = out.withColumn(index_col, F.col("_chunk") * chunk + F.col("_copy_in_chunk"))
    return out.drop(count_col, "_chunk", "_size", "_copy_in_chunk")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-task top-k merged once, not a full sort."""
    return df.orderBy(*order).limit(k)


def rule_counts(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], Column]],
                labels: Sequence[str] = ("rule",), value: str = "violations") -> DataFrame:
    """One row per rule with the number of rows of ``df`` for which the rule's condition is true.

    ``rules`` pairs label values (one per name in ``labels``) with a condition. All rules are counted
    in a single pass (one aggregate, partial per task); the one-row result is then turned into one
    row per rule, so rules that nothing breaks are reported with 0.
    """
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}")
                   for i, (_, cond) in enumerate(rules)])
    entries = [F.struct(*[F.lit(v).alias(n) for n, v in zip(labels, names)],
                        F.col(f"_r{i}").cast("long").alias(value))
               for i, (names, _) in enumerate(rules)]
    return agg.select(F.inline(F.array(*entries)))


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[str] = (),
                keep: str = "first") -> DataFrame:
    """Remove duplicates: whole identical rows when ``keys`` is None, otherwise keep one row per key.

    The surviving row of a key is the one first (``keep="first"``) or last (``keep="last"``) in
    ``order_by`` order, ties broken by the remaining columns, so the result is deterministic. It is
    found with a grouped minimum or maximum of a struct, which Spark combines partially in every task
    before the shuffle: a key held by a large share of the rows is reduced map-side instead of being
    sorted whole in one task, as a window would do.
    """
    if keys is None:
        return df.distinct()
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c) for c in [*order_by, *rest]])
    pick = F.min(ranked) if keep == "first" else F.max(ranked)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def asof_join(anchors: DataFrame, events: DataFrame, by: Sequence[str], anchor_time: str, event_time: str,
              direction: str = "backward", inclusive: bool = True) -> DataFrame:
    """Pair each anchor row with the event rows of the same ``by`` key at the nearest time.

    ``backward`` takes the latest event time before the anchor's time, ``forward`` the earliest one
    after it; ``inclusive`` also accepts an equal time. Every event row at that nearest time is
    paired (ties kept); anchors without one get NULL event columns. Rows with a NULL key or time
    never match. ``anchor_time`` and ``event_time`` must differ, and the other columns of the two
    sides must not share names beyond ``by``.

    The nearest time is found in one ordered pass over the union of the distinct event times and
    the anchors (a running last/first value per key), so no anchor is ever paired with all of its
    key's events; the final join matches only events at exactly the nearest time.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    by = list(by)
    times = (events.where(F.col(event_time).isNotNull()).select(*by, F.col(event_time).alias("_t"))
             .distinct().withColumn("_is_event", F.lit(1)))
    marks = (anchors.select(*by, F.col(anchor_time).alias("_t")).where(F.col("_t").isNotNull()).distinct()
             .withColumn("_is_event", F.lit(0)))
    # At equal times, events sort before anchors when they count (inclusive backward, or exclusive
    # forward, where the anchor must look past them), after anchors otherwise.
    events_first = inclusive if direction == "backward" else not inclusive
    tie = F.col("_is_event") if not events_first else -F.col("_is_event")
    if direction == "backward":
        w = (Window.partitionBy(*by).orderBy(F.col("_t"), tie)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        nearest = F.last(F.when(F.col("_is_event") == 1, F.col("_t")), ignorenulls=True).over(w)
    else:
        w = (Window.partitionBy(*by).orderBy(F.col("_t"), tie)
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nearest = F.first(F.when(F.col("_is_event") == 1, F.col("_t")), ignorenulls=True).over(w)
    found = (times.unionByName(marks).withColumn("_nearest", nearest)
             .where(F.col("_is_event") == 0).select(*by, F.col("_t").alias(anchor_time), "_nearest"))
    located = anchors.join(found, [*by, anchor_time], "left")
    out = located.join(events.withColumnRenamed(event_time, "_nearest"), [*by, "_nearest"], "left")
    return out.withColumnRenamed("_nearest", event_time)
