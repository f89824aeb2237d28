"""Streaming jobs whose results late rows can take back: plan-to-plan moves and diner visits.

``start_*`` and ``*_table`` functions work as in :mod:`cohortkit.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators import dining
from cohortkit.streaming.changelog import KeyedChangelog
from cohortkit.streaming.jobs import COMPACT_EVERY, start

MOVES_SCHEMA = "from_plan int, to_plan int, from_batch long, transitions long, customers long"
PARTS_SCHEMA = ("customer_id string, hour long, late boolean, from_batch long, visit_start timestamp, "
                "visit_end timestamp, items long")


# Plan-to-plan moves. The state is each customer's history: its plan starts and when each arrived. New entries change which
# entries are neighbours, so a late one can split a move in two. Each micro-batch takes the moves without what it brought from
# those with it, and the table holds these changes by batch: a replayed batch writes its own again instead of adding
# them twice. A batch's time is logged with its offsets, so a replay has the same.

def moves_of(entries: str, keep) -> Column:
    """Pairs of plans that directly follow each other among the array's entries that ``keep`` accepts."""
    kept = F.transform(F.filter(entries, keep), lambda e: F.struct(e["start_date"].alias("day"), e["plan_id"].alias("plan")))
    plans = F.transform(F.array_sort(F.array_distinct(kept)), lambda e: F.struct(e["plan"].alias("plan")))
    following = F.slice(plans, F.lit(2), F.greatest(F.size(plans) - 1, F.lit(0)))
    pairs = F.arrays_zip(F.slice(plans, F.lit(1), F.size(following)).alias("a"), following.alias("b"))
    return F.transform(pairs, lambda p: F.struct(p["a"]["plan"].alias("from_plan"), p["b"]["plan"].alias("to_plan")))


def corrections(histories: DataFrame) -> DataFrame:
    """What the entries that arrived ``now`` add to and take from the counts, from every customer's ``seen`` entries."""
    found = histories.select(moves_of("seen", lambda e: F.lit(True)).alias("after"),
                             moves_of("seen", lambda e: e["arrived"] != F.col("now")).alias("before"))

    def counted(moves: Column, transitions: int, customers: int) -> Column:
        return F.transform(moves, lambda m: F.struct(m["from_plan"].alias("from_plan"), m["to_plan"].alias("to_plan"),
                                                     F.lit(transitions).alias("transitions"), F.lit(customers).alias("customers")))

    steps = F.concat(counted(F.col("after"), 1, 0), counted(F.col("before"), -1, 0),
                     counted(F.array_distinct("after"), 0, 1), counted(F.array_distinct("before"), 0, -1))
    return (found.select(F.inline(steps)).groupBy("from_plan", "to_plan")
            .agg(F.sum("transitions").alias("transitions"), F.sum("customers").alias("customers"))
            .where("transitions <> 0 or customers <> 0"))


def _moves(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/moves", ["from_plan", "to_plan", "from_batch"], MOVES_SCHEMA)


def start_plan_transitions(subscriptions: DataFrame, state_dir: str, trigger: dict | None = None,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    log = _moves(state_dir)
    histories = (subscriptions.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
                 .select("customer_id", "start_date", "plan_id", F.current_timestamp().alias("arrived"))
                 .groupBy("customer_id").agg(F.collect_set(F.struct("start_date", "plan_id", "arrived")).alias("seen"))
                 .select("seen", F.current_timestamp().alias("now")))

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = corrections(batch).withColumn("from_batch", F.lit(batch_id).cast("long"))
        log.append_and_compact(changes, batch_id, compact_every)

    return start(histories.writeStream.outputMode("update").foreachBatch(add), state_dir, trigger)


def plan_transitions_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return (_moves(state_dir).current(spark).groupBy("from_plan", "to_plan")
            .agg(F.sum("transitions").alias("transitions"), F.sum("customers").alias("customers"))
            .where(F.col("transitions") > 0))


# Diner visits. A visit is closed once the newest row seen in earlier batches is ``patience`` past its end, and rows that
# come for closed visits are set aside as late. The table keeps what each batch brought, added up per customer and clock
# hour, so nothing stays in memory between batches. Reading joins parts that belong together, late ones too.

def _parts(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/visit_parts", ["customer_id", "hour", "late", "from_batch"], PARTS_SCHEMA)


def _newest(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/newest", ["from_batch"], "from_batch long, newest timestamp")


def start_diner_visits(purchases: DataFrame, state_dir: str, patience: str = "INTERVAL 2 HOURS",
                       trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    parts, newest = _parts(state_dir), _newest(state_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        seen = newest.current(batch.sparkSession).where(F.col("from_batch") < number).agg(F.max("newest")).scalar()
        late = F.coalesce(F.col("visit_end") + F.expr(patience) < seen, F.lit(False))
        parts.append_and_compact(dining.visit_parts(batch).withColumns({"late": late, "from_batch": number}), batch_id, compact_every)
        top = batch.where("customer_id is not null").agg(F.max("ordered_at").alias("newest"))
        newest.append_and_compact(top.withColumn("from_batch", number), batch_id, compact_every)

    return start(purchases.writeStream.foreachBatch(add), state_dir, trigger)


def diner_visits_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All visits so far, corrected by the late rows."""
    hours = _parts(state_dir).current(spark).groupBy("customer_id", "hour").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("items").alias("items"))
    return dining.merge_visits(hours)


def late_visit_parts(spark: SparkSession, state_dir: str) -> DataFrame:
    """What came too late for a closed visit, per customer and clock hour, and with which batch."""
    return _parts(state_dir).current(spark).where("late").drop("late", "hour")
