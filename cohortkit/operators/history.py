"""Per-customer plan histories and plan-in-force intervals over a plan-change log.

The log (customer_id, plan_id, start_date, ...) has one row per plan start and no end dates: a plan
lasts until the customer's next start. Every function here first collapses the log to distinct
(customer, date, plan) entries, so the per-customer windows below sort at most days x plans rows per
customer however many repeated rows a customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def history(subs: DataFrame) -> DataFrame:
    """Distinct (customer_id, start_date, plan_id) entries with non-NULL customer and date."""
    return (subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
            .select("customer_id", "start_date", "plan_id").distinct())


def history_order() -> Window:
    """By date, then plan id; an entry without a plan id comes first on its day."""
    return Window.partitionBy("customer_id").orderBy(F.asc("start_date"), F.asc_nulls_first("plan_id"))


def with_next(entries: DataFrame) -> DataFrame:
    """Adds ``next_plan`` and ``next_date``: the following entry in date, then plan-id order."""
    w = history_order()
    return (entries.withColumn("next_plan", F.lead("plan_id").over(w))
            .withColumn("next_date", F.lead("start_date").over(w))
            .withColumn("has_next", F.lead(F.lit(True)).over(w).isNotNull()))


def day_states(subs: DataFrame) -> DataFrame:
    """One entry per (customer, start date): the plan in force from that day (highest plan id wins
    on a day with several), with ``next_date``, the customer's next start date (NULL for the last)."""
    days = (subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
            .groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id")))
    w = Window.partitionBy("customer_id").orderBy("start_date")
    return days.withColumn("next_date", F.lead("start_date").over(w))


def plan_in_force(subs: DataFrame, as_of: str) -> DataFrame:
    """Per customer, the plan of its latest start on or before ``as_of`` (highest plan id on ties)."""
    latest = F.max(F.struct("start_date", "plan_id"))
    return (subs.where(F.col("customer_id").isNotNull()
                       & (F.col("start_date") <= F.lit(as_of).cast("date")))
            .groupBy("customer_id").agg(latest.alias("_s"))
            .select("customer_id", F.col("_s.plan_id").alias("plan_id")))


def running_pair_counts(left: DataFrame, right: DataFrame, inclusive: bool = True) -> DataFrame:
    """For each row of ``right`` (customer_id, date, weight, any other columns), ``before``: the
    summed ``weight`` of ``left`` rows (customer_id, date, weight) of the same customer dated on or
    before it (strictly before when ``inclusive`` is False).

    Summing ``right.weight * before`` counts the (left, right) pairs with ``left.date <= right.date``
    with one running sum per customer, so no pair is ever produced and the cost stays linear.
    """
    extra = [c for c in right.columns if c not in ("customer_id", "date", "weight")]
    l = left.select("customer_id", "date", F.lit(0 if inclusive else 1).alias("_kind"),
                    F.col("weight").cast("long").alias("_lw"), F.lit(None).cast("long").alias("weight"),
                    *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra])
    r = right.select("customer_id", "date", F.lit(1 if inclusive else 0).alias("_kind"),
                     F.lit(0).cast("long").alias("_lw"), F.col("weight").cast("long"), *extra)
    w = (Window.partitionBy("customer_id").orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l.unionByName(r).withColumn("before", F.sum("_lw").over(w))
    return both.where(F.col("weight").isNotNull()).select("customer_id", "date", "weight", "before", *extra)


def month_end(d) -> Column:
    return F.last_day(F.col(d) if isinstance(d, str) else d)
