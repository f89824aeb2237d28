"""How guests visit the diner: dishes bought together, visits, active customers, revenue at every level.

Till rows, menu and enrolments are those of :mod:`cohortkit.operators.loyalty`, and the same rule holds: rows are
first added up per customer and day (or hour), so the shared walk-in account never sorts its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_space
from cohortkit.operators.loyalty import dish_values

SHARED_ACCOUNTS = ("WALK-IN",)
HOUR = 3_600_000_000  # microseconds
VISIT_GAP = "INTERVAL 60 MINUTES"
# Registers of 2**14 keep the usual error of a distinct count under 1 %.
SKETCH_SIZE = 14


def dishes_bought_together(purchases: DataFrame, dishes: DataFrame,
                           shared: Sequence[str] = SHARED_ACCOUNTS) -> DataFrame:
    """Pairs of dishes bought by one customer on one day: on how many visits, and the lift.

    Lift compares that number with the one expected if dishes were chosen independently: 1 means chance, 2 twice
    as often. Accounts that many guests share (``shared``, in any case) say nothing about one visit and are left out.

    Visits with the same set of dishes are counted together before pairs are formed, so the pairs made depend on
    how many different sets there are and not on the number of visits.
    """
    names = (dishes.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min("product_name").alias("dish")))
    baskets = (purchases.where(F.col("order_date").isNotNull() & ~F.upper(strip_space("customer_id")).isin(*shared))
               .select("customer_id", "order_date", "product_id").join(names.select("product_id"), "product_id", "left_semi")
               .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("dishes"))
               .groupBy("dishes").agg(F.count("*").alias("n")))
    single = baskets.select(F.explode("dishes").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("visits"))
    first = baskets.select("dishes", "n", F.explode("dishes").alias("product_a"))
    later = F.filter("dishes", lambda d: d > F.col("product_a"))
    pairs = (first.select("product_a", F.explode(later).alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("visits")))
    for side in ("a", "b"):
        known = single.join(names, F.col("product") == F.col("product_id"))
        pairs = pairs.join(known.select(F.col("product").alias(f"product_{side}"), F.col("visits").alias(f"visits_{side}"),
                                        F.col("dish").alias(f"dish_{side}")), f"product_{side}")
    every = baskets.agg(F.sum("n")).scalar()
    lift = F.col("visits").cast("double") * every / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return pairs.select("product_a", "product_b", "dish_a", "dish_b", F.col("visits").cast("long"), lift.alias("lift"))


def loyalty_effect(memberships: DataFrame, purchases: DataFrame, dishes: DataFrame, days: int = 30) -> DataFrame:
    """Members, visits and spend in each block of ``days`` days, counted from every member's own joining day.

    Block 0 begins on the joining day and block -1 ends the day before. A member counts in the blocks that the till
    log covers whole, with or without purchases, so visits and spend per member can be compared across blocks. The
    number of members comes from +1 at each member's first such block and -1 after the last one, added up.
    """
    joined = (memberships.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
              .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))
    span = purchases.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    first = F.ceil(F.datediff(lo, "join_date") / days).cast("int")
    last = F.floor((F.datediff(hi, "join_date") - (days - 1)) / days).cast("int")
    members = joined.withColumns({"first": first, "last": last}).where(F.col("first") <= F.col("last"))
    steps = F.array(F.struct(F.col("first").alias("block"), F.lit(1).alias("step")),
                    F.struct((F.col("last") + 1).alias("block"), F.lit(-1).alias("step")))
    changes = members.select(F.inline(steps)).groupBy("block").agg(F.sum("step").alias("step"))
    order = Window.orderBy("block")  # a few hundred blocks at most
    stretches = changes.select("block", F.sum("step").over(order).alias("members"), F.lead("block").over(order).alias("next"))
    present = (stretches.where(F.col("members") > 0)
               .select(F.explode(F.sequence("block", F.col("next") - 1)).alias("block"), "members"))
    visits = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .join(dish_values(dishes), "product_id", "left")
              .groupBy("customer_id", "order_date").agg(F.sum("price_sum").alias("spend")))
    block = F.floor(F.datediff("order_date", "join_date") / days).cast("int")
    bought = (visits.join(members, "customer_id").withColumn("block", block)
              .where(F.col("block").between(F.col("first"), F.col("last")))
              .groupBy("block").agg(F.count("*").alias("visits"), F.sum("spend").alias("spend")))
    return present.join(bought, "block", "left").select(
        "block", F.col("members").cast("long"), F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("spend", F.lit(0)).cast("long").alias("spend"))


def revenue_breakdown(purchases: DataFrame, dishes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Items and revenue by day, dish and membership on that day, with all subtotals and the grand total.

    ``by_day``, ``by_dish`` and ``by_member`` tell which of the three a row is broken down by, so a subtotal and
    a missing date or name stay apart. Rows are added up to the finest level once; subtotals come from those sums.
    """
    joined = memberships.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    menu = dishes.select("product_id", "product_name", "price")
    sold = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("n"))
    is_member = F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False))
    finest = (sold.join(joined, "customer_id", "left").join(menu, "product_id")
              .groupBy("order_date", "product_name", F.when(is_member, "Y").otherwise("N").alias("member"))
              .agg(F.sum("n").alias("items"), F.sum(F.col("n") * F.col("price")).alias("revenue")))
    chosen = {"by_day": "order_date", "by_dish": "product_name", "by_member": "member"}
    return (finest.cube("order_date", "product_name", "member")
            .agg(*[(F.grouping(c) == 0).alias(name) for name, c in chosen.items()],
                 F.sum("items").cast("long").alias("items"), F.sum("revenue").cast("long").alias("revenue"))
            .select(*chosen, "order_date", "product_name", "member", "items", "revenue"))


def rolling_active_customers(purchases: DataFrame, days: int = 30) -> DataFrame:
    """For each calendar day of the till log, the customers who bought something in the ``days`` days up to it.

    A visit keeps its customer active until the next visit, ``days`` days at most: +1 on the day of the visit and
    -1 on the day that ends, added up over the calendar. No visit is copied to the days that it counts for.
    """
    visits = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.col("order_date").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    steps = F.array(F.struct("day", F.lit(1).alias("step")),
                    F.struct(F.least(following, F.date_add("day", days)).alias("day"), F.lit(-1).alias("step")))
    changes = visits.select(steps.alias("steps")).select(F.inline("steps")).groupBy("day").agg(F.sum("step").alias("step"))
    calendar = visits.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    active = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("day"))  # one row for each day
    return calendar.join(changes, "day", "left").select("day", active.cast("long").alias("customers"))


def daily_customer_sketches(purchases: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable HyperLogLog sketch of the customers of each day: ``day`` and ``customers``."""
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", size).alias("customers")))


def customers_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """About how many different customers came from day ``first`` to day ``last``, from daily sketches alone."""
    chosen = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("long").alias("customers"))


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """About how many different customers each span of months had, from daily sketches alone.

    Days are merged into months first. Each month then joins the spans that hold it, of which there are as many as
    pairs of months, however large the till log was.
    """
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    order = Window.orderBy("month")  # one row for each month
    up_to = F.collect_list("month").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    since = F.collect_list("month").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    held = (months.withColumns({"up_to": up_to, "since": since})
            .withColumn("from_month", F.explode("up_to")).withColumn("to_month", F.explode("since")))
    return held.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("long").alias("customers"))


def visit_parts(purchases: DataFrame) -> DataFrame:
    """Till rows added up per customer and clock hour: ``customer_id``, ``hour``, ``visit_start``, ``visit_end``, ``items``.

    Rows of one hour are less than 60 minutes apart, so they always belong to one visit.
    """
    hour = F.floor(F.unix_micros("ordered_at") / F.lit(HOUR)).cast("long")
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy("customer_id", hour.alias("hour"))
            .agg(F.min("ordered_at").alias("visit_start"), F.max("ordered_at").alias("visit_end"), F.count("*").alias("items")))


def merge_visits(parts: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Visits from parts of them: those of a customer that lie at most ``gap`` apart are one.

    Parts may come in any order and overlap, and a part between two visits joins them.
    """
    order = Window.partitionBy("customer_id").orderBy("visit_start", "visit_end")
    ended = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("visit_start") > ended + F.expr(gap), F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("customer_id", "visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 F.sum("items").cast("long").alias("items")).drop("visit"))
