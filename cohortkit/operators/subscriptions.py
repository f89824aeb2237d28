"""Subscription lifecycle operators over the plan-change log and the plan list.

``subs`` has customer_id, plan_id, start_date (and logged_at); ``plans`` has plan_id, plan_name,
price. Per-customer work runs on the compact histories of ``cohortkit.operators.history``; reports over pairs of one
customer's events use running counts instead of self-joins, and month-end reports add +1/-1 at the
month ends where a plan interval starts and stops covering, then take a running sum over months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import in_year, on_or_after_year
from cohortkit.functions.numeric import (
    mean_half_up, ratio_half_up, truncated_percent, whole_ratio_half_up)
from cohortkit.operators import history as hist

TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
PAID = (BASIC, PRO_MONTHLY, PRO_ANNUAL)
JOURNEY_SAMPLE = (1, 2, 11, 13, 15, 16, 18, 19)


def _plans(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name", "price")


def _named(subs: DataFrame, plans: DataFrame, how: str = "inner") -> DataFrame:
    return subs.join(_plans(plans), "plan_id", how)


def plan_catalog(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name", "price")


def customer_journeys(subs: DataFrame, plans: DataFrame, ids: Sequence[int] = JOURNEY_SAMPLE) -> DataFrame:
    """Plan events of the chosen customers, with plan names (unknown plan ids drop out)."""
    chosen = subs.where(F.col("customer_id").isin(*ids)).select("customer_id", "plan_id", "start_date")
    return _named(chosen, plans).select("customer_id", "plan_id", "plan_name", "start_date")


def plan_popularity(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Events per plan name, largest first."""
    return (_named(subs.select("plan_id"), plans)
            .groupBy("plan_name").agg(F.count("*").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def customer_count(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct subscribers with a known plan, and over all rows."""
    known = (plans.where(F.col("plan_id").isNotNull()).select("plan_id").distinct()
                              .withColumn("_known", F.lit(True)))
    per_customer = (subs.where(F.col("customer_id").isNotNull()).select("customer_id", "plan_id")
                    .join(known, "plan_id", "left")
                    .groupBy("customer_id").agg(F.max(F.coalesce("_known", F.lit(False))).alias("k")))
    return per_customer.agg(F.count_if("k").cast("long").alias("total_customers"),
                            F.count("*").cast("long").alias("unique_customer"))


def starts_by_month_number(subs: DataFrame, plans: DataFrame, plan: str = "trial") -> DataFrame:
    """Events of plan ``plan`` per calendar month number, years merged (NULL month last)."""
    return (_named(subs.select("plan_id", "start_date"), plans)
            .where(F.col("plan_name") == plan)
            .groupBy(F.month("start_date").alias("month"))
            .agg(F.count("*").alias("trial_customers"))
            .orderBy(F.asc_nulls_last("month")))


def starts_by_month(subs: DataFrame, plans: DataFrame, plan: str = "trial") -> DataFrame:
    """Events of plan ``plan`` per calendar month, keyed by the month's first day."""
    return (_named(subs.where(F.col("start_date").isNotNull()).select("plan_id", "start_date"), plans)
            .where(F.col("plan_name") == plan)
            .groupBy(F.trunc("start_date", "month").alias("month_start"))
            .agg(F.count("*").alias("trial_customers"))
            .orderBy("month_start"))


def plan_events_since(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """First date and event count per plan name over events from ``year`` on; latest first date first."""
    recent = subs.where(on_or_after_year("start_date", year)).select("plan_id", "start_date")
    return (_named(recent, plans).groupBy("plan_name")
            .agg(F.min("start_date").alias("mn_date"), F.count("*").alias("eventcount"))
            .orderBy(F.desc("mn_date")))


def plan_events_after(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """As ``plan_events_since`` with the named year excluded."""
    return plan_events_since(subs, plans, year + 1)


def churn_summary(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Churn events and their count x 100 over distinct customers, truncated to a whole number."""
    rows = _named(subs.select("customer_id", "plan_id"), plans, "left")
    agg = rows.agg(F.count_if(F.col("plan_name") == "churn").alias("totalcustomer"),
                   F.count_distinct("customer_id").alias("customers"))
    return agg.select(F.col("totalcustomer").cast("long"),
                      truncated_percent("totalcustomer", "customers").cast("decimal(20,2)").alias("churned"))


def never_paid_churn(subs: DataFrame, trial: int = TRIAL, churn: int = CHURN,
                     paid: Sequence[int] = PAID) -> DataFrame:
    """Churn events of trial customers who never paid, as a truncated percentage of trial events."""
    pid = F.col("plan_id")
    per_customer = (subs.select("customer_id", "plan_id").groupBy("customer_id")
                    .agg(F.count_if(pid == churn).alias("churns"),
                         F.count_if(pid == trial).alias("trials"),
                         F.count_if(pid.isin(*paid)).alias("paid")))
    counted = F.col("customer_id").isNotNull() & (F.col("trials") > 0) & (F.col("paid") == 0)
    agg = per_customer.agg(F.sum(F.when(counted, F.col("churns")).otherwise(0)).alias("churnedcount"),
                           F.sum("trials").alias("trial_rows"))
    return agg.select(F.coalesce(F.col("churnedcount"), F.lit(0)).cast("long").alias("churnedcount"),
                      truncated_percent("churnedcount", "trial_rows").alias("perc_churned"))


def plan_reach(subs: DataFrame, plans: DataFrame, trial: int = TRIAL) -> DataFrame:
    """Non-trial events of trial customers per plan name, over all trial events, as a fraction."""
    compact = (subs.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "plan_id").agg(F.count("*").alias("n")))
    named = _named(compact, plans)
    trial_events = named.where(F.col("plan_name") == "trial").agg(F.sum("n")).scalar()
    is_trial_customer = F.max((F.col("plan_id") == trial).cast("int")).over(
        Window.partitionBy("customer_id")) == 1
    reach = (compact.withColumn("_t", is_trial_customer).where("_t")
             .join(_plans(plans), "plan_id").where(F.col("plan_name") != "trial")
             .groupBy("plan_name").agg(F.sum("n").alias("totalcountbyplan")))
    return reach.select("plan_name", F.col("totalcountbyplan").cast("long"),
                        ratio_half_up("totalcountbyplan", trial_events, 2).alias("totalperctbyplan"))


def event_mix_through(subs: DataFrame, plans: DataFrame, cutoff: str = "2020-12-31") -> DataFrame:
    """Each plan name's share of all plan events up to ``cutoff`` inclusive (events, not a snapshot)."""
    upto = subs.where(F.col("start_date") <= F.lit(cutoff).cast("date")).select("customer_id", "plan_id")
    per_plan = (_named(upto, plans).groupBy("plan_name")
                .agg(F.count("customer_id").alias("totalcountbyplan"), F.count("*").alias("_all")))
    total = F.sum("_all").over(Window.partitionBy())
    return per_plan.select("plan_name", F.col("totalcountbyplan").cast("long"),
                           ratio_half_up("totalcountbyplan", total, 2).alias("perct"))


def plan_starts_in_year(subs: DataFrame, plans: DataFrame, plan: str = "pro annual",
                        year: int = 2020) -> DataFrame:
    """Events of plan ``plan`` dated in ``year`` with a known customer."""
    dated = subs.where(in_year("start_date", year)).select("customer_id", "plan_id")
    return (_named(dated, plans).where(F.col("plan_name") == plan)
            .agg(F.count("customer_id").cast("long").alias("count")))


def mean_days_to_plan(subs: DataFrame, target: int = PRO_ANNUAL) -> DataFrame:
    """Mean days from each customer's first event to each strictly later ``target`` event."""
    compact = (subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
               .groupBy("customer_id", "start_date")
               .agg(F.count_if(F.col("plan_id") == target).alias("n")))
    first = F.min("start_date").over(Window.partitionBy("customer_id"))
    later = (compact.withColumn("_first", first)
             .where((F.col("n") > 0) & (F.col("start_date") > F.col("_first"))))
    days = F.datediff("start_date", "_first")
    return later.agg((F.sum(days * F.col("n")) / F.sum("n")).cast("double").alias("average_upgrade"))


def _bin_label(b, lo: int, width: int):
    return F.concat((F.lit(lo) + (b - 1) * width).cast("string"), F.lit(" - "),
                    (F.lit(lo) + b * width).cast("string"), F.lit(" days"))


def days_to_plan_histogram(subs: DataFrame, source: int = TRIAL, target: int = PRO_ANNUAL,
                           lo: int = 0, hi: int = 360, n: int = 12) -> DataFrame:
    """(source, target) event pairs of one customer, counted by day gap in ``n`` equal bins.

    Bin 0 holds gaps below ``lo`` and bin n+1 gaps from ``hi`` up. Pairs are never produced: with
    C(x) the number of the customer's source events dated on or before x, a target event on day t
    has C(t - lo - w(b-1)) - C(t - lo - wb) partners in bin b. Each target event is probed at the
    n+1 bin edges with one running count per customer.
    """
    if (hi - lo) % n:
        raise ValueError("the range must divide into bins of whole days")
    width = (hi - lo) // n
    ok = F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
    src = (subs.where(ok & (F.col("plan_id") == source)).groupBy("customer_id", "start_date")
           .agg(F.count("*").alias("weight")).withColumnRenamed("start_date", "date"))
    tgt = (subs.where(ok & (F.col("plan_id") == target)).groupBy("customer_id", "start_date")
           .agg(F.count("*").alias("weight")))
    edges = F.explode(F.sequence(F.lit(0), F.lit(n)))
    probes = (tgt.withColumn("k", edges)
              .select("customer_id", F.date_sub("start_date", F.lit(lo) + F.col("k") * width).alias("date"),
                      "weight", "k"))
    counted = hist.running_pair_counts(src, probes, inclusive=True)
    totals = src.groupBy("customer_id").agg(F.sum("weight").alias("_all"))
    c = F.coalesce(F.col("before"), F.lit(0))
    # Probe k adds C to bin k+1 and subtracts it from bin k; bin 0 also gets the source events after t.
    parts = F.array(
        F.struct((F.col("k") + 1).alias("b"), c.alias("v")),
        F.struct(F.col("k").alias("b"), F.when(F.col("k") == 0, F.col("_all") - c).otherwise(-c).alias("v")))
    bins = (counted.join(totals, "customer_id")
            .select(F.col("weight"), F.inline(parts))
            .groupBy("b").agg(F.sum(F.col("v") * F.col("weight")).alias("customers"))
            .where(F.col("customers") > 0))
    return (bins.orderBy("b")
            .select(_bin_label(F.col("b"), lo, width).alias("breakdown"),
                    F.col("customers").cast("long")))


def downgrade_pairs(subs: DataFrame, higher: int = PRO_MONTHLY, lower: int = BASIC) -> DataFrame:
    """Pairs of a ``higher`` event and a same-day-or-later ``lower`` event of one customer."""
    ok = F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()

    def counts(plan):
        return (subs.where(ok & (F.col("plan_id") == plan)).groupBy("customer_id", "start_date")
                .agg(F.count("*").alias("weight")).withColumnRenamed("start_date", "date"))

    counted = hist.running_pair_counts(counts(higher), counts(lower), inclusive=True)
    return counted.agg(F.coalesce(F.sum(F.col("weight") * F.coalesce("before", F.lit(0))), F.lit(0))
                       .cast("long").alias("downgraded"))


def churn_rate(subs: DataFrame, churn: int = CHURN) -> DataFrame:
    """Distinct churned customers and their share of all customers, to one decimal."""
    per_customer = (subs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.max((F.col("plan_id") == churn).cast("int")).alias("c")))
    agg = per_customer.agg(F.count_if(F.col("c") == 1).alias("customers"), F.count("*").alias("all"))
    return agg.select(F.col("customers").cast("long"),
                      ratio_half_up("customers", "all", 1, factor=100, precision=5).alias("pct"))


def immediate_churn(subs: DataFrame, trial: int = TRIAL, churn: int = CHURN) -> DataFrame:
    """Customers with a trial entry directly followed by churn, and a whole-number percentage."""
    h = hist.with_next(hist.history(subs)).where(F.col("plan_id") == trial)
    per_customer = h.groupBy("customer_id").agg(F.max((F.col("next_plan") == churn).cast("int")).alias("c"))
    agg = per_customer.agg(F.count_if(F.col("c") == 1).alias("customers"), F.count("*").alias("trialists"))
    return agg.select(F.col("customers").cast("long"),
                      whole_ratio_half_up("customers", "trialists").alias("pct"))


def next_plan_mix(subs: DataFrame, plans: DataFrame, source: int = TRIAL) -> DataFrame:
    """Distribution of the plan directly after each ``source`` entry, among those with a next entry."""
    nxt = (hist.with_next(hist.history(subs))
           .where((F.col("plan_id") == source) & F.col("has_next"))
           .select(F.col("next_plan").alias("plan_id")))
    per_plan = _named(nxt, plans).groupBy("plan_name").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return per_plan.select("plan_name", F.col("customers").cast("long"),
                           ratio_half_up("customers", total, 1, factor=100, precision=5).alias("pct"))


def plan_snapshot(subs: DataFrame, plans: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    """Customers per plan in force on ``as_of``, each counted once, with their share."""
    names = plans.groupBy("plan_id").agg(F.min("plan_name").alias("plan_name"))
    counts = hist.plan_in_force(subs, as_of).groupBy("plan_id").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return (counts.join(names, "plan_id", "left")
            .select("plan_id", "plan_name", F.col("customers").cast("long"),
                    ratio_half_up("customers", total, 1, factor=100, precision=5).alias("pct")))


def upgraded_customers(subs: DataFrame, target: int = PRO_ANNUAL, year: int = 2020) -> DataFrame:
    """Distinct customers starting plan ``target`` in ``year``."""
    return (subs.where((F.col("plan_id") == target) & in_year("start_date", year))
            .agg(F.count_distinct("customer_id").cast("long").alias("customers")))


def days_to_plan_bands(subs: DataFrame, target: int = PRO_ANNUAL, width: int = 30) -> DataFrame:
    """Customers by days from first event to first ``target`` event, in right-closed bands."""
    per_customer = (subs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.min("start_date").alias("first"),
                         F.min(F.when(F.col("plan_id") == target, F.col("start_date"))).alias("target")))
    days = F.greatest(F.datediff("target", "first"), F.lit(0))
    band = F.greatest(F.ceil(days / F.lit(width)), F.lit(1)).cast("int")
    banded = (per_customer.where(F.col("target").isNotNull())
              .select(band.alias("i"), days.alias("days"))
              .groupBy("i").agg(F.count("*").alias("customers"), F.avg("days").alias("avg_days")))
    label = F.when(F.col("i") == 1, F.lit(f"0-{width} days")).otherwise(
        F.concat((F.col("i") * width - (width - 1)).cast("string"), F.lit("-"),
                 (F.col("i") * width).cast("string"), F.lit(" days")))
    return banded.orderBy("i").select(label.alias("band"), F.col("customers").cast("long"),
                                      F.col("avg_days").cast("double"))


def downgraded_customers(subs: DataFrame, higher: int = PRO_MONTHLY, lower: int = BASIC,
                         year: int = 2020) -> DataFrame:
    """Distinct customers whose ``higher`` entry is directly followed by ``lower`` within ``year``."""
    moves = (hist.with_next(hist.history(subs))
             .where((F.col("plan_id") == higher) & (F.col("next_plan") == lower) & in_year("next_date", year)))
    return moves.agg(F.count_distinct("customer_id").cast("long").alias("customers"))


def journey_paths(subs: DataFrame) -> DataFrame:
    """Each customer's ordered plan path with first and last dates and the number of entries.

    A path holds at most one entry per distinct (date, plan), so even the busiest customer's list is
    bounded by the calendar and the plan list.
    """
    entries = hist.history(subs)
    ordered = F.array_sort(F.collect_list(F.struct("start_date", "plan_id")))
    return (entries.groupBy("customer_id")
            .agg(ordered.alias("_p"), F.min("start_date").alias("first_date"),
                 F.max("start_date").alias("last_date"), F.count("*").alias("events"))
            .select("customer_id", F.col("_p.plan_id").alias("path"), "first_date", "last_date",
                    F.col("events").cast("long")))


def plan_transition_matrix(subs: DataFrame) -> DataFrame:
    """How often each plan is directly followed by each plan, and by how many customers."""
    moves = hist.with_next(hist.history(subs)).where("has_next")
    return (moves.groupBy(F.col("plan_id").alias("from_plan"), F.col("next_plan").alias("to_plan"))
            .agg(F.count("*").cast("long").alias("transitions"),
                 F.count_distinct("customer_id").cast("long").alias("customers")))


def _coverage_deltas(states: DataFrame, keep) -> DataFrame:
    """+1 at the first month end an interval covers and -1 at the first one after it, per interval
    for which ``keep`` holds. Intervals are [start_date, next_date) of ``hist.day_states``."""
    chosen = states.where(keep)
    starts = chosen.select("*", hist.month_end("start_date").alias("month_end"), F.lit(1).alias("delta"))
    stops = (chosen.where(F.col("next_date").isNotNull())
             .select("*", hist.month_end("next_date").alias("month_end"), F.lit(-1).alias("delta")))
    return starts.unionByName(stops)


def monthly_active_subscribers(subs: DataFrame, paid: Sequence[int] = PAID) -> DataFrame:
    """Per month end of the log: customers on a paid plan, and customers with any plan in force."""
    states = hist.day_states(subs)
    active = (_coverage_deltas(states, F.col("plan_id").isin(*paid))
              .groupBy("month_end").agg(F.sum("delta").alias("d_active")))
    firsts = (states.groupBy("customer_id").agg(F.min("start_date").alias("first"))
              .groupBy(hist.month_end("first").alias("month_end")).agg(F.count("*").alias("d_subs")))
    span = subs.where(F.col("start_date").isNotNull()).agg(
        F.min("start_date").alias("lo"), F.max("start_date").alias("hi"))
    months = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    w = Window.partitionBy().orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = months.join(active, "month_end", "left").join(firsts, "month_end", "left")
    return grid.select("month_end",
                       F.sum(F.coalesce("d_active", F.lit(0))).over(w).cast("long").alias("active"),
                       F.sum(F.coalesce("d_subs", F.lit(0))).over(w).cast("long").alias("subscribers"))


def cohort_retention(subs: DataFrame, paid: Sequence[int] = PAID) -> DataFrame:
    """For each monthly cohort of new customers, how many are on a paid plan at each later month end."""
    first = F.min("start_date").over(Window.partitionBy("customer_id"))
    states = hist.day_states(subs).withColumn("_first", first) \
        .withColumn("cohort_month", F.trunc("_first", "month"))
    sizes = (states.where(F.col("start_date") == F.col("_first"))
             .groupBy("cohort_month").agg(F.count("*").alias("cohort_size")))
    last_month = states.agg(F.trunc(F.max("start_date"), "month")).scalar()
    deltas = (_coverage_deltas(states, F.col("plan_id").isin(*paid))
              .groupBy("cohort_month", "month_end").agg(F.sum("delta").alias("d")))
    months = F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))
    grid = (sizes.select("cohort_month", "cohort_size", F.posexplode(months).alias("months_since", "m"))
            .withColumn("month_end", F.last_day("m")))
    w = (Window.partitionBy("cohort_month").orderBy("month_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(deltas, ["cohort_month", "month_end"], "left")
            .select("cohort_month", F.col("months_since").cast("int"), F.col("cohort_size").cast("long"),
                    F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("retained")))


def approx_customers_per_plan(subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per plan id (HyperLogLog++, relative standard error ``rsd``)."""
    return (subs.groupBy("plan_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers")))


def subscription_log_checks(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Counts of log rows breaking each validity rule (zero counts included)."""
    from cohortkit.operators.common import rule_counts

    known = (plans.where(F.col("plan_id").isNotNull()).select("plan_id").distinct()
                              .withColumn("_known", F.lit(True)))
    cols = ["customer_id", "plan_id", "start_date", "logged_at"]
    rows = subs.select(*cols).join(known, "plan_id", "left")
    row_rules = rule_counts(rows, [
        (("null_customer",), F.col("customer_id").isNull()),
        (("null_start_date",), F.col("start_date").isNull()),
        (("unknown_plan",), F.col("_known").isNull()),
    ])
    repeats = (subs.groupBy(*cols).agg(F.count("*").alias("n"))
               .agg((F.sum(F.col("n") - 1)).alias("v"))
               .select(F.lit("repeated_row").alias("rule"), F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    day_plans = (subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
                 .groupBy("customer_id", "start_date", "plan_id").agg(F.count("*").alias("n"))
                 .groupBy("customer_id", "start_date")
                 .agg(F.count("plan_id").alias("plans"), F.sum("n").alias("n")))
    conflicts = (day_plans.agg(F.sum(F.when(F.col("plans") > 1, F.col("n")).otherwise(0)).alias("v"))
                 .select(F.lit("same_day_conflict").alias("rule"),
                         F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    return row_rules.unionByName(repeats).unionByName(conflicts)


# Billing rules of the payment schedule: plans billed every month and every year, and the plan
# changes whose billing waits until the end of the month already paid.
MONTHLY_PLANS = (BASIC, PRO_MONTHLY)
ANNUAL_PLANS = (PRO_ANNUAL,)
DEFERRED_CHANGES = ((PRO_MONTHLY, PRO_ANNUAL),)


def plan_terms(subs: DataFrame) -> DataFrame:
    """One row per stretch of one plan: customer_id, plan_id, start_date, and the plan before and after it.

    A customer's plan on a day is that of :func:`history.day_states`. An entry that names the plan already
    running starts nothing new: the plan goes on, and so do its due dates.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date")
    before = F.lag(F.struct("plan_id")).over(w)
    changed = before.isNull() | ~F.col("plan_id").eqNullSafe(before["plan_id"])
    changes = hist.day_states(subs).withColumn("_changed", changed).where("_changed").drop("_changed")
    return changes.withColumns({
        "next_date": F.lead("start_date").over(w), "next_plan": F.lead("plan_id").over(w),
        "prev_plan": F.lag("plan_id").over(w), "prev_start": F.lag("start_date").over(w)})


def _due_by(first: Column, step: Column, day: Column) -> Column:
    """The first of the dates ``first``, ``step`` months later, twice that and so on that isn't before ``day``.

    months_between is fractional around short months, so the neighbouring dates are tested too.
    """
    periods = F.floor(F.months_between(day, first) / step).cast("int")
    dates = [F.add_months(first, (periods + j) * step) for j in (0, 1, 2)]
    due = F.when(dates[0] >= day, dates[0]).when(dates[1] >= day, dates[1]).otherwise(dates[2])
    return F.when(first >= day, first).otherwise(due)


def _with_billing(terms: DataFrame, monthly: Sequence[int], annual: Sequence[int],
                  deferred: Sequence[tuple[int, int]]) -> DataFrame:
    """Adds ``paid_until``, when the month paid for the plan before ends (NULL unless that is monthly),
    ``deferred``, ``first_bill`` and ``step``, the months from one due date to the next."""
    paid_until = F.when(F.col("prev_plan").isin(*monthly), _due_by(F.col("prev_start"), F.lit(1), F.col("start_date")))
    is_deferred = F.lit(False)
    for a, b in deferred:
        is_deferred = is_deferred | ((F.col("prev_plan") == a) & (F.col("plan_id") == b))
    return (terms.withColumn("paid_until", paid_until)
            .withColumn("deferred", F.coalesce(is_deferred & F.col("paid_until").isNotNull(), F.lit(False)))
            .withColumn("first_bill", F.when(F.col("deferred"), F.col("paid_until")).otherwise(F.col("start_date")))
            .withColumn("step", F.when(F.col("plan_id").isin(*annual), F.lit(12)).otherwise(F.lit(1))))


def payment_schedule(subs: DataFrame, plans: DataFrame, until: str | None = None,
                     monthly: Sequence[int] = MONTHLY_PLANS, annual: Sequence[int] = ANNUAL_PLANS,
                     deferred: Sequence[tuple[int, int]] = DEFERRED_CHANGES) -> DataFrame:
    """Every payment implied by the plan log up to ``until`` (default: the last day of the log's
    last month): customer_id, plan_id, payment_date, amount.

    Each customer's plans are those of :func:`plan_terms`, so an entry that repeats the running plan isn't
    billed again. A monthly plan bills on its start date and then on the same day of each later month, an
    annual plan every twelve months, until the customer's next plan starts. Trial, churn and unknown plans
    bill nothing. A change from a monthly plan to a pricier plan starts billing at once, with the price of the
    month already paid deducted from its first payment if that month isn't over (on the renewal day it is);
    a change listed in ``deferred`` starts billing when the paid month ends instead.

    Work is linear in the log and in the payments produced: the per-customer window runs on the
    log collapsed to one row per customer and day.
    """
    prices = _plans(plans).groupBy("plan_id").agg(F.max("price").alias("price"))
    if until is None:
        until = subs.where(F.col("customer_id").isNotNull()).agg(F.last_day(F.max("start_date"))).scalar()
    horizon = F.lit(until).cast("date")
    before = prices.select(F.col("plan_id").alias("prev_plan"), F.col("price").alias("prev_price"))
    terms = (_with_billing(plan_terms(subs), monthly, annual, deferred).where(F.col("start_date") <= horizon)
             .join(prices, "plan_id").join(before, "prev_plan", "left"))
    credited = (~F.col("deferred") & (F.col("price") > F.col("prev_price")) & (F.col("paid_until") > F.col("start_date")))
    credit = F.when(credited, F.col("prev_price")).otherwise(F.lit(0))
    stop = F.least(F.coalesce(F.date_sub("next_date", 1), horizon), horizon)

    billable = (terms.where(F.col("plan_id").isin(*monthly, *annual) & F.col("price").isNotNull())
                .select("customer_id", "plan_id", "price", "first_bill", credit.alias("credit"), "step", stop.alias("stop"))
                .where(F.col("first_bill") <= F.col("stop")))
    count = (F.floor(F.months_between("stop", "first_bill") / F.col("step"))).cast("int")
    bills = (billable.withColumn("k", F.explode(F.sequence(F.lit(0), count + 1)))
             .withColumn("payment_date", F.add_months("first_bill", F.col("k") * F.col("step")))
             .where(F.col("payment_date") <= F.col("stop")))
    amount = F.when(F.col("k") == 0, F.col("price") - F.col("credit")).otherwise(F.col("price"))
    return bills.select("customer_id", "plan_id", "payment_date", amount.cast("decimal(10,2)").alias("amount"))


def access_periods(subs: DataFrame, trial: int = TRIAL, trial_days: int = 7, churn: int = CHURN,
                   monthly: Sequence[int] = MONTHLY_PLANS, annual: Sequence[int] = ANNUAL_PLANS,
                   deferred: Sequence[tuple[int, int]] = DEFERRED_CHANGES) -> DataFrame:
    """Stretches of unbroken access per customer: customer_id, access_from and access_until, the first day
    without access (NULL while the customer has it).

    A plan gives access until the next one starts. After cancelling, access goes on until the plan would have
    been billed again, under the rules of :func:`payment_schedule`, and after a cancelled trial for the rest of
    its ``trial_days``. Who returns before that has one unbroken stretch: a stretch begins where a
    plan starts after the latest end so far. Unknown plans give no access and end none.
    """
    forever = F.lit("9999-12-31").cast("date")
    terms = _with_billing(plan_terms(subs), monthly, annual, deferred)
    left = F.when(F.col("plan_id") == trial, F.greatest(F.date_add("start_date", trial_days), F.col("next_date"))) \
        .otherwise(_due_by(F.col("first_bill"), F.col("step"), F.col("next_date")))
    given = (trial, *monthly, *annual)
    until = (F.when(F.col("next_plan") == churn, left).when(F.col("next_plan").isin(*given), F.col("next_date"))
             .otherwise(forever))
    w = Window.partitionBy("customer_id").orderBy("start_date")
    ended = F.max("until").over(w.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (terms.where(F.col("plan_id").isin(*given)).select("customer_id", "start_date", until.alias("until"))
                 .withColumn("begins", F.coalesce(F.col("start_date") > ended, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("begins").over(w)))
    return (stretches.groupBy("customer_id", "stretch")
            .agg(F.min("start_date").alias("access_from"), F.max("until").alias("until"))
            .select("customer_id", "access_from", F.nullif("until", forever).alias("access_until")))


def cohort_revenue(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """What each monthly cohort of new customers paid in each later month, and in all so far per customer.

    Cohorts are those of :func:`cohort_retention` and payments those of :func:`payment_schedule`; months
    without payments are listed with 0.
    """
    firsts = (subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()).groupBy("customer_id")
              .agg(F.trunc(F.min("start_date"), "month").alias("cohort_month")))
    last = subs.where(F.col("customer_id").isNotNull()).agg(F.trunc(F.max("start_date"), "month")).scalar()
    months = F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))
    grid = (firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
            .select("cohort_month", "cohort_size", F.posexplode(months).alias("months_since", "month")))
    paid = (monthly_revenue(subs, plans).join(firsts, "customer_id").groupBy("cohort_month", "month")
            .agg(F.sum("amount").cast("decimal(20,2)").alias("paid")))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    cents = (F.sum("revenue").over(so_far) * 100).cast("long")
    return (grid.join(paid, ["cohort_month", "month"], "left")
            .withColumn("revenue", F.coalesce("paid", F.lit(0)).cast("decimal(20,2)"))
            .select("cohort_month", "months_since", F.col("cohort_size").cast("long"), "revenue",
                    mean_half_up(cents, "cohort_size", 2, 20).alias("value_per_customer")))


def monthly_revenue(subs: DataFrame, plans: DataFrame, until: str | None = None) -> DataFrame:
    """Payments and amount billed per customer and calendar month (month given by its first day)."""
    return (payment_schedule(subs, plans, until)
            .groupBy("customer_id", F.trunc("payment_date", "month").alias("month"))
            .agg(F.count("*").cast("long").alias("payments"),
                 F.sum("amount").cast("decimal(12,2)").alias("amount")))


def plan_revenue_by_month(subs: DataFrame, plans: DataFrame, until: str | None = None) -> DataFrame:
    """Payments and amount billed per calendar month and plan, named from the plan list."""
    names = _plans(plans).groupBy("plan_id").agg(F.min("plan_name").alias("plan_name"))
    per_plan = (payment_schedule(subs, plans, until)
                .groupBy(F.trunc("payment_date", "month").alias("month"), "plan_id")
                .agg(F.count("*").cast("long").alias("payments"),
                     F.sum("amount").cast("decimal(14,2)").alias("amount")))
    return per_plan.join(names, "plan_id", "left").select("month", "plan_id", "plan_name",
                                                                        "payments", "amount")


def churn_forecast(subs: DataFrame, as_of: str = "2021-01-30", horizon: int = 90, looks: int = 6, every: int = 30,
                   band: int = 30, last_band: int = 12, prior: int = 20, paid: Sequence[int] = PAID,
                   churn: int = CHURN) -> DataFrame:
    """The chance that each customer on a paid plan on ``as_of`` cancels within the ``horizon`` days after it.

    It is the share that cancelled among customers who had been on the same plan for about as long (in bands of
    ``band`` days) on ``looks`` earlier days, the latest a ``horizon`` before ``as_of``, so nothing later is used.
    Each share is drawn to that of all customers, as if ``prior`` more had been seen: bands with few count little.
    """
    today = F.lit(as_of).cast("date")
    days = F.array(*[F.date_sub(today, horizon + i * every) for i in range(looks)])
    w = Window.partitionBy("customer_id").orderBy("start_date")
    cancelled = F.min(F.when(F.col("plan_id") == churn, F.col("start_date"))).over(w.rowsBetween(1, Window.unboundedFollowing))
    states = (hist.day_states(subs.where(F.col("start_date") <= today)).withColumn("cancelled", cancelled)
              .where(F.col("plan_id").isin(*paid)))

    def on_day(day: Column) -> Column:
        return F.least(F.floor(F.datediff(day, "start_date") / band), F.lit(last_band)).alias("band")

    def in_force(day: Column) -> Column:
        return (F.col("start_date") <= day) & (F.col("next_date").isNull() | (F.col("next_date") > day))

    seen = (states.withColumn("day", F.explode(F.filter(days, in_force)))
            .withColumn("left", F.coalesce(F.col("cancelled") <= F.date_add("day", horizon), F.lit(False)).cast("int"))
            .groupBy("plan_id", on_day(F.col("day"))).agg(F.sum("left").alias("left"), F.count("*").alias("seen")))
    share = F.coalesce(seen.agg(F.sum("left") / F.sum("seen")).scalar(), F.lit(0.0))
    now = states.where(in_force(today)).select("customer_id", "plan_id", on_day(today))
    chance = (F.coalesce("left", F.lit(0)) + prior * share) / (F.coalesce("seen", F.lit(0)) + prior)
    return now.join(seen, ["plan_id", "band"], "left").select("customer_id", "plan_id", chance.alias("churn_probability"))
