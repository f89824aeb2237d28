"""Diner purchase and loyalty operators.

Inputs are the till rows (``purchases``: customer_id, order_date, product_id, ...), the menu
(``dishes``: product_id, product_name, price) and loyalty enrolments (``memberships``: customer_id,
join_date). Purchases are a bag: identical rows are separate items and every one counts.

Scale notes. One card code (the shared walk-in account) can hold a large share of all till rows, so
no operator here windows or joins raw purchase rows per customer. Purchases are first collapsed to
counts per (customer, day, dish) or per (customer, day) with partial aggregation in every task; the
per-customer work then runs on at most days x dishes rows per customer, and rows are multiplied back
out only at the end where the result is row-per-purchase. Spark picks every join from real sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.common import expand_counts, top_k

RATE = 10                 # points per currency unit
BONUS_DISHES = ("sushi",)  # dishes that earn the multiplier, compared exactly
MULTIPLIER = 2
PROMO_DAYS = 7            # days 0..6 after joining earn the multiplier on every dish
PROMO_MONTH = 1


def _menu(dishes: DataFrame) -> DataFrame:
    return dishes.select("product_id", "product_name", "price")


def _earn_factor(name: Column, rate: int, bonus: Sequence[str], multiplier: int) -> Column:
    return F.when(name.isin(*bonus), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def dish_values(dishes: DataFrame, rate: int = RATE, bonus: Sequence[str] = BONUS_DISHES,
                multiplier: int = MULTIPLIER) -> DataFrame:
    """Per product id: the summed price and base points over its menu rows.

    A purchase pairs with every menu row of its id, so a sum over pairs equals a sum over purchase
    rows of these per-id values; joining on this table never multiplies purchase rows.
    """
    return (dishes.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("price").alias("price_sum"),
             F.sum(F.col("price") * _earn_factor(F.col("product_name"), rate, bonus, multiplier))
             .alias("points_sum")))


def priciest_dishes(dishes: DataFrame, k: int = 5) -> DataFrame:
    """The k menu rows first by price descending (missing price first), then id and name."""
    return top_k(dishes.select("product_id", "product_name", "price"),
                 [F.desc_nulls_first("price"), F.asc_nulls_last("product_id"),
                  F.asc_nulls_last("product_name")], k)


def customer_spend(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Sum of price over each customer's purchase-dish pairs; customers without a pair are absent."""
    return (purchases.select("customer_id", "product_id")
            .join(dish_values(dishes), "product_id")
            .groupBy("customer_id")
            .agg(F.sum("price_sum").cast("long").alias("total_price")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (0 when every date is NULL)."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").cast("long").alias("visited_times")))


def _pair_counts(purchases: DataFrame, dishes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Purchase-dish pairs collapsed to counts per ``keys`` (dish columns allowed in keys).

    The menu join is a broadcast (map-side), so the only shuffle is the partial aggregate's.
    """
    return (purchases.select("customer_id", "order_date", "product_id")
            .join(_menu(dishes), "product_id")
            .groupBy(*keys).agg(F.count("*").alias("n")))


def first_purchases(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every dish bought on each customer's earliest date, one row per purchase-dish pair.

    The earliest date ignores NULL dates unless all of a customer's dates are NULL.
    """
    pairs = _pair_counts(purchases, dishes, ["customer_id", "order_date", "product_name"])
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    kept = pairs.withColumn("_first", first).where(F.col("order_date").eqNullSafe(F.col("_first")))
    return expand_counts(kept.select("customer_id", F.col("product_name").alias("product"), "n"), "n")


def most_purchased(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Menu rows of the product id(s) bought most often, counted over all purchase rows."""
    counts = purchases.groupBy("product_id").agg(F.count("*").alias("total_count"))
    top = counts.agg(F.max("total_count")).scalar()
    return (counts.where(F.col("total_count") == top)
            .join(_menu(dishes), "product_id")
            .select("product_name", F.col("total_count").cast("long").alias("total_count")))


def favourite_dishes(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each customer's most frequent product ids (ties kept), named from the menu."""
    counts = (purchases.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "product_id").agg(F.count("*").alias("n")))
    best = F.max("n").over(Window.partitionBy("customer_id"))
    kept = counts.withColumn("_best", best).where(F.col("n") == F.col("_best"))
    return kept.join(_menu(dishes), "product_id").select("customer_id", "product_name")


def _member_days(memberships: DataFrame) -> DataFrame:
    """Enrolments collapsed to (customer, join_date, number of identical rows)."""
    return (memberships.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
            .groupBy("customer_id", "join_date").agg(F.count("*").alias("m")))


def _asof_member_dishes(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame,
                        forward: bool) -> DataFrame:
    """Membership-purchase pairs on the earliest date on/after (or latest date before) joining.

    The extreme date is chosen over all pairs, unknown dishes included; only then are pairs matched to
    the menu. Each output row is one (membership row, purchase row, menu row) combination.
    """
    counted = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("n")))
    members = _member_days(memberships)
    cond = (F.col("order_date") >= F.col("join_date")) if forward else (F.col("order_date") < F.col("join_date"))
    pairs = (counted.join(members, "customer_id").where(cond)
             .groupBy("customer_id", "order_date", "product_id")
             .agg(F.sum(F.col("n") * F.col("m")).alias("n")))
    w = Window.partitionBy("customer_id")
    edge = F.min("order_date").over(w) if forward else F.max("order_date").over(w)
    kept = pairs.withColumn("_edge", edge).where(F.col("order_date") == F.col("_edge"))
    named = kept.join(_menu(dishes), "product_id").select("customer_id", "product_name", "n")
    return expand_counts(named, "n")


def first_after_joining(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dishes bought on each member's first purchase date on or after joining."""
    return _asof_member_dishes(purchases, memberships, dishes, forward=True)


def last_before_joining(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dishes bought on each member's last purchase date strictly before joining."""
    return _asof_member_dishes(purchases, memberships, dishes, forward=False)


def _daily_baskets(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Purchase-dish pairs per (customer, day): pair count and summed price (NULL if none priced)."""
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date", "product_id")
            .join(_menu(dishes), "product_id")
            .groupBy("customer_id", "order_date")
            .agg(F.count("*").alias("items"), F.sum("price").alias("spend")))


def basket_before_joining(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """Items and amount per member over purchases strictly before each enrolment's join date."""
    pairs = (_daily_baskets(purchases, dishes)
             .join(_member_days(memberships), "customer_id")
             .where(F.col("order_date") < F.col("join_date")))
    return (pairs.groupBy("customer_id")
            .agg(F.sum(F.col("items") * F.col("m")).cast("long").alias("total_items"),
                 F.sum(F.col("spend") * F.col("m")).cast("long").alias("money_spent")))


def spend_before_joining(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """Amount per member spent strictly before joining; members with no earlier purchase are absent."""
    return basket_before_joining(purchases, memberships, dishes).select("customer_id", "money_spent")


def loyalty_points(purchases: DataFrame, dishes: DataFrame, rate: int = RATE,
                   bonus: Sequence[str] = BONUS_DISHES, multiplier: int = MULTIPLIER) -> DataFrame:
    """Points per customer: price x rate per pair, times ``multiplier`` for bonus dishes."""
    return (purchases.select("customer_id", "product_id")
            .join(dish_values(dishes, rate, bonus, multiplier), "product_id")
            .groupBy("customer_id")
            .agg(F.sum("points_sum").cast("long").alias("points")))


def _promotion_points(purchases: DataFrame, dishes: DataFrame, memberships: DataFrame,
                      keep: Column, rate: int, bonus: Sequence[str], multiplier: int,
                      days: int) -> DataFrame:
    """Members' points where the multiplier applies to bonus dishes, or to every dish in the first
    ``days`` days after joining (never both). ``keep`` filters purchase rows first."""
    is_bonus = F.col("product_name").isin(*bonus)
    daily = (purchases.where(F.col("customer_id").isNotNull() & keep)
             .select("customer_id", "order_date", "product_id")
             .join(_menu(dishes), "product_id")
             .groupBy("customer_id", "order_date")
             .agg(F.sum(F.when(is_bonus, F.col("price"))).alias("bonus_value"),
                  F.sum(F.when(~is_bonus | F.col("product_name").isNull(), F.col("price")))
                  .alias("plain_value"),
                  F.count("price").alias("priced")))
    members = (memberships.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "join_date").agg(F.count("*").alias("m")))
    in_promo = F.datediff("order_date", "join_date").between(0, days - 1)
    plain_factor = F.when(in_promo, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    value = F.col("m") * (F.coalesce("bonus_value", F.lit(0)) * (rate * multiplier)
                          + F.coalesce("plain_value", F.lit(0)) * plain_factor)
    return (daily.join(members, "customer_id")
            .groupBy("customer_id")
            .agg(F.when(F.sum("priced") > 0, F.sum(value)).cast("long").alias("points")))


def promo_points(purchases: DataFrame, dishes: DataFrame, memberships: DataFrame,
                 days: int = PROMO_DAYS, month: int = PROMO_MONTH, rate: int = RATE,
                 bonus: Sequence[str] = BONUS_DISHES, multiplier: int = MULTIPLIER) -> DataFrame:
    """Members' points on purchases in calendar month ``month`` of any year, promotion week doubled."""
    keep = F.month("order_date") == month
    return _promotion_points(purchases, dishes, memberships, keep, rate, bonus, multiplier, days)


def points_balance(purchases: DataFrame, dishes: DataFrame, memberships: DataFrame,
                   as_of: str = "2021-12-31", days: int = PROMO_DAYS, rate: int = RATE,
                   bonus: Sequence[str] = BONUS_DISHES, multiplier: int = MULTIPLIER) -> DataFrame:
    """Members' promotion-rule points accumulated over purchases up to ``as_of`` inclusive."""
    keep = F.col("order_date") <= F.lit(as_of).cast("date")
    return _promotion_points(purchases, dishes, memberships, keep, rate, bonus, multiplier, days)


def purchase_ledger(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every purchase-dish pair, combined with each of the buyer's enrolments (or none), flagged
    'Y' when bought on or after that enrolment's join date and 'N' otherwise.

    Two joins without aggregation, so a stream of purchases can run through it. Spark picks the joins
    from real sizes; a card code shared by many guests is split by the adaptive skew join.
    """
    enrolments = memberships.select("customer_id", "join_date", F.lit(True).alias("_enrolled"))
    till = purchases.select("customer_id", "order_date", "product_id")
    rows = till.join(_menu(dishes), "product_id").join(enrolments, "customer_id", "left")
    not_member = (F.col("_enrolled").isNull() | F.col("join_date").isNull()
                  | (F.col("order_date") < F.col("join_date")))
    member = F.when(F.coalesce(not_member, F.lit(False)), F.lit("N")).otherwise(F.lit("Y"))
    return rows.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


def ranked_ledger(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame) -> DataFrame:
    """The ledger with a gap-leaving date rank over each customer's dated member ('Y') rows.

    A day's rank is 1 plus the number of the customer's member rows on earlier days. Member rows per
    day are counted from the compact per-(customer, day) baskets and enrolments, ranked there, and
    joined to the ledger's member rows on (customer, day), so no customer's rows are ever sorted in one task.
    Member rows without a date are dropped; the other rows match no rank and keep a NULL one.
    """
    member_days = (_daily_baskets(purchases, dishes)
                   .join(_member_days(memberships), "customer_id")
                   .where(F.col("order_date") >= F.col("join_date"))
                   .groupBy("customer_id", "order_date")
                   .agg(F.sum(F.col("items") * F.col("m")).alias("_items")))
    before = F.sum("_items").over(Window.partitionBy("customer_id").orderBy("order_date")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    day_rank = member_days.select("customer_id", "order_date",
                                  (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("ranking"))
    ledger = purchase_ledger(purchases, memberships, dishes)
    ranked = ledger.join(day_rank.withColumn("member", F.lit("Y")), ["customer_id", "order_date", "member"], "left")
    kept = ranked.where((F.col("member") == "N") | F.col("ranking").isNotNull())
    return (kept.select(*ledger.columns, "ranking")
            .orderBy(F.asc_nulls_last("customer_id"), F.asc_nulls_last("order_date"),
                     F.asc_nulls_last("product_name")))


def first_purchase(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """One dish per customer: earliest date, then lowest product id, then name."""
    pairs = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_id", "order_date", "product_id")
             .join(_menu(dishes), "product_id"))
    # Ascending on each key with a missing name after any name, as in SQL's ascending order.
    first = F.min(F.struct("order_date", "product_id", F.col("product_name").isNull().alias("_no_name"),
                           "product_name"))
    return (pairs.groupBy("customer_id").agg(first.alias("_f"))
            .select("customer_id", F.col("_f.product_name").alias("product")))


def customer_360(purchases: DataFrame, dishes: DataFrame, memberships: DataFrame,
                 rate: int = RATE, bonus: Sequence[str] = BONUS_DISHES,
                 multiplier: int = MULTIPLIER) -> DataFrame:
    """One summary row per card code: rows, visit days, first/last date, spend, points, membership."""
    values = dish_values(dishes, rate, bonus, multiplier)
    summary = (purchases.where(F.col("customer_id").isNotNull())
               .select("customer_id", "order_date", "product_id")
               .join(values, "product_id", "left")
               .groupBy("customer_id")
               .agg(F.count("*").alias("purchases"),
                    F.count_distinct("order_date").alias("visited_times"),
                    F.min("order_date").alias("first_date"),
                    F.max("order_date").alias("last_date"),
                    F.sum("price_sum").alias("total_price"),
                    F.sum("points_sum").alias("points")))
    members = (memberships.where(F.col("join_date").isNotNull())
               .select("customer_id").distinct().withColumn("_member", F.lit(True)))
    return (summary.join(members, "customer_id", "left")
            .select("customer_id", F.col("purchases").cast("long"), F.col("visited_times").cast("long"),
                    "first_date", "last_date", F.col("total_price").cast("long"),
                    F.col("points").cast("long"),
                    F.when(F.col("_member"), F.lit("Y")).otherwise(F.lit("N")).alias("member")))


def approx_spend_percentiles(purchases: DataFrame, dishes: DataFrame,
                             fractions: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of spend per customer, one row per fraction.

    Uses Spark's mergeable quantile sketch (rank error at most n / accuracy), so each value is an
    actual customer total and the work is one partial-aggregating pass.
    """
    spend = customer_spend(purchases, dishes).where(F.col("total_price").isNotNull())
    q = spend.agg(F.percentile_approx("total_price", list(fractions), accuracy).alias("q"))
    entries = [F.struct(F.lit(float(f)).alias("fraction"), F.col("q")[i].cast("long").alias("spend"))
               for i, f in enumerate(fractions)]
    return q.select(F.inline(F.array(*entries)))


def purchase_log_checks(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Counts of till rows breaking each validity rule (zero counts included)."""
    from cohortkit.functions.dates import utc_date
    from cohortkit.functions.text import strip_space
    from cohortkit.operators.common import rule_counts

    known = (dishes.where(F.col("product_id").isNotNull())
                              .select("product_id").distinct().withColumn("_known", F.lit(True)))
    rows = purchases.join(known, "product_id", "left")
    cust = F.col("customer_id")
    rules = [
        (("null_customer",), cust.isNull()),
        (("untidy_customer",), cust.isNotNull() & (cust != F.upper(strip_space(cust)))),
        (("null_order_date",), F.col("order_date").isNull()),
        (("unknown_product",), F.col("_known").isNull()),
        (("date_mismatch",), F.col("ordered_at").isNotNull() & F.col("received_at").isNotNull()
         & (F.col("order_date") != utc_date("ordered_at"))),
        (("arrived_before_order",), F.col("received_at") < F.col("ordered_at")),
    ]
    return rule_counts(rows, rules)


TILL_COLS = ["customer_id", "order_date", "product_id", "ordered_at", "received_at"]


def checked_purchases(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each different till row once, with tidy customer codes: ``broken`` lists the rules that it breaks, and
    ``copies`` tells how often it was sent.

    Codes lose outer white space and become upper case; empty ones become NULL. Rows that differ in any
    column afterwards, be it a timestamp, are purchases of their own.
    """
    from cohortkit.functions.dates import utc_date
    from cohortkit.functions.text import strip_space

    known = dishes.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("known", F.lit(True))
    code = F.nullif(F.upper(strip_space("customer_id")), F.lit(""))
    rows = (purchases.select(*TILL_COLS).withColumn("customer_id", code).groupBy(*TILL_COLS)
            .agg(F.count("*").alias("copies")).join(known, "product_id", "left"))
    both = F.col("ordered_at").isNotNull() & F.col("received_at").isNotNull()
    rules = {
        "null_customer": F.col("customer_id").isNull(), "null_order_date": F.col("order_date").isNull(),
        "unknown_product": F.col("known").isNull(), "date_mismatch": both & (F.col("order_date") != utc_date("ordered_at")),
        "arrived_before_order": F.col("received_at") < F.col("ordered_at"),
    }
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]))
    return rows.select(*TILL_COLS, broken.alias("broken"), "copies")


def member_contributions(memberships: DataFrame, batch: str) -> DataFrame:
    """Per non-NULL customer of one enrolment batch: earliest join date and number of rows."""
    return (memberships.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("join_date").alias("join_date"), F.count("*").alias("enrolments"))
            .select(F.lit(batch).alias("batch"), "customer_id", "join_date", "enrolments"))


def registry_from(contributions: DataFrame) -> DataFrame:
    """One row per customer: earliest join date over all merged batches and their total rows."""
    return (contributions.groupBy("customer_id")
            .agg(F.min("join_date").alias("join_date"), F.sum("enrolments").cast("long").alias("enrolments")))


def merge_members(spark, memberships: DataFrame, registry_name: str, batch: str) -> DataFrame:
    """Merge the enrolment batch named ``batch`` into the table ``<registry_name>_enrolments`` of
    per-batch contributions and rebuild the registry table ``registry_name`` from it.

    A batch that was merged before is replaced: merging the same rows again changes nothing, and
    merging them after rows were added counts every row once. Batches with other names add up even if
    their rows are equal. Minimum and sum do not depend on the order batches arrive in. Returns the
    registry table.
    """
    from cohortkit.sources import catalog

    contrib_name = f"{registry_name}_enrolments"
    rows = member_contributions(memberships, batch)
    if spark.catalog.tableExists(contrib_name):
        rows = rows.unionByName(spark.table(contrib_name).where(F.col("batch") != batch))
    catalog.replace_table(rows, contrib_name)
    return catalog.materialize(registry_from(spark.table(contrib_name)), registry_name)
