"""Known answers on the small diner case (three dishes, two members, fifteen till rows), the feed's
field rules on hand-made articles, and invariants that must hold on any data."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import articles as art
from cohortkit.operators import loyalty as ops


def d(month: int, day: int) -> dt.date:
    return dt.date(2021, month, day)


# The diner case: dishes, enrolments and till rows (customer, date, product id).
DISHES = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", d(1, 7)), ("B", d(1, 9))]
TILL = [("A", d(1, 1), 1), ("A", d(1, 1), 2), ("A", d(1, 7), 2), ("A", d(1, 10), 3), ("A", d(1, 11), 3),
        ("A", d(1, 11), 3), ("B", d(1, 1), 2), ("B", d(1, 2), 2), ("B", d(1, 4), 1), ("B", d(1, 11), 1),
        ("B", d(1, 16), 3), ("B", d(2, 1), 3), ("C", d(1, 1), 3), ("C", d(1, 1), 3), ("C", d(1, 7), 3)]


@pytest.fixture(scope="module")
def diner(spark):
    purchases = spark.createDataFrame(TILL, "customer_id string, order_date date, product_id int")
    dishes = spark.createDataFrame(DISHES, "product_id int, product_name string, price int")
    members = spark.createDataFrame(MEMBERS, "customer_id string, join_date date")
    return purchases, dishes, members


def pairs(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_diner_answers(diner):
    p, dishes, m = diner
    assert [r.product_name for r in ops.priciest_dishes(dishes).collect()] == ["curry", "ramen", "sushi"]
    assert dict(map(tuple, ops.customer_spend(p, dishes).collect())) == {"A": 76, "B": 74, "C": 36}
    assert dict(map(tuple, ops.visit_days(p).collect())) == {"A": 4, "B": 6, "C": 2}
    assert pairs(ops.first_purchases(p, dishes), "customer_id", "product") == Counter(
        {("A", "sushi"): 1, ("A", "curry"): 1, ("B", "curry"): 1, ("C", "ramen"): 2})
    assert dict(map(tuple, ops.first_purchase(p, dishes).collect())) == {"A": "sushi", "B": "curry", "C": "ramen"}
    assert [tuple(r) for r in ops.most_purchased(p, dishes).collect()] == [("ramen", 8)]
    assert pairs(ops.favourite_dishes(p, dishes), "customer_id", "product_name") == Counter(
        [("A", "ramen"), ("B", "curry"), ("B", "sushi"), ("B", "ramen"), ("C", "ramen")])
    assert pairs(ops.first_after_joining(p, m, dishes), "customer_id", "product_name") == Counter(
        [("A", "curry"), ("B", "sushi")])
    assert pairs(ops.last_before_joining(p, m, dishes), "customer_id", "product_name") == Counter(
        [("A", "sushi"), ("A", "curry"), ("B", "sushi")])
    assert dict(map(tuple, ops.spend_before_joining(p, m, dishes).collect())) == {"A": 25, "B": 40}
    assert {r.customer_id: (r.total_items, r.money_spent)
            for r in ops.basket_before_joining(p, m, dishes).collect()} == {"A": (2, 25), "B": (3, 40)}
    assert dict(map(tuple, ops.loyalty_points(p, dishes).collect())) == {"A": 860, "B": 940, "C": 360}
    assert dict(map(tuple, ops.promo_points(p, dishes, m).collect())) == {"A": 1370, "B": 820}


def test_ledger_flags_and_ranks(diner):
    p, dishes, m = diner
    ledger = ops.purchase_ledger(p, m, dishes)
    flags = {}
    for r in sorted(ledger.collect(), key=lambda r: (r.customer_id, r.order_date)):
        flags[r.customer_id] = flags.get(r.customer_id, "") + r.member
    assert flags == {"A": "NNYYYY", "B": "NNNYYY", "C": "NNN"}
    ranked = ops.ranked_ledger(p, m, dishes).collect()
    ranks = {c: [r.ranking for r in ranked if r.customer_id == c and r.ranking is not None] for c in "ABC"}
    assert ranks == {"A": [1, 2, 3, 3], "B": [1, 2, 3], "C": []}
    assert sum(r.ranking is None for r in ranked) == 8
    # Invariant: with one enrolment per customer, ledger prices add up to each customer's spend.
    spend = dict(map(tuple, ops.customer_spend(p, dishes).collect()))
    totals = dict(map(tuple, ledger.groupBy("customer_id").agg(F.sum("price")).collect()))
    assert totals == spend


def test_member_tie_then_later_purchase(spark):
    # Made-up case: a member tie on one day followed by a later purchase; ranks must leave a gap.
    p = spark.createDataFrame([("M", d(3, 1), 1), ("M", d(3, 1), 2), ("M", d(3, 2), 1)],
                              "customer_id string, order_date date, product_id int")
    dishes = spark.createDataFrame(DISHES, "product_id int, product_name string, price int")
    m = spark.createDataFrame([("M", d(2, 1))], "customer_id string, join_date date")
    got = sorted(r.ranking for r in ops.ranked_ledger(p, m, dishes).collect())
    assert got == [1, 1, 3]


def test_results_survive_repartitioning(diner):
    p, dishes, m = diner
    base = sorted(map(tuple, ops.ranked_ledger(p, m, dishes).collect()), key=str)
    moved = sorted(map(tuple, ops.ranked_ledger(p.repartition(7, "order_date"), m.repartition(3), dishes)
                       .collect()), key=str)
    assert base == moved


# Hand-made articles covering each field rule of the three feeds.
ARTICLES = [
    ("1754-a", "WELLNESS", "Rain: Day 2: Floods", "One. Two.", "2014-03-05", None),
    ("1754-b", "Food & Drink", "Rain", "No stop", "2015-1-9", ""),
    ("1754-c", "POLITICS", None, None, "2014-12-31", "None"),
    ("1754-d", "SPORTS", "Kept", "x.", "2016-01-01", "k"),
    ("1755-x", "SPORTS", "Other", "y.", "2014-01-01", "k"),
]


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame(ARTICLES, "article_key string, category string, headline string, "
                                           "short_description string, release_date string, keywords string")


def test_feed_versions(articles):
    draft = [tuple(r) for r in art.article_feed_draft(articles).collect()]
    assert draft == [
        ("1754", "WELLNESS", "Rain", "Rain: Day 2: Floods", "One", None, "05 Mar 2014"),
        ("1754", "POLITICS", None, None, None, "None", "31 Dec 2014"),
        ("1754", "LIFESTYLE", "Rai", "Rain", "No sto", "", "09 Jan 2015"),
    ]
    final = [tuple(r) for r in art.article_feed(articles).collect()]
    assert final == [
        ("1754-a", "LIFESTYLE", "Rain", " Day 2: Floods", "One.", "Unknown", "Mar 05, 2014"),
        ("1754-c", "POLITICS", None, "None", None, "Unknown", "Dec 31, 2014"),
        ("1754-b", "FOOD & DRINK", "Rain", "None", "", "Unknown", "Jan 09, 2015"),
    ]
    strict = {r.article_key: (r.category, r.subtitle) for r in art.article_feed_strict(articles).collect()}
    assert strict == {"1754-a": ("LIFESTYLE", "Day 2: Floods"), "1754-b": ("LIFESTYLE", "None"),
                      "1754-c": ("POLITICS", "None")}


def test_normalisation_examples_and_idempotence(spark):
    df = spark.createDataFrame([("Why? Yes!",), ("and/or",), ("plain",), ("a. b",), ("",), (None,)], "t string")
    once = df.select(art.normalize_sentences("t").alias("t"))
    assert [r.t for r in once.collect()] == ["Why. Yes.", "and.or", "plain.", "a. b", ".", None]
    twice = once.select(art.normalize_sentences("t").alias("t"))
    assert [r.t for r in twice.collect()] == [r.t for r in once.collect()]


def test_snapshot_counts_add_up(spark, data_root):
    from cohortkit.plans import subscriptions as subs_jobs
    from cohortkit.sources.tables import read_table

    root = os.path.join(data_root, "sf0.01")
    snap = subs_jobs.plan_snapshot(spark, root).collect()
    seen = (read_table(spark, root, "subscriptions")
            .where(F.col("customer_id").isNotNull() & (F.col("start_date") <= F.lit("2020-12-31").cast("date")))
            .select("customer_id").distinct().count())
    assert sum(r.customers for r in snap) == seen
