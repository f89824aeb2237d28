"""Sketch-based reports against exact answers, within their stated error."""

from __future__ import annotations

import math
import os

import pytest

from cohortkit.plans import loyalty, reference_sql, subscriptions
from tests.conftest import duck_for


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_spend_percentiles_within_rank_error(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    con = duck_for(root)
    values = sorted(r[1] for r in con.execute(reference_sql("customer_spend")).fetchall() if r[1] is not None)
    n = len(values)
    got = {r.fraction: r.spend for r in loyalty.approx_spend_percentiles(spark, root).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, spend in got.items():
        assert spend in values
        target = math.ceil(p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == spend]
        assert min(abs(pos - target) for pos in positions) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_customers_per_plan_within_five_percent(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    exact = dict(duck_for(root).execute(
        "SELECT plan_id, COUNT(DISTINCT customer_id) FROM subscriptions GROUP BY plan_id").fetchall())
    got = {r.plan_id: r.customers for r in subscriptions.approx_customers_per_plan(spark, root).collect()}
    assert set(got) == set(exact)
    for plan, count in exact.items():
        assert abs(got[plan] - count) <= 0.05 * count


@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_customers_per_period_stay_within_the_error(spark, data_root, dataset):
    from cohortkit.operators.dining import customers_between

    root = os.path.join(data_root, dataset)
    con = duck_for(root)
    want = {(a, b): n for a, b, n in con.execute("""
        WITH v AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::date AS m FROM diner_purchases
                   WHERE customer_id IS NOT NULL AND order_date IS NOT NULL), months AS (SELECT DISTINCT m FROM v)
        SELECT a.m, b.m, count(DISTINCT customer_id) FROM months a JOIN months b ON a.m <= b.m JOIN v ON v.m BETWEEN a.m AND b.m
        GROUP BY 1, 2""").fetchall()}
    found = loyalty.customers_per_period(spark, root).collect()
    assert len(found) == len(want) and all(abs(r.customers / want[r.from_month, r.to_month] - 1) < 0.03 for r in found)
    exact = con.execute("SELECT count(DISTINCT customer_id) FROM diner_purchases WHERE order_date BETWEEN '2021-02-10' AND '2021-04-09'").fetchone()[0]
    about = customers_between(spark.table("diner.daily_customers"), "2021-02-10", "2021-04-09").first()[0]
    assert abs(about / exact - 1) < 0.03
