"""The payment schedule against a plain-Python walk through each customer's plan history."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cohortkit.operators.subscriptions import monthly_revenue, payment_schedule

MONTHLY, ANNUAL, DEFERRED = {1, 2}, {3}, {(2, 3)}


def add_months(d: dt.date, m: int) -> dt.date:
    y, mo = divmod(d.month - 1 + m, 12)
    y, mo = d.year + y, mo + 1
    return dt.date(y, mo, min(d.day, calendar.monthrange(y, mo)[1]))


def brute_schedule(log, prices):
    days = defaultdict(dict)
    for c, p, d in log:
        if c is None or d is None:
            continue
        cur = days[c].get(d, "unset")
        days[c][d] = p if cur == "unset" or cur is None else (cur if p is None else max(cur, p))
    all_dates = [d for per in days.values() for d in per]
    last = max(all_dates)
    until = dt.date(last.year, last.month, calendar.monthrange(last.year, last.month)[1])
    out = []
    for c, per in days.items():
        states = sorted(per.items())
        # An entry of the plan already running starts nothing new.
        states = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        for i, (start, plan) in enumerate(states):
            price = prices.get(plan)
            if plan not in MONTHLY | ANNUAL or price is None:
                continue
            stop = min(states[i + 1][0] - dt.timedelta(days=1), until) if i + 1 < len(states) else until
            first, credit = start, Decimal(0)
            if i > 0 and states[i - 1][1] in MONTHLY:
                prev_start, prev_plan = states[i - 1]
                due = next(d for j in range(999) if (d := add_months(prev_start, j)) >= start)
                if (prev_plan, plan) in DEFERRED:
                    first = due
                elif due > start and prices.get(prev_plan) is not None and price > prices[prev_plan]:
                    credit = prices[prev_plan]
            step = 12 if plan in ANNUAL else 1
            k = 0
            while add_months(first, k * step) <= stop:
                out.append((c, plan, add_months(first, k * step), price - credit if k == 0 else price))
                k += 1
    return out


def _spark_rows(df):
    return sorted((r.customer_id, r.plan_id, r.payment_date, r.amount) for r in df.collect())


PRICES = {0: Decimal("0.00"), 1: Decimal("9.90"), 2: Decimal("19.90"), 3: Decimal("199.00"), 4: None}


def test_made_up_histories(spark):
    d = dt.date
    # Made-up plan histories: month ends, a same-day double start, repeats, NULLs, an unknown plan,
    # a basic-to-pro upgrade (credited), pro-monthly-to-annual (deferred) and churn.
    log = [
        (1, 0, d(2021, 1, 24)), (1, 1, d(2021, 1, 31)), (1, 2, d(2021, 3, 15)), (1, 2, d(2021, 3, 15)),
        (2, 0, d(2021, 1, 1)), (2, 2, d(2021, 1, 8)), (2, 3, d(2021, 2, 28)),
        (3, 1, d(2021, 1, 30)), (3, 4, d(2021, 3, 1)),
        (4, 1, d(2021, 5, 5)), (4, 3, d(2021, 5, 5)),
        (5, 9, d(2021, 2, 2)), (5, None, d(2021, 4, 1)), (None, 1, d(2021, 1, 1)), (6, 1, None),
        (7, 3, d(2020, 2, 29)), (7, 2, d(2021, 6, 30)),
    ]
    subs = spark.createDataFrame(log, "customer_id bigint, plan_id int, start_date date")
    plans = spark.createDataFrame([(k, f"p{k}", v) for k, v in PRICES.items()],
                                  "plan_id int, plan_name string, price decimal(5,2)")
    assert _spark_rows(payment_schedule(subs, plans)) == sorted(brute_schedule(log, PRICES))
    per_month = monthly_revenue(subs, plans).collect()
    assert sum(r.payments for r in per_month) == len(brute_schedule(log, PRICES))


def test_upgrade_around_the_renewal_day(spark):
    d, plans = dt.date, spark.createDataFrame([(k, f"p{k}", v) for k, v in PRICES.items()],
                                              "plan_id int, plan_name string, price decimal(5,2)")
    # A month paid on 10 January is used up on 10 February: only upgrades before that day are credited.
    for day, amounts in ((9, ["9.90", "10.00"]), (10, ["9.90", "19.90"]), (11, ["9.90", "9.90", "10.00"])):
        subs = spark.createDataFrame([(1, 1, d(2021, 1, 10)), (1, 2, d(2021, 2, day))],
                                     "customer_id bigint, plan_id int, start_date date")
        rows = payment_schedule(subs, plans).orderBy("payment_date").collect()
        assert [str(r.amount) for r in rows] == amounts, day


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_schedule_matches_walk_on_tables(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    from cohortkit.sources.tables import read_table
    subs, plans = read_table(spark, root, "subscriptions"), read_table(spark, root, "plans")
    log = list(zip(*[pq.read_table(f"{root}/subscriptions.parquet").column(c).to_pylist()
                     for c in ("customer_id", "plan_id", "start_date")]))
    plan_rows = pq.read_table(f"{root}/plans.parquet").to_pylist()
    prices = {}
    for r in plan_rows:
        if r["plan_id"] is not None and r["price"] is not None:
            prices[r["plan_id"]] = max(prices.get(r["plan_id"], r["price"]), r["price"])
    assert _spark_rows(payment_schedule(subs, plans)) == sorted(brute_schedule(log, prices))


def test_revenue_views_agree(spark, data_root):
    from pyspark.sql import functions as F

    from cohortkit.operators.subscriptions import plan_revenue_by_month
    from cohortkit.sources.tables import read_table

    root = os.path.join(data_root, "sf0.01")
    subs, plans = read_table(spark, root, "subscriptions"), read_table(spark, root, "plans")
    schedule = payment_schedule(subs, plans)
    total = schedule.agg(F.sum("amount"), F.count("*")).first()
    for view in (monthly_revenue(subs, plans), plan_revenue_by_month(subs, plans)):
        got = view.agg(F.sum("amount"), F.sum("payments")).first()
        assert (got[0], got[1]) == (total[0], total[1])
    per_month = {(r.month, r.plan_id): r.payments for r in plan_revenue_by_month(subs, plans).collect()}
    assert len(per_month) == schedule.select(F.trunc("payment_date", "month"), "plan_id").distinct().count()


def test_schedule_on_edge_log(spark):
    from tests.test_edge_tables import edge_rows

    rows = edge_rows()
    log = [(c, p, d) for c, p, d, _ in rows["subscriptions"]]
    prices = {pid: price for pid, _, price in rows["plans"] if price is not None}
    subs = spark.createDataFrame(log, "customer_id bigint, plan_id int, start_date date")
    plans = spark.createDataFrame(rows["plans"], "plan_id int, plan_name string, price decimal(5,2)")
    assert _spark_rows(payment_schedule(subs, plans)) == sorted(brute_schedule(log, prices))
