"""The churn forecast, judged by what happened afterwards."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from cohortkit.operators.subscriptions import churn_forecast
from cohortkit.sources.tables import read_table

AS_OF = dt.date(2021, 1, 30)


def test_forecast_ranks_and_calibrates(spark, data_root):
    subs = read_table(spark, os.path.join(data_root, "sf0.1"), "subscriptions")
    chance = {r.customer_id: r.churn_probability for r in churn_forecast(subs).collect()}
    in_force: dict = {}
    left = set()
    for c, plan, day in subs.where("customer_id is not null and start_date is not null").select("customer_id", "plan_id", "start_date").collect():
        if day <= AS_OF:
            in_force[c] = max(in_force.get(c, (day, -1)), (day, plan))
        elif plan == 4 and (day - AS_OF).days <= 90:
            left.add(c)
    assert chance.keys() == {c for c, (_, plan) in in_force.items() if plan in (1, 2, 3)}
    y = np.array([c in left for c in chance])
    p = np.array(list(chance.values()))
    pairs = np.sign(p[y][:, None] - p[~y][None, :])
    assert (pairs > 0).mean() + (pairs == 0).mean() / 2 > 0.7
    assert ((p - y) ** 2).mean() < y.var() and p.min() >= 0 and p.max() <= 1


def test_forecast_knows_nothing_of_later_rows(spark, data_root):
    subs = read_table(spark, os.path.join(data_root, "odd"), "subscriptions")
    known = subs.where("start_date <= '2021-01-30'")
    assert sorted(churn_forecast(subs).collect()) == sorted(churn_forecast(known.union(known)).collect())
