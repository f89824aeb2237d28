"""Access periods and cohort revenue against plain-Python walks through each customer's history."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cohortkit.operators.subscriptions import access_periods, cohort_revenue, payment_schedule
from cohortkit.sources.tables import read_table
from tests.test_monthly_revenue import ANNUAL, DEFERRED, MONTHLY, add_months


def brute_access(log):
    """Covers every customer's calendar interval by interval, then joins what touches."""
    days = defaultdict(dict)
    for c, p, d in log:
        if c is not None and d is not None:
            old = days[c].get(d)
            days[c][d] = p if old is None else old if p is None else max(old, p)
    out = set()
    for c, per in days.items():
        terms = []
        for day, plan in sorted(per.items()):
            if not terms or terms[-1][1] != plan:
                terms.append((day, plan))
        spans, first = [], None
        for i, (day, plan) in enumerate(terms):
            if plan not in {0} | MONTHLY | ANNUAL:
                continue
            begin = day
            if i and (terms[i - 1][1], plan) in DEFERRED:
                begin = next(x for k in range(999) if (x := add_months(terms[i - 1][0], k)) >= day)
            after = terms[i + 1] if i + 1 < len(terms) else None
            if after is None or after[1] is None or after[1] > 4:
                end = dt.date.max
            elif after[1] != 4:
                end = after[0]
            elif plan == 0:
                end = max(after[0], day + dt.timedelta(7))
            else:
                step = 12 if plan in ANNUAL else 1
                end = next(x for k in range(999) if (x := add_months(begin, k * step)) >= after[0])
            spans.append((day, end))
        for day, end in spans:
            if first is None or day > last:
                if first is not None:
                    out.add((c, first, None if last == dt.date.max else last))
                first, last = day, end
            last = max(last, end)
        if first is not None:
            out.add((c, first, None if last == dt.date.max else last))
    return out


def _access(spark, log):
    return [tuple(r) for r in access_periods(spark.createDataFrame(log, "customer_id bigint, plan_id int, start_date date")).collect()]


def test_hand_worked_periods(spark):
    d = dt.date
    log = [
        (1, 2, d(2021, 3, 24)), (1, 4, d(2021, 4, 29)),                         # paid until the next due date
        (2, 2, d(2021, 3, 24)), (2, 4, d(2021, 4, 24)),                         # cancelled on the due date itself
        (3, 0, d(2021, 1, 1)), (3, 4, d(2021, 1, 3)),                           # a cancelled trial runs its week
        (4, 1, d(2021, 1, 10)), (4, 4, d(2021, 1, 20)), (4, 1, d(2021, 2, 10)),  # back on the day access ends
        (5, 1, d(2021, 1, 10)), (5, 4, d(2021, 1, 20)), (5, 1, d(2021, 2, 11)),  # back a day later
        (6, 2, d(2021, 1, 10)), (6, 2, d(2021, 1, 20)), (6, 4, d(2021, 2, 1)),   # a repeated entry moves no due date
        (7, 2, d(2021, 1, 10)), (7, 3, d(2021, 1, 20)), (7, 4, d(2021, 3, 1)),   # the year starts when the month ends
        (8, 4, d(2021, 1, 1)), (9, 7, d(2021, 1, 1)),                           # never had access
    ]
    got = set(_access(spark, log))
    assert got == {
        (1, d(2021, 3, 24), d(2021, 5, 24)), (2, d(2021, 3, 24), d(2021, 4, 24)), (3, d(2021, 1, 1), d(2021, 1, 8)),
        (4, d(2021, 1, 10), None), (5, d(2021, 1, 10), d(2021, 2, 10)), (5, d(2021, 2, 11), None),
        (6, d(2021, 1, 10), d(2021, 2, 10)), (7, d(2021, 1, 10), d(2022, 2, 10))}
    assert got == brute_access(log)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_periods_match_the_walk_on_tables(spark, data_root, dataset):
    subs = read_table(spark, os.path.join(data_root, dataset), "subscriptions")
    want = brute_access([tuple(r) for r in subs.select("customer_id", "plan_id", "start_date").collect()])
    got = [tuple(r) for r in access_periods(subs).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_cohort_revenue_adds_up(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    subs, plans = read_table(spark, root, "subscriptions"), read_table(spark, root, "plans")
    first: dict[int, dt.date] = {}
    for c, d in subs.where("customer_id is not null and start_date is not null").select("customer_id", "start_date").collect():
        first[c] = min(first.get(c, d), d).replace(day=1)
    paid: dict[tuple, Decimal] = defaultdict(Decimal)
    for c, _, day, amount in payment_schedule(subs, plans).collect():
        paid[first[c], (day.year - first[c].year) * 12 + day.month - first[c].month] += amount
    rows = cohort_revenue(subs, plans).orderBy("cohort_month", "months_since").collect()
    assert sum(r.revenue for r in rows) == sum(paid.values())
    so_far = Decimal(0)
    for r in rows:
        so_far = paid[r.cohort_month, r.months_since] + (so_far if r.months_since else 0)
        size = sum(m == r.cohort_month for m in first.values())
        value = (so_far / size).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (r.cohort_size, r.revenue, r.value_per_customer) == (size, paid[r.cohort_month, r.months_since], value)


def test_no_log_no_periods(spark):
    assert _access(spark, []) == []
