"""Subscription and ratings reports on small made-up tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from cohortkit.operators import ratings
from cohortkit.operators import subscriptions as subs


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


PLANS = [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.90")), (2, "pro monthly", Decimal("19.90")),
         (3, "pro annual", Decimal("199.00")), (4, "churn", None)]
# One repeated row, an unknown customer, an unknown plan and an unknown date.
LOG = [(1, 0, "2020-01-01"), (1, 3, "2020-01-31"),
       (2, 0, "2020-02-01"), (2, 4, "2020-02-08"), (2, 4, "2020-02-08"),
       (3, 0, "2020-02-10"), (3, 2, "2020-02-17"), (3, 1, "2020-03-17"),
       (4, 0, "2020-12-30"), (4, 1, "2021-01-06"),
       (None, 0, "2020-03-01"), (5, 7, "2020-05-01"), (6, 0, None)]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(c, p, d and day(d), None) for c, p, d in LOG]
    return spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date, logged_at timestamp")


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(PLANS, "plan_id int, plan_name string, price decimal(5,2)")


def listed(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_event_counts(log, plans):
    popular = listed(subs.plan_popularity(log, plans))
    assert popular[0] == ("trial", 6)
    assert dict(popular) == {"trial": 6, "churn": 2, "basic monthly": 2, "pro monthly": 1, "pro annual": 1}
    assert listed(subs.customer_count(log, plans)) == [(5, 6)]
    assert listed(subs.starts_by_month_number(log, plans)) == [(1, 1), (2, 2), (3, 1), (12, 1), (None, 1)]
    assert listed(subs.starts_by_month(log, plans)) == [
        (day("2020-01-01"), 1), (day("2020-02-01"), 2), (day("2020-03-01"), 1), (day("2020-12-01"), 1)]
    assert listed(subs.plan_events_since(log, plans, 2020)) == [
        ("basic monthly", day("2020-03-17"), 2), ("pro monthly", day("2020-02-17"), 1), ("churn", day("2020-02-08"), 2),
        ("pro annual", day("2020-01-31"), 1), ("trial", day("2020-01-01"), 5)]
    assert listed(subs.plan_events_after(log, plans, 2020)) == [("basic monthly", day("2021-01-06"), 1)]
    assert listed(subs.plan_starts_in_year(log, plans, "pro annual", 2020)) == [(1,)]
    assert len(listed(subs.customer_journeys(log, plans, ids=(1, 2)))) == 5


def test_churn_and_shares(log, plans):
    assert listed(subs.churn_summary(log, plans)) == [(2, 33.0)]
    assert listed(subs.never_paid_churn(log)) == [(2, 33)]
    assert listed(subs.churn_rate(log)) == [(1, 16.7)]
    assert listed(subs.immediate_churn(log)) == [(1, 25)]
    assert set(listed(subs.plan_reach(log, plans))) == {
        ("pro annual", 1, 0.2), ("churn", 2, 0.4), ("pro monthly", 1, 0.2), ("basic monthly", 2, 0.4)}
    assert set(listed(subs.event_mix_through(log, plans, "2020-12-31"))) == {
        ("trial", 4, 0.4), ("pro annual", 1, 0.1), ("churn", 2, 0.2), ("pro monthly", 1, 0.1), ("basic monthly", 1, 0.1)}
    assert set(listed(subs.next_plan_mix(log, plans))) == {
        (name, 1, 25.0) for name in ("pro annual", "churn", "pro monthly", "basic monthly")}
    assert set(listed(subs.plan_snapshot(log, plans, "2020-12-31"))) == {
        (3, "pro annual", 1, 20.0), (4, "churn", 1, 20.0), (1, "basic monthly", 1, 20.0), (0, "trial", 1, 20.0),
        (7, None, 1, 20.0)}


def test_upgrades_and_downgrades(log):
    assert listed(subs.mean_days_to_plan(log)) == [(30.0,)]
    assert listed(subs.days_to_plan_histogram(log)) == [("30 - 60 days", 1)]
    assert listed(subs.days_to_plan_bands(log)) == [("0-30 days", 1, 30.0)]
    assert listed(subs.upgraded_customers(log)) == [(1,)]
    assert listed(subs.downgrade_pairs(log)) == [(1,)]
    assert listed(subs.downgraded_customers(log)) == [(1,)]


def test_histories(log, plans):
    assert {r.customer_id: (r.path, r.first_date, r.last_date, r.events) for r in subs.journey_paths(log).collect()} == {
        1: ([0, 3], day("2020-01-01"), day("2020-01-31"), 2), 2: ([0, 4], day("2020-02-01"), day("2020-02-08"), 2),
        3: ([0, 2, 1], day("2020-02-10"), day("2020-03-17"), 3), 4: ([0, 1], day("2020-12-30"), day("2021-01-06"), 2),
        5: ([7], day("2020-05-01"), day("2020-05-01"), 1)}
    assert set(listed(subs.plan_transition_matrix(log))) == {
        (0, 3, 1, 1), (0, 4, 1, 1), (0, 2, 1, 1), (2, 1, 1, 1), (0, 1, 1, 1)}
    months = sorted(listed(subs.monthly_active_subscribers(log)))
    assert [m[1:] for m in months] == [(1, 1), (2, 3), (2, 3), (2, 3), *[(2, 4)] * 7, (2, 5), (3, 5)]
    assert months[1][0] == day("2020-02-29") and months[-1][0] == day("2021-01-31")
    want = [(day("2020-01-01"), k, 1, 1) for k in range(13)] + [(day("2020-02-01"), k, 2, 1) for k in range(12)]
    want += [(day("2020-05-01"), k, 1, 0) for k in range(9)] + [(day("2020-12-01"), k, 1, k) for k in range(2)]
    assert sorted(listed(subs.cohort_retention(log))) == want
    assert dict(listed(subs.subscription_log_checks(log, plans))) == {
        "null_customer": 1, "null_start_date": 1, "unknown_plan": 1, "repeated_row": 1, "same_day_conflict": 0}


# A title sold on two equal rows, one without figures, one without a year and one without a name.
SALES = [("A", "5.00", 2000), ("A", "5.00", 2000), ("B", "3.00", 2000), ("C", None, 2001), ("D", "2.00", 2001),
         ("E", "1.00", None), (None, "9.00", 2001), ("F", "4.00", 2002)]
REVIEWS = [("A", "9.00", "8.00"), ("B", "8.01", None), ("B", None, None), ("C", "10.00", "5.00"), ("E", "7.00", None),
           ("F", None, None), ("G", "12.50", None)]


@pytest.fixture(scope="module")
def games(spark):
    def number(text):
        return text and Decimal(text)

    sales = spark.createDataFrame([(g, "PC", "P", None, number(n), y) for g, n, y in SALES],
                                  "game string, platform string, publisher string, developer string, "
                                  "games_sold decimal(5,2), year int")
    reviews = spark.createDataFrame([(g, number(c), number(u)) for g, c, u in REVIEWS],
                                    "game string, critic_score decimal(4,2), user_score decimal(4,2)")
    return sales, reviews


def test_game_boards(games):
    sales, reviews = games
    assert [r.game for r in ratings.best_sellers(sales, k=3).collect()] == ["C", None, "A"]
    assert listed(ratings.unreviewed_count(sales, reviews)) == [(3,)]
    top = ratings.top_critic_years(sales, reviews)
    assert listed(top) == [(2002, None), (2001, 10.0), (2000, 8.67), (None, 7.0)]
    supported = ratings.supported_critic_years(sales, reviews, more_than=1)
    assert listed(supported) == [(2000, 4, 8.67)]
    assert listed(ratings.supported_user_years(sales, reviews, more_than=0)) == [(2002, None, 1), (2000, 8.0, 4), (2001, 5.0, 1)]
    assert listed(ratings.dropped_years(top, supported)) == [(2002, None), (2001, 10.0), (None, 7.0)]


def test_years_that_critics_and_users_share(spark, games):
    sales, reviews = games
    both = ratings.consensus_years(ratings.supported_critic_years(sales, reviews, more_than=0, k=2),
                                   ratings.supported_user_years(sales, reviews, more_than=0, k=2))
    assert listed(both) == [(2002,)]
    years = spark.createDataFrame([(2000,), (2001,), (2002,)], "year int")
    assert listed(ratings.consensus_year_sales(sales, years)) == [(2000, 13.0), (2001, 11.0), (2002, 4.0)]


def test_broken_catalogue_rules(games):
    found = listed(ratings.game_constraint_violations(*games))
    assert len(found) == 11
    assert Counter({r[:3]: r[3] for r in found if r[3]}) == {
        ("game_sales", "not_null", "game"): 1, ("game_sales", "unique", "game"): 2,
        ("game_reviews", "unique", "game"): 2, ("game_reviews", "range", "critic_score"): 1}
