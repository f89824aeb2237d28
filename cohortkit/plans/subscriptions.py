"""Subscription reports, each reading the plan log and plan list under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import subscriptions as ops
from cohortkit.sources import catalog
from cohortkit.sources.tables import read_table, read_table_checked


def _subs(spark, root):
    return read_table(spark, root, "subscriptions")


def _plans(spark, root):
    return read_table(spark, root, "plans")


def plan_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The plan list as stored."""
    return ops.plan_catalog(_plans(spark, root))


def customer_journeys(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_journeys(_subs(spark, root), _plans(spark, root), ids=ops.JOURNEY_SAMPLE)


def plan_popularity(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_popularity(_subs(spark, root), _plans(spark, root))


def customer_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_count(_subs(spark, root), _plans(spark, root))


def starts_by_month_number(spark: SparkSession, root: str) -> DataFrame:
    return ops.starts_by_month_number(_subs(spark, root), _plans(spark, root), plan="trial")


def starts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.starts_by_month(_subs(spark, root), _plans(spark, root), plan="trial")


def plan_events_since(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_events_since(_subs(spark, root), _plans(spark, root), year=2020)


def plan_events_after(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_events_after(_subs(spark, root), _plans(spark, root), year=2020)


def churn_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.churn_summary(_subs(spark, root), _plans(spark, root))


def never_paid_churn(spark: SparkSession, root: str) -> DataFrame:
    return ops.never_paid_churn(_subs(spark, root))


def plan_reach(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_reach(_subs(spark, root), _plans(spark, root))


def event_mix_through(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_mix_through(_subs(spark, root), _plans(spark, root), cutoff="2020-12-31")


def plan_starts_in_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_starts_in_year(_subs(spark, root), _plans(spark, root), plan="pro annual", year=2020)


def mean_days_to_plan(spark: SparkSession, root: str) -> DataFrame:
    return ops.mean_days_to_plan(_subs(spark, root), target=3)


def days_to_plan_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.days_to_plan_histogram(_subs(spark, root), source=0, target=3, lo=0, hi=360, n=12)


def downgrade_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.downgrade_pairs(_subs(spark, root), higher=2, lower=1)


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.churn_rate(_subs(spark, root))


def immediate_churn(spark: SparkSession, root: str) -> DataFrame:
    return ops.immediate_churn(_subs(spark, root))


def next_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.next_plan_mix(_subs(spark, root), _plans(spark, root))


def plan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_snapshot(_subs(spark, root), _plans(spark, root), as_of="2020-12-31")


def upgraded_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.upgraded_customers(_subs(spark, root), target=3, year=2020)


def days_to_plan_bands(spark: SparkSession, root: str) -> DataFrame:
    return ops.days_to_plan_bands(_subs(spark, root), target=3, width=30)


def downgraded_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.downgraded_customers(_subs(spark, root), higher=2, lower=1, year=2020)


def journey_paths(spark: SparkSession, root: str) -> DataFrame:
    return ops.journey_paths(_subs(spark, root))


def plan_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_transition_matrix(_subs(spark, root))


def monthly_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_active_subscribers(_subs(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_retention(_subs(spark, root))


def approx_customers_per_plan(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_customers_per_plan(_subs(spark, root))


def subscription_log_checks(spark: SparkSession, root: str) -> DataFrame:
    return ops.subscription_log_checks(_subs(spark, root), _plans(spark, root))


SUBSCRIPTION_NAMESPACE = "subscription"


def load_subscription_log(spark: SparkSession, root: str, namespace: str = SUBSCRIPTION_NAMESPACE,
                          location: str | None = None) -> DataFrame:
    """Load the plan list and the plan-change log into ``<namespace>.plans`` and
    ``.subscriptions``, replacing earlier loads; inputs are checked against their declared types and
    every row is kept (repeats, unknown plan ids, NULLs). Returns the subscriptions table."""
    plans = read_table_checked(spark, root, "plans")
    subs = read_table_checked(spark, root, "subscriptions")
    catalog.ensure_namespace(spark, namespace, location)
    catalog.replace_table(plans.select("plan_id", "plan_name", "price"), f"{namespace}.plans")
    catalog.replace_table(subs.select("customer_id", "plan_id", "start_date"), f"{namespace}.subscriptions")
    return spark.table(f"{namespace}.subscriptions")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amount billed per customer and month, over the whole log."""
    return ops.monthly_revenue(_subs(spark, root), _plans(spark, root))


def payment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every payment the plan log implies: customer, plan, payment date and amount."""
    return ops.payment_schedule(_subs(spark, root), _plans(spark, root))


def plan_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amount billed per month and plan, over the whole log."""
    return ops.plan_revenue_by_month(_subs(spark, root), _plans(spark, root))


def access_periods(spark: SparkSession, root: str) -> DataFrame:
    return ops.access_periods(_subs(spark, root))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_revenue(_subs(spark, root), _plans(spark, root))


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ops.churn_forecast(_subs(spark, root), as_of="2021-01-30", horizon=90)
