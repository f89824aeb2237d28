"""Diner reports, each reading the tables under ``root``.

Every function takes ``(spark, root)``, reads only the tables it needs with their declared types and
returns a lazy DataFrame; nothing is collected. The parameters of each report are the keyword
defaults of the operator it calls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import dining
from cohortkit.operators import loyalty as ops
from cohortkit.sources import catalog
from cohortkit.sources.tables import read_table, read_table_checked


def _purchases(spark, root):
    return read_table(spark, root, "diner_purchases")


def _dishes(spark, root):
    return read_table(spark, root, "dishes")


def _members(spark, root):
    return read_table(spark, root, "memberships")


def priciest_dishes(spark: SparkSession, root: str) -> DataFrame:
    return ops.priciest_dishes(_dishes(spark, root), k=5)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_spend(_purchases(spark, root), _dishes(spark, root))


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    return ops.visit_days(_purchases(spark, root))


def first_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_purchases(_purchases(spark, root), _dishes(spark, root))


def most_purchased(spark: SparkSession, root: str) -> DataFrame:
    return ops.most_purchased(_purchases(spark, root), _dishes(spark, root))


def favourite_dishes(spark: SparkSession, root: str) -> DataFrame:
    return ops.favourite_dishes(_purchases(spark, root), _dishes(spark, root))


def first_after_joining(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_after_joining(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def last_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return ops.last_before_joining(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def spend_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return ops.spend_before_joining(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def basket_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return ops.basket_before_joining(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    return ops.loyalty_points(_purchases(spark, root), _dishes(spark, root))


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    return ops.promo_points(_purchases(spark, root), _dishes(spark, root), _members(spark, root))


def points_balance(spark: SparkSession, root: str) -> DataFrame:
    return ops.points_balance(_purchases(spark, root), _dishes(spark, root), _members(spark, root),
                              as_of="2021-12-31")


def purchase_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ops.purchase_ledger(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def ranked_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ops.ranked_ledger(_purchases(spark, root), _members(spark, root), _dishes(spark, root))


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_purchase(_purchases(spark, root), _dishes(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_360(_purchases(spark, root), _dishes(spark, root), _members(spark, root))


def approx_spend_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_spend_percentiles(_purchases(spark, root), _dishes(spark, root))


def purchase_log_checks(spark: SparkSession, root: str) -> DataFrame:
    return ops.purchase_log_checks(_purchases(spark, root), _dishes(spark, root))


DINER_NAMESPACE = "diner"


def load_diner_tables(spark: SparkSession, root: str, namespace: str = DINER_NAMESPACE,
                      location: str | None = None) -> DataFrame:
    """Load the till rows, enrolments and menu into ``<namespace>.purchases``, ``.members`` and
    ``.menu``, replacing earlier loads. Each input is checked against its declared types first and
    every row is written once, repeats and NULLs included. Returns the purchases table."""
    sources = {name: read_table_checked(spark, root, name)
               for name in ("diner_purchases", "memberships", "dishes")}
    catalog.ensure_namespace(spark, namespace, location)
    catalog.replace_table(sources["diner_purchases"].select("customer_id", "order_date", "product_id"),
                          f"{namespace}.purchases")
    catalog.replace_table(sources["memberships"].select("customer_id", "join_date"), f"{namespace}.members")
    catalog.replace_table(sources["dishes"].select("product_id", "product_name", "price"), f"{namespace}.menu")
    return spark.table(f"{namespace}.purchases")


def member_registry(spark: SparkSession, root: str, namespace: str = DINER_NAMESPACE,
                    registry: str | None = None, batch: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Merge the enrolment rows under ``root`` into a member registry (one row per customer:
    earliest join date, number of enrolment rows) and return the registry. The rows replace those that
    the same ``batch`` (default: the folder) brought before, so a rerun changes nothing and a table that
    has grown is counted once; batches merge in any order to the same registry.

    ``registry`` names the registry table within ``namespace``; by default each source folder feeds
    a registry of its own, named after a digest of the folder path.
    """
    catalog.ensure_namespace(spark, namespace, location)
    registry = registry or f"member_registry_{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    return ops.merge_members(spark, read_table(spark, root, "memberships"), f"{namespace}.{registry}", batch or root)


def clean_purchase_log(spark: SparkSession, root: str, namespace: str = DINER_NAMESPACE, table: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Add the till log's valid rows to a clean purchases table and return that table.

    Codes are tidied and re-sent copies count once (:func:`ops.checked_purchases`). Only rows that the table
    doesn't hold yet are appended, so a rerun leaves it as it is and a log that has grown adds what is new. Rows
    that break a rule go to ``<table>_quarantine`` with every rule they broke, and ``<table>_report`` counts
    accepted, set-aside and dropped rows. Without a name, each folder has a table of its own.
    """
    catalog.ensure_namespace(spark, namespace, location)
    name = f"{namespace}.{table or 'purchases_' + hashlib.sha1(root.encode()).hexdigest()[:12]}"
    checked = catalog.materialize(ops.checked_purchases(_purchases(spark, root), _dishes(spark, root)), f"{name}_checked")
    valid = F.size("broken") == 0
    rows = checked.where(valid).select(*ops.TILL_COLS)
    if spark.catalog.tableExists(name):
        loaded = spark.table(name).alias("loaded")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in ops.TILL_COLS]
        catalog.append_rows(rows.alias("new").join(loaded, same, "left_anti"), name)
    else:
        catalog.replace_table(rows, name)
    catalog.replace_table(checked.where(~valid), f"{name}_quarantine")
    counts = checked.agg(F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("set_aside"),
                         F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("dropped_copies"))
    catalog.replace_table(counts, f"{name}_report")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def dishes_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return dining.dishes_bought_together(_purchases(spark, root), _dishes(spark, root))


def loyalty_effect(spark: SparkSession, root: str) -> DataFrame:
    return dining.loyalty_effect(_members(spark, root), _purchases(spark, root), _dishes(spark, root))


def revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dining.revenue_breakdown(_purchases(spark, root), _dishes(spark, root), _members(spark, root))


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return dining.rolling_active_customers(_purchases(spark, root), days=30)


def customers_per_period(spark: SparkSession, root: str, namespace: str = DINER_NAMESPACE,
                         location: str | None = None) -> DataFrame:
    """Write one sketch of each day's customers to ``<namespace>.daily_customers`` and estimate from that table
    alone how many different customers every span of months had."""
    catalog.ensure_namespace(spark, namespace, location)
    sketches = catalog.materialize(dining.daily_customer_sketches(_purchases(spark, root)), f"{namespace}.daily_customers")
    return dining.customers_per_period(sketches)
