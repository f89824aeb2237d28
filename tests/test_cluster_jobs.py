"""Jobs that write tables, on a cluster whose warehouse is a folder mounted on all nodes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cohortkit.plans import articles, loyalty, ratings, subscriptions
from cohortkit.sources.files import write_csv
from cohortkit.sources.tables import SCHEMAS, read_table

NOON = dt.datetime(2021, 1, 1, 12, tzinfo=dt.UTC)
ROWS = {
    "diner_purchases": ("A", NOON.date(), 1, NOON, NOON),
    "memberships": ("A", NOON.date()),
    "dishes": (1, "sushi", 10),
    "plans": (0, "trial", Decimal(0)),
    "subscriptions": (1, 0, NOON.date(), NOON),
    "game_sales": ("Hexa", "Orbit", None, None, Decimal(1), 2001),
    "game_reviews": ("Hexa", Decimal(8), Decimal(7)),
    "articles": ("k", "NEWS", "Rain", None, "2014-01-01", None),
    "news_feed": ("k", "Rain", "NEWS", None, None, "2014-01-01", None),
}


@pytest.fixture(scope="module")
def tables(spark, scratch):
    for name, row in ROWS.items():
        spark.createDataFrame([row] * (5 if name == "news_feed" else 1), SCHEMAS[name]).write.parquet(f"{scratch}/cluster/{name}.parquet")
    return f"{scratch}/cluster"


def exported(spark, root, name):
    return write_csv(read_table(spark, root, name), f"{root}/{name}.csv")


JOBS = {
    "archive_search_index": articles.archive_search_index,
    "customers_per_period": loyalty.customers_per_period,
    "clean_purchase_log": loyalty.clean_purchase_log,
    "load_article_archive": lambda spark, root: articles.load_article_archive(spark, exported(spark, root, "articles")),
    "load_diner_tables": loyalty.load_diner_tables,
    "load_game_catalog": ratings.load_game_catalog,
    "load_game_csv": lambda spark, root: ratings.load_game_csv(
        spark, exported(spark, root, "game_sales"), exported(spark, root, "game_reviews")),
    "load_subscription_log": subscriptions.load_subscription_log,
    "materialize_year_leaderboards": ratings.materialize_year_leaderboards,
    "member_registry": loyalty.member_registry,
    "normalize_article_descriptions": articles.normalize_article_descriptions,
    "stage_articles": articles.stage_articles,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_to_the_warehouse(spark, tables, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert JOBS[name](spark, tables).count() == 1
