"""Declared schemas of the business tables and typed readers for them.

Every table is read with its declared schema, so Spark neither infers types nor opens every footer
to merge schemas, and a file whose column types differ fails the read instead of flowing on with the
wrong types. Column pruning and filter pushdown reach the Parquet scan because the jobs only
``select``/``where`` on the returned DataFrame.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types, in file order.
SCHEMAS: dict[str, str] = {
    "diner_purchases": "customer_id string, order_date date, product_id int, "
                       "ordered_at timestamp, received_at timestamp",
    "memberships": "customer_id string, join_date date",
    "dishes": "product_id int, product_name string, price int",
    "plans": "plan_id int, plan_name string, price decimal(5,2)",
    "subscriptions": "customer_id bigint, plan_id int, start_date date, logged_at timestamp",
    "game_sales": "game string, platform string, publisher string, developer string, "
                  "games_sold decimal(5,2), year int",
    "game_reviews": "game string, critic_score decimal(4,2), user_score decimal(4,2)",
    "articles": "article_key string, category string, headline string, short_description string, "
                "release_date string, keywords string",
    "news_feed": "link string, headline string, category string, short_description string, "
                 "authors string, date string, keywords string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


class SchemaMismatch(ValueError):
    """A table's stored columns do not have the declared names and types."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless the stored columns of ``name`` match its declared schema in every file.

    A Spark job reads all footers and merges their schemas, which fails where files disagree on a
    type; no data is read.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(table_path(root, name)).schema
    except (PySparkException, Py4JJavaError) as exc:
        if "MERGE_SCHEMA" not in str(exc):
            raise
        raise SchemaMismatch(f"{name}: its files differ in their columns' types") from exc
    declared = schema_of(name)
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def read_table_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """:func:`read_table` after :func:`check_schema`, for load jobs that must reject a type change."""
    check_schema(spark, root, name)
    return read_table(spark, root, name)
