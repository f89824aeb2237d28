"""Load jobs: typed tables replaced, type changes rejected, quarantine and registry merges."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.loyalty import merge_members
from cohortkit.plans import loyalty, ratings, subscriptions
from cohortkit.sources.tables import SchemaMismatch, read_table


def test_diner_load_replaces_tables(spark, data_root):
    root = os.path.join(data_root, "odd")
    first = loyalty.load_diner_tables(spark, root, namespace="diner_t")
    assert first.count() == read_table(spark, root, "diner_purchases").count()
    again = loyalty.load_diner_tables(spark, root, namespace="diner_t")
    assert again.count() == first.count()  # replaced, not appended
    assert spark.table("diner_t.members").count() == read_table(spark, root, "memberships").count()
    assert spark.table("diner_t.menu").columns == ["product_id", "product_name", "price"]


def test_load_rejects_a_type_change(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(data_root, "odd")
    for t in ("memberships", "dishes"):
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(folder, f"{t}.parquet"))
    till = pq.read_table(os.path.join(src, "diner_purchases.parquet"))
    # A deliberately corrupted copy, made up for the test: product_id stored as text instead of int.
    till = till.set_column(2, "product_id", till.column("product_id").cast(pa.string()))
    pq.write_table(till, os.path.join(folder, "diner_purchases.parquet"))
    with pytest.raises(SchemaMismatch):
        loyalty.load_diner_tables(spark, folder, namespace="diner_bad")


def test_subscription_load(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = subscriptions.load_subscription_log(spark, root, namespace="subs_t")
    assert out.count() == read_table(spark, root, "subscriptions").count()
    assert spark.table("subs_t.plans").count() == read_table(spark, root, "plans").count()


def test_game_catalog_quarantine_and_report(spark, data_root):
    root = os.path.join(data_root, "odd")
    accepted = ratings.load_game_catalog(spark, root, namespace="games_t")
    sales = read_table(spark, root, "game_sales")
    reviews = read_table(spark, root, "game_reviews")
    report = {r.tbl: (r.accepted, r.rejected) for r in spark.table("games_t.load_report").collect()}
    assert report["game_sales"] == (accepted.count(), sales.count() - accepted.count())
    assert sum(report["game_reviews"]) == reviews.count()
    assert spark.table("games_t.reviews").count() == report["game_reviews"][0]
    quarantine = spark.table("games_t.quarantine")
    assert quarantine.count() == report["game_sales"][1] + report["game_reviews"][1]
    assert {r.rule for r in quarantine.select("rule").distinct().collect()} <= {"not_null", "max_length", "unique"}


def test_leaderboards_saved_as_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = ratings.materialize_year_leaderboards(spark, root, namespace="boards_t")
    for board in ("critic_all", "critic_supported", "user_supported"):
        saved = spark.table(f"boards_t.{board}_years")
        assert saved.count() == out.where(F.col("board") == board).count()
        assert saved.select("year").distinct().count() == saved.count()


def test_registry_merge_is_idempotent_and_order_free(spark, data_root):
    members = read_table(spark, os.path.join(data_root, "odd"), "memberships")
    # Two batches: enrolments split by join month parity (NULL dates go to the second).
    odd_month = F.coalesce(F.month("join_date") % 2 == 1, F.lit(False))
    a, b = members.where(odd_month), members.where(~odd_month)
    spark.sql("CREATE DATABASE IF NOT EXISTS reg_t")
    ab = merge_members(spark, a, "reg_t.ab", "a")
    ab = merge_members(spark, b, "reg_t.ab", "b")
    ab_rows = sorted(map(tuple, ab.collect()), key=str)
    ab_again = sorted(map(tuple, merge_members(spark, b, "reg_t.ab", "b").collect()), key=str)
    merge_members(spark, b, "reg_t.ba", "b")
    ba_rows = sorted(map(tuple, merge_members(spark, a, "reg_t.ba", "a").collect()), key=str)
    assert ab_rows == ab_again == ba_rows
    whole = sorted(map(tuple, merge_members(spark, members, "reg_t.whole", "members").collect()), key=str)
    assert ab_rows == whole


def test_registry_counts_added_rows_once_and_equal_batches_twice(spark):
    from cohortkit.sources.catalog import ensure_namespace
    ensure_namespace(spark, "reg_t")
    first = spark.createDataFrame([("C1", None)], "customer_id string, join_date date")
    grown = first.union(spark.createDataFrame([("C2", None)], first.schema))
    merge_members(spark, first, "reg_t.grown", "january")
    merged = merge_members(spark, grown, "reg_t.grown", "january")
    assert {r.customer_id: r.enrolments for r in merged.collect()} == {"C1": 1, "C2": 1}
    merged = merge_members(spark, grown, "reg_t.grown", "february")
    assert {r.customer_id: r.enrolments for r in merged.collect()} == {"C1": 2, "C2": 2}


def test_a_type_change_in_any_file_is_refused(spark, scratch):
    import pytest

    from cohortkit.sources.tables import SchemaMismatch, check_schema
    spark.sql("select 1 product_id, 'tea' product_name, 2 price").write.parquet(f"{scratch}/types/dishes.parquet")
    check_schema(spark, f"{scratch}/types", "dishes")
    spark.sql("select 1L product_id, 'tea' product_name, 2 price").write.mode("append").parquet(f"{scratch}/types/dishes.parquet")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{scratch}/types", "dishes")


def test_clean_log_grows_by_new_rows_alone(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    till = read_table(spark, os.path.join(data_root, "odd"), "diner_purchases")
    read_table(spark, os.path.join(data_root, "odd"), "dishes").write.parquet(f"{folder}/dishes.parquet")
    half = till.where("received_at < '2021-07-01'")
    half.write.parquet(f"{folder}/diner_purchases.parquet")
    first = loyalty.clean_purchase_log(spark, folder, namespace="clean_t", table="log").collect()
    assert sorted(map(str, loyalty.clean_purchase_log(spark, folder, namespace="clean_t", table="log").collect())) == sorted(map(str, first))
    till.subtract(half).write.mode("append").parquet(f"{folder}/diner_purchases.parquet")
    grown = loyalty.clean_purchase_log(spark, folder, namespace="clean_t", table="log")
    whole = loyalty.clean_purchase_log(spark, folder, namespace="clean_t", table="at_once")
    assert len(first) < grown.count() and sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))
    counts = spark.table("clean_t.log_report").first()
    assert sum(counts) == read_table(spark, folder, "diner_purchases").count()
    assert counts.set_aside == spark.table("clean_t.log_quarantine").count() > 0


def test_replacing_a_table_by_another_format(spark):
    from cohortkit.sources import catalog

    catalog.ensure_namespace(spark, "formats")
    df = spark.createDataFrame([(1, "a;b"), (2, None)], "id long, name string")
    for fmt, options in [("parquet", {}), ("csv", {"header": "true"}), ("csv", {"header": "true", "sep": ";"}), ("parquet", {}), ("json", {})]:
        for _ in range(2):
            catalog.replace_table(df, "formats.t", fmt=fmt, options=options)
            assert sorted(map(tuple, spark.table("formats.t").collect())) == [(1, "a;b"), (2, None)]
