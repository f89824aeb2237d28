"""Game catalogue reports and jobs, reading game_sales and game_reviews under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import ratings as ops
from cohortkit.operators.titles import link_titles
from cohortkit.sources import catalog
from cohortkit.sources.files import read_csv
from cohortkit.sources.tables import SCHEMAS, read_table, read_table_checked, schema_of


def _sales(spark, root):
    return read_table(spark, root, "game_sales")


def _reviews(spark, root):
    return read_table(spark, root, "game_reviews")


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    return ops.best_sellers(_sales(spark, root), k=10)


def unreviewed_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.unreviewed_count(_sales(spark, root), _reviews(spark, root))


def top_critic_years(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_critic_years(_sales(spark, root), _reviews(spark, root), k=10)


def supported_critic_years(spark: SparkSession, root: str) -> DataFrame:
    return ops.supported_critic_years(_sales(spark, root), _reviews(spark, root), more_than=4, k=10)


def supported_user_years(spark: SparkSession, root: str) -> DataFrame:
    return ops.supported_user_years(_sales(spark, root), _reviews(spark, root), more_than=4, k=10)


def dropped_years(spark: SparkSession, root: str) -> DataFrame:
    return ops.dropped_years(top_critic_years(spark, root), supported_critic_years(spark, root))


def consensus_years(spark: SparkSession, root: str) -> DataFrame:
    return ops.consensus_years(supported_critic_years(spark, root), supported_user_years(spark, root))


def consensus_year_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.consensus_year_sales(_sales(spark, root), consensus_years(spark, root))


def game_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return ops.game_constraint_violations(_sales(spark, root), _reviews(spark, root))


def yearly_market_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.yearly_market_report(_sales(spark, root), _reviews(spark, root))


def link_review_titles(spark: SparkSession, root: str) -> DataFrame:
    return link_titles(_sales(spark, root), _reviews(spark, root))


def profile_game_sales(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics for every column of the game sales table."""
    return ops.profile(_sales(spark, root))


BOARDS_NAMESPACE = "games"


def materialize_year_leaderboards(spark: SparkSession, root: str, namespace: str = BOARDS_NAMESPACE,
                                  location: str | None = None) -> DataFrame:
    """Compute the three yearly boards, save each as a table (replacing earlier copies) and return
    their union read back from the saved tables, one row per (board, year).

    The per-year aggregate the boards share (pairs, score sums and counts; one row per year) is
    computed once and saved as ``<namespace>.year_scores``; the boards are cut from that table, so
    the sales and reviews are scanned once however many boards are kept.
    """
    catalog.ensure_namespace(spark, namespace, location)
    per_year = catalog.materialize(ops.year_scores(_sales(spark, root), _reviews(spark, root)),
                                   f"{namespace}.year_scores")
    saved = []
    for board, df in ops.year_boards(per_year, more_than=4, k=10).items():
        name = f"{namespace}.{board}_years"
        catalog.replace_table(df, name)
        saved.append(spark.table(name).select(F.lit(board).alias("board"), "year", "num_games", "avg_score"))
    out = saved[0]
    for df in saved[1:]:
        out = out.unionByName(df)
    return out


CATALOG_NAMESPACE = "game_catalog"


def load_game_catalog(spark: SparkSession, root: str, namespace: str = CATALOG_NAMESPACE,
                      location: str | None = None) -> DataFrame:
    """Load sales and reviews with key and length checks.

    Accepted rows replace the ``sales`` and ``reviews`` tables unchanged; rejected rows go to
    ``quarantine`` with the table and rule they broke; ``load_report`` holds accepted and rejected
    counts per table. Returns the accepted sales rows, read back from the saved table.
    """
    return _save_screened(spark, read_table_checked(spark, root, "game_sales"),
                          read_table_checked(spark, root, "game_reviews"), namespace, location)


def load_game_csv(spark: SparkSession, sales_path: str, reviews_path: str, namespace: str = "game_csv",
                  location: str | None = None) -> DataFrame:
    """Load the sales and review exports from CSV as :func:`load_game_catalog` loads tables, and return
    each accepted title with its scores (NULL without an accepted review).

    Columns bind by position after the header line; a line that does not fit the declared types fails
    the load.
    """
    sales = _save_screened(spark, read_csv(spark, sales_path, SCHEMAS["game_sales"], multiline=True),
                           read_csv(spark, reviews_path, SCHEMAS["game_reviews"], multiline=True), namespace, location)
    return sales.join(spark.table(f"{namespace}.reviews"), "game", "left")


def _save_screened(spark: SparkSession, sales: DataFrame, reviews: DataFrame, namespace: str,
                   location: str | None) -> DataFrame:
    """Save accepted rows, quarantine and report; return the saved sales.

    Each input is screened once: its rows, tagged with the rule they break (if any), are written
    once, split into ``accepted=true`` and ``accepted=false`` folders. The accepted tables point at
    the first, and the quarantine and the report are cut from the written files.
    """
    catalog.ensure_namespace(spark, namespace, location)
    sales, reviews = ops.screen_catalog(sales, reviews)
    rejected, counts = [], []
    for df, table, name in ((sales, "game_sales", "sales"), (reviews, "game_reviews", "reviews")):
        cols = [f.name for f in schema_of(table).fields]
        tagged = df.select(*cols, "rule", F.col("rule").isNull().alias("accepted"))
        folder = catalog.write_version(tagged, f"{namespace}.{name}", partition_by=["accepted"])
        catalog.point_table(spark, f"{namespace}.{name}", f"{folder}/accepted=true", SCHEMAS[table])
        written = spark.read.schema(f"{SCHEMAS[table]}, rule string, accepted boolean").parquet(folder)
        rejected.append(written.where(~F.col("accepted"))
                        .select(F.lit(table).alias("tbl"), "rule", F.to_json(F.struct(*cols)).alias("row")))
        # Without a key, an empty table is reported too.
        counts.append(written.agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
                      .select(F.lit(table).alias("tbl"), "accepted", "rejected"))
    catalog.replace_table(rejected[0].unionByName(rejected[1]), f"{namespace}.quarantine")
    catalog.replace_table(counts[0].unionByName(counts[1]), f"{namespace}.load_report")
    return spark.table(f"{namespace}.sales")
