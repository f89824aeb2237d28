"""Article archive reports and jobs, reading ``articles`` and ``news_feed`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import articles as ops
from cohortkit.sources import catalog
from cohortkit.sources.files import NULL_MARK, read_csv
from cohortkit.sources.tables import SCHEMAS, read_table

NEWS_NAMESPACE = "news"

# Options of the CSV archive tables: header row, doubled quotes, NULL marked, spaces kept.
CSV_TABLE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK,
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "multiLine": "true"}


def _articles(spark, root):
    return read_table(spark, root, "articles")


def article_archive(spark: SparkSession, root: str) -> DataFrame:
    return ops.article_archive(_articles(spark, root))


def article_feed_draft(spark: SparkSession, root: str) -> DataFrame:
    return ops.article_feed_draft(_articles(spark, root), author="1754", years=("2014", "2015"))


def article_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.article_feed(_articles(spark, root), author="1754", years=("2014", "2015"))


def article_feed_strict(spark: SparkSession, root: str) -> DataFrame:
    return ops.article_feed_strict(_articles(spark, root), author="1754", years=("2014", "2015"))


def distinct_news_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw news feed with exact duplicate rows removed."""
    return ops.distinct_rows(read_table(spark, root, "news_feed"))


def _write_archive(spark: SparkSession, df: DataFrame, table: str, namespace: str,
                   location: str | None) -> DataFrame:
    catalog.ensure_namespace(spark, namespace, location)
    name = f"{namespace}.{table}"
    catalog.replace_table(df, name, fmt="csv", options=CSV_TABLE_OPTIONS)
    return spark.table(name)


def stage_articles(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42,
                   namespace: str = NEWS_NAMESPACE, location: str | None = None) -> DataFrame:
    """Sample ``fraction`` of the raw feed (exact size, seeded), key each row and write the archive
    as a CSV table ``<namespace>.staged_archive``; returns the rows read back from the written file."""
    staged = ops.stage_articles(read_table(spark, root, "news_feed"), fraction=fraction, seed=seed)
    return _write_archive(spark, staged, "staged_archive", namespace, location)


def normalize_article_descriptions(spark: SparkSession, root: str, namespace: str = NEWS_NAMESPACE,
                                   location: str | None = None) -> DataFrame:
    """Normalise sentence endings of every description and write the cleaned archive as the CSV
    table ``<namespace>.clean_archive``, replacing the earlier version; returns the rows read back."""
    cleaned = ops.normalize_descriptions(_articles(spark, root))
    return _write_archive(spark, cleaned, "clean_archive", namespace, location)


def archive_search_index(spark: SparkSession, root: str, namespace: str = NEWS_NAMESPACE, location: str | None = None) -> DataFrame:
    """Write the archive's word index as ``<namespace>.search_index`` and return it.

    Rows lie in the order of their words, so a search for one reads only the files and row groups that hold it.
    """
    catalog.ensure_namespace(spark, namespace, location)
    index = ops.search_index(_articles(spark, root)).repartitionByRange("word", "article_key").sortWithinPartitions("word", "article_key")
    return catalog.materialize(index, f"{namespace}.search_index")


def load_article_archive(spark: SparkSession, path: str, namespace: str = NEWS_NAMESPACE,
                         location: str | None = None) -> DataFrame:
    """Load an article archive from CSV into ``<namespace>.articles``, keyed by ``article_key``.

    Records whose key is NULL or occurs more than once (every copy of it) are set aside in
    ``<namespace>.articles_quarantine`` with the rule they broke. All columns stay text, unchanged.
    Returns the saved articles.
    """
    catalog.ensure_namespace(spark, namespace, location)
    columns = [c.split()[0] for c in SCHEMAS["articles"].split(", ")]
    rows = read_csv(spark, path, SCHEMAS["articles"], multiline=True)
    repeated = rows.groupBy("article_key").agg(F.count("*").alias("n")).where("n > 1").select(
        "article_key", F.lit("unique").alias("repeated"))
    rule = F.when(F.col("article_key").isNull(), F.lit("not_null")).otherwise(F.col("repeated"))
    tagged = rows.join(repeated, "article_key", "left").select(*columns, rule.alias("rule")).withColumn(
        "accepted", F.col("rule").isNull())
    folder = catalog.write_version(tagged, f"{namespace}.articles", partition_by=["accepted"])
    catalog.point_table(spark, f"{namespace}.articles", f"{folder}/accepted=true", SCHEMAS["articles"])
    written = spark.read.schema(f"{SCHEMAS['articles']}, rule string, accepted boolean").parquet(folder)
    catalog.replace_table(written.where(~F.col("accepted")).drop("accepted"), f"{namespace}.articles_quarantine")
    return spark.table(f"{namespace}.articles")
