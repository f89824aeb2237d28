"""Newspaper archive operators: the journalist feed in its three versions, cleaning and staging.

Every field rule is a native string expression, so a feed is one filtered scan with a projection
(whole-stage generated, no Python). The feed filters are prefix tests on the key and date text, which
Spark pushes to the Parquet reader as ``StringStartsWith`` filters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortkit.functions.dates import parse_ymd
from cohortkit.functions.text import (after_first, before_first, blank_to, left_signed,
                                      strip_leading_space, through_first)
from cohortkit.operators.sampling import sample_exact

ARTICLE_COLS = ["article_key", "category", "headline", "short_description", "release_date", "keywords"]

# Desks folded into LIFESTYLE by the feed.
LIFESTYLE_DESKS = ["FOOD & DRINK", "WELLNESS"]


def article_archive(articles: DataFrame) -> DataFrame:
    """The archive as stored, all six columns."""
    return articles.select(*ARTICLE_COLS)


def _by_author(articles: DataFrame, author: str) -> Column:
    return F.col("article_key").startswith(author)


def _ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Sorted on the raw date text, which is not an output column; the key breaks ties.
    return df.orderBy(F.asc_nulls_first("release_date"), F.asc_nulls_first("article_key")).select(*cols)


def article_feed_draft(articles: DataFrame, author: str = "1754",
                       years: tuple[str, str] = ("2014", "2015")) -> DataFrame:
    """First version of the feed, quirks kept: headline and description lose their last character
    when the separator is missing, and the subtitle repeats the headline."""
    lo, hi = years
    rows = articles.where(_by_author(articles, author)
                          & F.substr("release_date", F.lit(1), F.lit(4)).between(lo, hi))
    out = rows.select(
        "release_date", "article_key",
        F.substr("article_key", F.lit(1), F.lit(len(author))).alias("id"),
        F.replace(F.upper("category"), F.lit("FOOD & DRINK"), F.lit("LIFESTYLE")).alias("category"),
        left_signed("headline", F.instr("headline", ":") - 1).alias("headline"),
        F.col("headline").alias("subtitle"),
        left_signed("short_description", F.instr("short_description", ".") - 1).alias("description"),
        "keywords",
        F.date_format(parse_ymd("release_date"), "dd MMM yyyy").alias("publish_date"))
    return _ordered(out, ["id", "category", "headline", "subtitle", "description", "keywords", "publish_date"])


def _feed(articles: DataFrame, author: str, years: Sequence[str], category: Column, subtitle: Column) -> DataFrame:
    year_test = F.lit(False)
    for y in years:
        year_test = year_test | F.col("release_date").startswith(str(y))
    rows = articles.where(_by_author(articles, author) & year_test)
    out = rows.select(
        "release_date", "article_key",
        category.alias("category"),
        before_first("headline", ":").alias("headline"),
        subtitle.alias("subtitle"),
        through_first("short_description", ".", "").alias("description"),
        blank_to("keywords", "Unknown").alias("keywords"),
        F.date_format(parse_ymd("release_date"), "MMM dd, yyyy").alias("publish_date"))
    return _ordered(out, ["article_key", "category", "headline", "subtitle", "description", "keywords",
                          "publish_date"])


def article_feed(articles: DataFrame, author: str = "1754", years: Sequence[str] = ("2014", "2015")) -> DataFrame:
    """The final feed: exact desk names folded into LIFESTYLE before upper-casing, subtitle after
    the first colon with its leading space, description through the first period."""
    cat = F.upper(F.when(F.col("category").isin(*LIFESTYLE_DESKS), F.lit("LIFESTYLE")).otherwise(F.col("category")))
    return _feed(articles, author, years, cat, after_first("headline", ":", "None"))


def article_feed_strict(articles: DataFrame, author: str = "1754",
                        years: Sequence[str] = ("2014", "2015")) -> DataFrame:
    """The feed as its requirements state it: desk names folded after upper-casing (any case
    collapses) and the subtitle without leading white space."""
    up = F.upper("category")
    cat = F.when(up.isin(*LIFESTYLE_DESKS), F.lit("LIFESTYLE")).otherwise(up)
    return _feed(articles, author, years, cat, strip_leading_space(after_first("headline", ":", "None")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (all columns, NULL equal to NULL); combined map-side first."""
    return df.distinct()


def normalize_sentences(text) -> Column:
    """'!', '?' and '/' become '.', and a '.' is appended when the text holds none; NULL stays NULL."""
    t = F.translate(F.col(text) if isinstance(text, str) else text, "/!?", "...")
    return F.when(t.contains("."), t).otherwise(F.concat(t, F.lit(".")))


def normalize_descriptions(articles: DataFrame) -> DataFrame:
    """The archive with normalised short descriptions; other columns unchanged."""
    return articles.select(*[normalize_sentences(c).alias(c) if c == "short_description" else F.col(c)
                             for c in ARTICLE_COLS])


def stage_articles(raw: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """An exact, seeded share of the raw feed in archive layout, each row with a stable UUID key."""
    kept = sample_exact(raw, fraction, seed, key_col="article_key")
    return kept.select("article_key", "category", "headline", "short_description",
                       F.col("date").alias("release_date"), "keywords")


@F.pandas_udf(StringType())
def composed(texts):
    """Texts in composed form (NFC), which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def search_index(articles: DataFrame) -> DataFrame:
    """Every word of the headlines and descriptions with the articles that hold it, how often each text does, and
    how many articles do.

    Words are the longest runs of letters, marks and digits, in lower case and composed form, so neither case nor the way
    an accent is stored matters. No word is left out. Texts are composed before they are split, one call for each.
    """
    def words(column: str) -> Column:
        return F.split(composed(F.trim(F.lower(F.regexp_replace(column, r"[^\p{L}\p{M}\p{Nd}]+", " ")))), " ")

    texts = articles.select("article_key", words("headline").alias("headline"), words("short_description").alias("description"))
    tagged = [texts.select("article_key", F.explode(c).alias("word"), F.lit(int(c == "headline")).alias("_h")) for c in texts.columns[1:]]
    found = (tagged[0].union(tagged[1]).where(F.col("word") != "").groupBy("word", "article_key")
             .agg(F.sum("_h").alias("in_headline"), F.sum(1 - F.col("_h")).alias("in_description")))
    holding = found.groupBy("word").agg(F.count("*").alias("articles"))
    return found.join(holding, "word").select("word", "article_key", "in_headline", "in_description", "articles")
