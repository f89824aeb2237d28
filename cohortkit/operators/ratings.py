"""Game sales and review-score leaderboards.

``sales``: game, platform, publisher, developer, games_sold decimal(5,2), year.
``reviews``: game, critic_score decimal(4,2), user_score decimal(4,2).

Sales and reviews join on the exact title. Both grow with the catalogue, so the join is a shuffle on
title; scores are first collapsed per title (partial aggregation), so repeated review rows never
multiply sales rows inside the join and a title on very many rows is collapsed in each task. Yearly
boards are computed from one per-year aggregate of whole-cent sums and counts: means are ranked on
an exact decimal and rounded half up from the whole-cent sum, so no double rounding can occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.numeric import mean_half_up
from cohortkit.operators.common import rule_counts, top_k

SALES_COLS = ["game", "platform", "publisher", "developer", "games_sold", "year"]
TITLE_MAX, TEXT_MAX = 100, 64
SCORE_MIN, SCORE_MAX = 0, 10


def best_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k rows first by units sold (missing first), then by the text columns and year."""
    order = [F.desc_nulls_first("games_sold")] + \
        [F.asc_nulls_last(c) for c in ["game", "platform", "publisher", "developer", "year"]]
    return top_k(sales.select(*SALES_COLS), order, k)


def _cents(score: str):
    return (F.col(score) * 100).cast("long")


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per title: review rows, rows with both scores NULL, and whole-cent sums and counts per score."""
    return (reviews.where(F.col("game").isNotNull())
            .groupBy("game")
            .agg(F.count("*").alias("reviews"),
                 F.count_if(F.col("critic_score").isNull() & F.col("user_score").isNull()).alias("unscored"),
                 F.sum(_cents("critic_score")).alias("critic_cents"),
                 F.count("critic_score").alias("critic_n"),
                 F.sum(_cents("user_score")).alias("user_cents"),
                 F.count("user_score").alias("user_n")))


def _title_counts(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Sales rows collapsed to counts per ``keys`` (title first), combined map-side before any join."""
    return sales.where(F.col("game").isNotNull()).groupBy(*keys).agg(F.count("*").alias("rows"))


def unreviewed_count(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales-review pairs (or unmatched sales rows) of a titled sale with no score at all."""
    per_title = (_title_counts(sales, ["game"])
                 .join(review_totals(reviews), "game", "left")
                 .select((F.col("rows") * F.when(F.col("reviews").isNull(), F.lit(1))
                          .otherwise(F.col("unscored"))).alias("n")))
    return per_title.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))


def year_scores(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per release year over sales-review pairs: pairs, and whole-cent sums and counts per score.

    Both sides are collapsed per title first (sales to per-(title, year) row counts), so the join
    matches one row per title and year with one row per title, and a title listed on very many
    rows cannot skew the join.
    """
    r = F.col("rows")
    return (_title_counts(sales, ["game", "year"])
            .join(review_totals(reviews), "game")
            .groupBy("year")
            .agg(F.sum(r * F.col("reviews")).alias("pairs"),
                 F.sum(r * F.col("critic_cents")).alias("critic_cents"), F.sum(r * F.col("critic_n")).alias("critic_n"),
                 F.sum(r * F.col("user_cents")).alias("user_cents"), F.sum(r * F.col("user_n")).alias("user_n")))


def _board(per_year: DataFrame, score: str, k: int, min_pairs: int | None) -> DataFrame:
    cents, n = F.col(f"{score}_cents"), F.col(f"{score}_n")
    exact = F.when(n > 0, cents.cast("decimal(38,18)") / n.cast("decimal(20,0)"))
    rows = per_year
    if min_pairs is not None:
        rows = rows.where(F.col("year").isNotNull() & (F.col("pairs") > min_pairs))
    ranked = top_k(rows.withColumn("_mean", exact), [F.desc_nulls_first("_mean"), F.asc_nulls_last("year")], k)
    return ranked.select("year", F.col("pairs").cast("long").alias("num_games"),
                         mean_half_up(cents, n).alias("avg_score"))


def top_critic_years(sales: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k years with the highest mean critic score (NULL means first), shown to two places."""
    board = _board(year_scores(sales, reviews), "critic", k, None)
    return board.select("year", F.col("avg_score").alias("avg_critic_score"))


def supported_critic_years(sales: DataFrame, reviews: DataFrame, more_than: int = 4, k: int = 10) -> DataFrame:
    """Top k years by mean critic score among years with more than ``more_than`` reviewed titles."""
    board = _board(year_scores(sales, reviews), "critic", k, more_than)
    return board.select("year", "num_games", F.col("avg_score").alias("avg_critic_score"))


def supported_user_years(sales: DataFrame, reviews: DataFrame, more_than: int = 4, k: int = 10) -> DataFrame:
    """Top k years by mean user score among years with more than ``more_than`` reviewed titles."""
    board = _board(year_scores(sales, reviews), "user", k, more_than)
    return board.select("year", F.col("avg_score").alias("avg_user_score"), "num_games")


def yearly_market_report(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Titles, units shipped and mean scores of every release year, years without reviews included.

    Every sales row counts once in the units; scores are means over sales-review pairs, as on the yearly boards.
    """
    totals = sales.groupBy("year").agg(F.count_distinct("game").cast("long").alias("titles"),
                                       F.sum("games_sold").cast("decimal(15,2)").alias("games_sold"))
    scores = year_scores(sales, reviews).withColumnRenamed("year", "_year")
    return totals.join(scores, F.col("year").eqNullSafe(F.col("_year")), "left").select(
        "year", "titles", "games_sold", mean_half_up("critic_cents", "critic_n").alias("avg_critic_score"),
        mean_half_up("user_cents", "user_n").alias("avg_user_score"))


def year_boards(per_year: DataFrame, more_than: int = 4, k: int = 10) -> dict[str, DataFrame]:
    """The three yearly boards cut from one per-year aggregate (:func:`year_scores`), each with
    columns year, num_games (NULL on the all-years board) and avg_score."""
    critic_all = _board(per_year, "critic", k, None).withColumn("num_games", F.lit(None).cast("long"))
    return {
        "critic_all": critic_all.select("year", "num_games", "avg_score"),
        "critic_supported": _board(per_year, "critic", k, more_than).select("year", "num_games", "avg_score"),
        "user_supported": _board(per_year, "user", k, more_than).select("year", "num_games", "avg_score"),
    }


def dropped_years(all_top: DataFrame, supported_top: DataFrame) -> DataFrame:
    """Rows of the all-years board missing from the supported board (distinct, NULL-safe)."""
    cols = ["year", "avg_critic_score"]
    return (all_top.select(*cols).subtract(supported_top.select(*cols))
            .orderBy(F.desc_nulls_first("avg_critic_score"), F.asc_nulls_last("year")))


def consensus_years(critic_top: DataFrame, user_top: DataFrame) -> DataFrame:
    """Years on both supported boards."""
    return critic_top.select("year").intersect(user_top.select("year"))


def consensus_year_sales(sales: DataFrame, years: DataFrame) -> DataFrame:
    """Units sold per year in ``years`` (a k-row board, broadcast), reviewed or not; largest first."""
    return (sales.select("year", "games_sold").join(F.broadcast(years), "year", "left_semi")
            .groupBy("year").agg(F.sum("games_sold").cast("decimal(15,2)").alias("total_games_sold"))
            .orderBy(F.desc_nulls_first("total_games_sold"), F.asc_nulls_last("year")))


def _duplicate_titles(df: DataFrame) -> DataFrame:
    return (df.where(F.col("game").isNotNull()).groupBy("game").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def game_constraint_violations(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows breaking the catalogue's key, length and score rules; one row per (table, rule, column)."""
    def too_long(c, limit):
        return F.length(c) > limit

    sales_rules = rule_counts(sales, [
        (("game_sales", "not_null", "game"), F.col("game").isNull()),
        (("game_sales", "max_length", "game"), too_long("game", TITLE_MAX)),
        (("game_sales", "max_length", "platform"), too_long("platform", TEXT_MAX)),
        (("game_sales", "max_length", "publisher"), too_long("publisher", TEXT_MAX)),
        (("game_sales", "max_length", "developer"), too_long("developer", TEXT_MAX)),
    ], labels=("tbl", "rule", "col"))

    def out_of_range(c):
        return (F.col(c) < SCORE_MIN) | (F.col(c) > SCORE_MAX)

    review_rules = rule_counts(reviews, [
        (("game_reviews", "not_null", "game"), F.col("game").isNull()),
        (("game_reviews", "max_length", "game"), too_long("game", TITLE_MAX)),
        (("game_reviews", "range", "critic_score"), out_of_range("critic_score")),
        (("game_reviews", "range", "user_score"), out_of_range("user_score")),
    ], labels=("tbl", "rule", "col"))

    def unique(df, tbl):
        return (_duplicate_titles(df).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("violations"))
                .select(F.lit(tbl).alias("tbl"), F.lit("unique").alias("rule"), F.lit("game").alias("col"),
                        "violations"))

    return (sales_rules.unionByName(review_rules)
            .unionByName(unique(sales, "game_sales")).unionByName(unique(reviews, "game_reviews")))


def profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, min and max as text, and the mean of
    numeric columns. All statistics come from a single aggregate over the table."""
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "short", "byte", "decimal", "double", "float")}
    aggs, entries = [], []
    for i, c in enumerate(df.columns):
        aggs += [F.count(c).alias(f"nn{i}"), F.count_distinct(c).alias(f"d{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if c in numeric:
            aggs.append((F.sum(c).cast("double") / F.count(c)).alias(f"m{i}"))
    aggs.append(F.count("*").alias("n"))
    one = df.agg(*aggs)
    for i, c in enumerate(df.columns):
        mean = F.col(f"m{i}") if c in numeric else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("col"), F.col("n").cast("long").alias("n"),
                                (F.col("n") - F.col(f"nn{i}")).cast("long").alias("nulls"),
                                F.col(f"d{i}").cast("long").alias("n_distinct"),
                                F.col(f"lo{i}").cast("string").alias("min_value"),
                                F.col(f"hi{i}").cast("string").alias("max_value"),
                                mean.cast("double").alias("mean")))
    return one.select(F.inline(F.array(*entries)))


def screen_catalog(sales: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales and reviews into accepted rows and rejected rows tagged with the rule broken.

    A row is rejected for a NULL or over-long title, over-long text columns (sales only), or a title
    appearing on more than one row of its table (every copy rejected). Rejected rows carry ``tbl``
    and ``rule`` (the first rule broken in that order) and the row's columns.
    """
    def tagged(df, tbl, text_cols):
        dups = _duplicate_titles(df).select("game", F.lit(True).alias("_dup"))
        rule = F.when(F.col("game").isNull(), "not_null").when(F.length("game") > TITLE_MAX, "max_length")
        for c in text_cols:
            rule = rule.when(F.length(c) > TEXT_MAX, "max_length")
        rule = rule.when(F.col("_dup"), "unique")
        return df.join(dups, "game", "left").withColumn("rule", rule).withColumn("tbl", F.lit(tbl)).drop("_dup")

    s = tagged(sales, "game_sales", ["platform", "publisher", "developer"])
    r = tagged(reviews, "game_reviews", [])
    return s, r
