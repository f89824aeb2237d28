"""Linking titles that two tables spell differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 5  # plain forms below this length must be equal


def plain_form(title: Column) -> Column:
    """The title's letters and digits in lower case."""
    return F.lower(F.regexp_replace(title, r"[^\p{L}\p{Nd}]", ""))


def title_numbers(title: Column) -> Column:
    """The title's numbers in order: runs of digits, and words made of I, V and X alone, in lower case.

    One changed digit is another game of a series, not a slip.
    """
    return F.transform(F.regexp_extract_all(title, F.lit(r"\p{Nd}+|(?<!\p{L})[IVXivx]+(?!\p{L})"), F.lit(0)), F.lower)


def _forms(titles: DataFrame) -> DataFrame:
    return titles.select("game", plain_form(F.col("game")).alias("plain"), title_numbers(F.col("game")).alias("numbers"))


def _ends(titles: DataFrame, slack: int) -> DataFrame:
    """Each title with hashes, ``end``, of the beginning and of the end of its plain form.

    A slip leaves one of the two as it is. How long they are depends on the length of one of the titles, so the other
    looks for all lengths within ``slack``.
    """
    size = F.length("plain")

    def ends(length: Column) -> Column:
        half = F.floor((length - 1) / 2).cast("int")
        return F.array(F.xxhash64(length, F.lit("first"), "numbers", F.substr("plain", F.lit(1), half)),
                       F.xxhash64(length, F.lit("last"), "numbers", F.substr("plain", size - half + 1)))

    lengths = F.filter(F.sequence(size - slack, size + slack), lambda length: length >= SHORTEST)
    return titles.select("game", F.explode(F.flatten(F.transform(lengths, ends))).alias("end"))


def _without(plain: Column, at: Column) -> Column:
    """``plain`` without its character number ``at``, or whole for 0."""
    return F.when(at == 0, plain).otherwise(F.concat(F.substr(plain, F.lit(1), at - 1), F.substr(plain, at + 1)))


def _shortened(titles: DataFrame, side: str) -> DataFrame:
    """Each plain form whole (``at`` 0) and without its first, second and so on character.

    Texts one slip apart share one of these. Their hash is what the join needs, 8 bytes however long a title.
    """
    size = F.length("plain")
    rows = titles.select("*", F.explode(F.when(size >= SHORTEST, F.sequence(F.lit(0), size))).alias("at"))
    return rows.select(F.xxhash64(_without(F.col("plain"), F.col("at")), "numbers").alias("hash"),
                       F.struct("game", "plain", "numbers", "at").alias(side))


def _one_slip_apart(r: Column, s: Column) -> Column:
    """Whether two shortened forms with equal hashes belong to titles one slip apart."""
    longer = F.length(r["plain"]) - F.length(s["plain"])
    cut = [F.substr(t["plain"], t["at"], F.lit(1)) for t in (r, s)]
    places = (F.when(longer == 1, (r["at"] > 0) & (s["at"] == 0)).when(longer == -1, (r["at"] == 0) & (s["at"] > 0))
              .when(longer == 0, (r["at"] > 0) & ((r["at"] == s["at"])
                                                  | ((F.abs(r["at"] - s["at"]) == 1) & (cut[0] == cut[1])))))
    return F.when(places, (r["numbers"] == s["numbers"])
                  & (_without(r["plain"], r["at"]) == _without(s["plain"], s["at"])))


def link_titles(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review title with the sales title it means, and sales titles that no review means.

    ``match`` tells how they are alike: ``exact``; ``plain``, equal but for case, spaces and signs; ``slip``, with the
    same numbers and one letter added, dropped, replaced or swapped with its neighbour; ``none`` without a
    partner. A closer kind wins, then the first sales title in code point order.

    Slips are found through shortened forms: only titles that share one meet, so the work grows with the titles
    and not with their pairs. Each title has as many of them as letters, so they are only made for review titles
    that have found no partner yet, and for sales titles that begin or end like one of these.
    """
    # Spark guesses the size of titles from compressed files, and that of shortened forms from the titles. So that it
    # doesn't take them for small tables and copy them whole to every executor, all joins sort and merge.
    titles = (sales.select("game", F.lit(True).alias("sold"), F.lit(False).alias("reviewed"))
              .union(reviews.select("game", F.lit(False), F.lit(True))).where(F.col("game").isNotNull())
              .groupBy("game").agg(F.bool_or("sold").alias("sold"), F.bool_or("reviewed").alias("reviewed")))
    plain = _forms(sales).where(F.col("plain") != "").groupBy("plain").agg(F.min("game").alias("alike"))
    first = _forms(titles.where("reviewed and not sold")).join(plain.hint("merge"), "plain", "left")
    left = first.where(F.col("alike").isNull())
    likely = _ends(_forms(sales.select("game").distinct()), slack=0).join(_ends(left, slack=1).hint("merge"), "end", "left_semi")
    # Sales titles with equal forms and numbers are one candidate: the first of them would win anyway.
    once = _forms(likely).groupBy("plain", "numbers").agg(F.min("game").alias("game"))
    near = _shortened(left, "r").join(_shortened(once, "s").hint("merge"), "hash")
    slips = near.where(_one_slip_apart(F.col("r"), F.col("s"))).groupBy(F.col("r.game").alias("game")).agg(
        F.min("s.game").alias("slip"))
    links = first.select("game", "alike").join(slips.hint("merge"), "game", "left").select(
        "game", F.coalesce("alike", "slip").alias("partner"),
        F.when(F.col("alike").isNotNull(), "plain").when(F.col("slip").isNotNull(), "slip").alias("kind"))
    taken = links.where("partner is not null").select(F.col("partner").alias("game"), F.lit(True).alias("taken")).distinct()
    return (titles.join(links.hint("merge"), "game", "left").join(taken.hint("merge"), "game", "left")
            .where("reviewed or taken is null")
            .select(F.when(F.col("sold"), F.col("game")).otherwise(F.col("partner")).alias("sales_game"),
                    F.when(F.col("reviewed"), F.col("game")).alias("review_game"),
                    F.when(F.col("sold") & F.col("reviewed"), "exact").otherwise(F.coalesce("kind", F.lit("none"))).alias("match")))
