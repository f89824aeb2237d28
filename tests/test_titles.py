"""Linking titles that are spelt differently."""

from cohortkit.operators.titles import link_titles


def test_title_tables_are_not_copied_to_every_executor(spark, scratch):
    """Small files can hold many titles, and each has as many shortened forms as letters."""
    for name, games in (("sales", ["Iron Harbor 2", "Royal Arena"]), ("reviews", ["iron harbor 2", "Royal Arema", "Hexa"])):
        spark.createDataFrame([(g,) for g in games], "game string").write.parquet(f"{scratch}/titles/{name}")
    linked = link_titles(spark.read.parquet(f"{scratch}/titles/sales"), spark.read.parquet(f"{scratch}/titles/reviews"))
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, linked.collect()), key=str) == [
        ("Iron Harbor 2", "iron harbor 2", "plain"), ("Royal Arena", "Royal Arema", "slip"), (None, "Hexa", "none")]


def test_only_sales_titles_that_begin_or_end_like_an_unmatched_review_title_are_shortened(spark):
    """A title has as many shortened forms as letters, so those of all sales titles are far more data than the titles."""
    sales, reviews = (spark.createDataFrame([(g,)], "game string") for g in ("Royal Arena", "Royal Arema"))
    plan = link_titles(sales, reviews)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan


def test_every_kind_of_slip_at_every_place_finds_its_title(spark):
    """Titles of even and odd length, with made-up slips in the first letter, the last and all between."""
    slips = {}
    for title in ("abcde", "ghijkl", "mnopqrs 2"):
        letters = title.split(" ")[0]
        for i in range(len(letters) + 1):
            before, after = title[:i], title[i:]
            slips[f"{before}z{after}"] = title
            if i < len(letters):
                slips[f"{before}z{after[1:]}"] = title
                if len(letters) > 5:
                    slips[before + after[1:]] = title
            if i + 1 < len(letters):
                slips[f"{before}{after[1]}{after[0]}{after[2:]}"] = title
    sales = spark.createDataFrame([(t,) for t in [*set(slips.values()), "qrstu", None]] * 2, "game string")
    reviews = spark.createDataFrame([(t,) for t in [*slips, None]] * 2, "game string")
    assert sorted(map(tuple, link_titles(sales, reviews).collect()), key=str) == sorted(
        [*((title, slip, "slip") for slip, title in slips.items()), ("qrstu", None, "none")], key=str)


def test_titles_without_letters_and_short_ones_are_alike_only_if_equal(spark):
    sales = spark.createDataFrame([(t,) for t in ("", "!!", "Go", "Ab-cd", "Part II", "Part I")], "game string")
    reviews = spark.createDataFrame([(t,) for t in ("", "??", "GO!", "Abce", "PartII", "Part III")], "game string")
    assert sorted(map(tuple, link_titles(sales, reviews).collect()), key=str) == sorted([
        ("", "", "exact"), ("!!", None, "none"), (None, "??", "none"), ("Go", "GO!", "plain"), (None, "Abce", "none"),
        ("Ab-cd", None, "none"), ("Part II", "PartII", "plain"), (None, "Part III", "none"), ("Part I", None, "none")], key=str)
