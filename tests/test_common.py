"""Shared operators: de-duplication survivors, hash sampling, surrogate keys, row expansion, rules."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cohortkit.operators.common import deduplicate, expand_counts, rule_counts, top_k
from cohortkit.operators.sampling import row_identity, sample_fraction, with_surrogate_key


def _made_up(spark):
    # Made-up rows: one hot key, ties on the order column, NULLs in keys and values.
    rows = [("hot", i % 5, f"v{i}") for i in range(300)] + [
        ("a", 2, "x"), ("a", 1, "y"), ("a", 1, "b"), (None, 3, "n1"), (None, None, "n2"), ("b", None, None)]
    return rows, spark.createDataFrame(rows, "k string, t int, v string")


def _brute_survivor(rows, keep):
    best = {}
    for k, t, v in rows:
        cur = best.get(k)
        cand = (t, v)
        def lt(a, b):  # NULLs sort first, as in Spark's ascending order
            return (a[0] is not None, a[0] if a[0] is not None else 0, a[1] is not None, a[1] or "") < \
                   (b[0] is not None, b[0] if b[0] is not None else 0, b[1] is not None, b[1] or "")
        if cur is None or (lt(cand, cur) if keep == "first" else lt(cur, cand)):
            best[k] = cand
    return sorted(((k, t, v) for k, (t, v) in best.items()), key=str)


def test_deduplicate_keeps_a_deterministic_survivor(spark):
    rows, df = _made_up(spark)
    for keep in ("first", "last"):
        got = sorted(map(tuple, deduplicate(df, ["k"], ["t"], keep=keep).collect()), key=str)
        assert got == _brute_survivor(rows, keep)
    assert deduplicate(df).count() == len(set(rows))


def test_sample_fraction_is_layout_free(spark):
    _, df = _made_up(spark)
    a = sorted(map(tuple, sample_fraction(df, 0.3, seed=1).collect()), key=str)
    b = sorted(map(tuple, sample_fraction(df.repartition(5), 0.3, seed=1).collect()), key=str)
    assert a == b and 0 < len(a) < df.count()
    assert sample_fraction(df, 0.0, seed=1).count() == 0
    assert sample_fraction(df, 1.0, seed=1).count() == df.count()


def test_surrogate_keys_unique_and_stable(spark):
    _, df = _made_up(spark)
    ided = row_identity(df)
    keyed = with_surrogate_key(ided, ["k", "t", "v", "_copy"], "key", seed=3)
    keys = [r.key for r in keyed.collect()]
    assert len(keys) == len(set(keys)) == df.count()
    again = with_surrogate_key(row_identity(df.repartition(3)), ["k", "t", "v", "_copy"], "key", seed=3)
    assert set(keys) == {r.key for r in again.collect()}


def test_expand_counts_and_index(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 10_000)], "x string, n long")
    out = expand_counts(df, "n", chunk=4096, index_col="i")
    counts = Counter(r.x for r in out.collect())
    assert counts == {"a": 3, "c": 10_000}
    idx = sorted(r.i for r in out.where(F.col("x") == "c").collect())
    assert idx == list(range(1, 10_001))


def test_rule_counts_report_zero_rules(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    out = {r.rule: r.violations for r in rule_counts(df, [(("null",), F.col("v").isNull()),
                                                          (("big",), F.col("v") > 100)]).collect()}
    assert out == {"null": 1, "big": 0}


def test_top_k_order(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "a int, b int")
    got = [tuple(r) for r in top_k(df, [F.desc("b"), F.asc("a")], 4).collect()]
    assert got == [(2, 2), (5, 2), (8, 2), (11, 2)]


def _brute_asof(anchors, events, direction, inclusive):
    out = []
    for ak, at, aname in anchors:
        cands = [et for ek, et, _ in events if ek is not None and ak is not None and et is not None
                 and at is not None and ek == ak
                 and ((et < at or (inclusive and et == at)) if direction == "backward"
                      else (et > at or (inclusive and et == at)))]
        if not cands:
            out.append((ak, at, aname, None, None))
            continue
        best = max(cands) if direction == "backward" else min(cands)
        out += [(ak, at, aname, et, ev) for ek, et, ev in events if ek == ak and et == best]
    return sorted(out, key=str)


def test_asof_join_matches_brute_force(spark):
    from cohortkit.operators.common import asof_join

    # Made-up anchors and events: ties at one time, equal times, NULL keys and times, repeats.
    anchors = [("a", 5, "x"), ("a", 5, "x"), ("a", 1, "y"), ("b", 3, "z"), (None, 3, "n"), ("a", None, "t"),
               ("c", 2, "c")]
    events = [("a", 5, "e1"), ("a", 4, "e2"), ("a", 4, "e3"), ("a", 7, "e4"), ("b", 3, "e5"),
              ("b", 9, "e6"), (None, 3, "e7"), ("a", None, "e8"), ("b", 3, "e5")]
    a_df = spark.createDataFrame(anchors, "k string, at int, name string")
    e_df = spark.createDataFrame(events, "k string, et int, ev string")
    for direction in ("backward", "forward"):
        for inclusive in (True, False):
            got = asof_join(a_df, e_df, ["k"], "at", "et", direction, inclusive) \
                .select("k", "at", "name", "et", "ev").collect()
            assert sorted(map(tuple, got), key=str) == _brute_asof(anchors, events, direction, inclusive), \
                (direction, inclusive)


def test_first_purchase_puts_missing_names_last(spark):
    import datetime as dt

    from cohortkit.operators.loyalty import first_purchase

    # Made-up till rows and a menu where one product id has a row without a name.
    d = dt.date(2021, 1, 1)
    purchases = spark.createDataFrame([("A", d, 1), ("A", d, 2), ("B", d, 2)],
                                      "customer_id string, order_date date, product_id int")
    dishes = spark.createDataFrame([(1, None, 5), (1, "sushi", 10), (2, "curry", 15)],
                                   "product_id int, product_name string, price int")
    got = {r.customer_id: r.product for r in first_purchase(purchases, dishes).collect()}
    assert got == {"A": "sushi", "B": "curry"}


def test_asof_join_random_cases(spark):
    import random

    from cohortkit.operators.common import asof_join

    rng = random.Random(5)
    keys = ["a", "b", "c", None]
    anchors = [(rng.choice(keys), rng.choice([None] + list(range(20))), f"n{i}") for i in range(150)]
    events = [(rng.choice(keys), rng.choice([None] + list(range(20))), f"e{i % 40}") for i in range(200)]
    a_df = spark.createDataFrame(anchors, "k string, at int, name string")
    e_df = spark.createDataFrame(events, "k string, et int, ev string")
    for direction in ("backward", "forward"):
        for inclusive in (True, False):
            got = asof_join(a_df, e_df, ["k"], "at", "et", direction, inclusive) \
                .select("k", "at", "name", "et", "ev").collect()
            assert sorted(map(tuple, got), key=str) == _brute_asof(anchors, events, direction, inclusive)


def test_deduplicate_random_cases(spark):
    import random

    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    for keep in ("first", "last"):
        got = sorted(map(tuple, deduplicate(df.repartition(5), ["k"], ["t"], keep=keep).collect()), key=str)
        assert got == _brute_survivor(rows, keep)
