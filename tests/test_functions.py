"""Column helpers against plain-Python versions on many seeded random cases, in one Spark job each."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortkit.functions.numeric import mean_half_up, ratio_half_up, truncated_percent, whole_ratio_half_up
from cohortkit.functions.text import after_first, before_first, left_signed, through_first


def half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_ratios_match_decimal_arithmetic(spark):
    rng = random.Random(7)
    cases = [(rng.randrange(0, 10 ** rng.randrange(1, 9)), rng.randrange(0, 10 ** rng.randrange(1, 9)))
             for _ in range(2000)] + [(1, 8), (5, 200), (41, 1000), (0, 0), (7, 0), (205, 1000)]
    df = spark.createDataFrame(cases, "n long, d long")
    out = df.select("n", "d", ratio_half_up("n", "d", 2).alias("r2"),
                    ratio_half_up("n", "d", 1, factor=100, precision=20).alias("pct1"),
                    whole_ratio_half_up("n", "d").alias("pct0"),
                    truncated_percent("n", "d").alias("trunc")).collect()
    for r in out:
        if r.d == 0:
            assert r.r2 is None and r.pct1 is None and r.pct0 is None and r.trunc is None
            continue
        exact = Decimal(r.n) / Decimal(r.d)
        assert r.r2 == half_up(exact, 2), r
        assert r.pct1 == half_up(exact * 100, 1), r
        assert r.pct0 == int(half_up(exact * 100, 0)), r
        assert r.trunc == (r.n * 100) // r.d, r


def test_mean_half_up_matches_decimal(spark):
    rng = random.Random(11)
    cases = [(rng.randrange(-10 ** 7, 10 ** 7), rng.randrange(0, 5000)) for _ in range(2000)]
    cases += [(205, 2), (-205, 2), (1025, 1000), (0, 0), (5, 10)]
    out = (spark.createDataFrame(cases, "t long, n long")
           .select("t", "n", mean_half_up("t", "n", scale=2, precision=12).alias("m")).collect())
    for r in out:
        if r.n == 0:
            assert r.m is None
            continue
        exact = Decimal(r.t) / Decimal(100) / Decimal(r.n)
        assert r.m == half_up(exact, 2), r


def test_text_slicing_matches_python(spark):
    rng = random.Random(3)
    alphabet = "ab:.é "
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 8))) for _ in range(500)] + [None]
    out = (spark.createDataFrame([(t,) for t in texts], "s string")
           .select("s", before_first("s", ":").alias("b"), after_first("s", ":", "None").alias("a"),
                   through_first("s", ".", "").alias("t"),
                   left_signed("s", F.instr("s", ":") - 1).alias("l")).collect())
    for r in out:
        s = r.s
        if s is None:
            assert (r.b, r.a, r.t, r.l) == (None, "None", None, None)
            continue
        i = s.find(":")
        assert r.b == (s[:i] if i >= 0 else s)
        assert r.a == (s[i + 1:] if i >= 0 else "None")
        j = s.find(".")
        assert r.t == (s[:j + 1] if j >= 0 else "")
        assert r.l == (s[:i] if i >= 0 else s[:max(len(s) - 1, 0)])
