"""The exact seeded sampler and the staged archive it feeds."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.operators.sampling import exact_count, sample_exact
from cohortkit.plans import articles as article_jobs
from cohortkit.sources.tables import read_table

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_exact_count_rounds_half_up():
    assert exact_count(10, 0.25) == 3  # 2.5 rounds up
    assert exact_count(1212, 0.2) == 242
    assert exact_count(0, 0.2) == 0
    assert exact_count(7, 1.0) == 7


def test_sample_is_exact_stable_and_a_sub_bag(spark):
    # Small made-up rows: repeats, NULLs in different positions, and one row repeated many times.
    rows = [("a", None), (None, "a"), ("a", None), ("b", "x")] + [("hot", "h")] * 500 + \
           [(f"k{i}", str(i % 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    for fraction in (0.0, 0.2, 0.5, 1.0):
        want = exact_count(len(rows), fraction)
        one = sample_exact(df, fraction, seed=42, bucket_bits=4, key_col="key")
        got = one.collect()
        assert len(got) == want
        keys = [r["key"] for r in got]
        assert len(set(keys)) == len(keys) and all(UUID.match(k) for k in keys)
        picked = Counter((r["c1"], r["c2"]) for r in got)
        assert not picked - Counter(rows)  # no row used more often than it occurs
        again = sample_exact(df.repartition(7), fraction, seed=42, bucket_bits=4, key_col="key")
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))
    other = sample_exact(df, 0.2, seed=7, key_col="key").select("key").collect()
    assert {r[0] for r in other} != {r["key"] for r in sample_exact(df, 0.2, seed=42, key_col="key").collect()}


def test_stage_articles_job(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = read_table(spark, root, "news_feed")
    n = raw.count()
    first = article_jobs.stage_articles(spark, root)
    rows = first.collect()
    assert len(rows) == exact_count(n, 0.2)
    assert first.columns == ["article_key", "category", "headline", "short_description", "release_date",
                             "keywords"]
    assert len({r.article_key for r in rows}) == len(rows)
    # Every staged row is a raw row (NULLs and empty text kept apart by the CSV round trip).
    staged = Counter((r.category, r.headline, r.short_description, r.release_date, r.keywords) for r in rows)
    source = Counter(tuple(r) for r in raw.select("category", "headline", "short_description",
                                                  F.col("date"), "keywords").collect())
    assert not staged - source
    second = article_jobs.stage_articles(spark, root).collect()
    assert sorted(map(tuple, second)) == sorted(map(tuple, rows))
