"""Hard negatives against brute force, over small made-up vectors."""

import numpy as np
import pytest

from cohortkit.llm.negatives import NormIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, anchors, positives=5, negatives=5, low=80):
    usable = {i: (tuple(int(np.floor(256 * x)) for x in v), label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in anchors:
        if a not in usable:
            continue
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in usable.items() if i != a and len(v) == len(vector))
        same = [(-s, i) for s, i in scored if usable[i][1] == label][:positives]
        for top, p in same:
            hard = [(-s, i) for s, i in scored if usable[i][1] != label and low * top <= -100 * s <= 100 * top][:negatives]
            out |= {(a, p, rank, i, top, s) for rank, (s, i) in enumerate(hard, 1)}
    return out


def mined(spark, rows, anchors, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(df, df.where(df.vec_id.isin(anchors)), **options).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_negatives_match_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] * (1 - spread) + rng.normal(size=20) * spread).tolist(), int(rng.integers(3)), "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3, "copy") for i in range(60)]
    rows += [(500, None, 1, None), (501, [float("nan")] * 20, 1, ""), (502, rows[0][1], None, ""), (503, [None] * 20, 0, ""),
             (None, rows[0][1], 0, ""), (504, [0.0] * 20, 0, ""), (505, [], 1, ""), (506, [], 2, ""), (507, [], 1, ""),
             (508, [1.0, 2.0], 1, ""), (509, [-1.0, -2.0], 1, "")]
    anchors = [*range(0, 400, 25), 407, 500, 501, 504, 505, 508]
    want = brute_force(rows, anchors)
    assert want and mined(spark, rows, anchors, shard_rows=100) == want
    assert mined(spark, rows, anchors, shard_rows=10_000) == want


def test_nothing_to_mine(spark):
    assert mined(spark, [], [1]) == set()
    assert mined(spark, [(1, [1.0], 0, "")], [1]) == set()
    assert mined(spark, [(1, [1.0], 0, ""), (2, [1.0], 0, "")], [1]) == set()


def test_index_leaves_out_only_what_cannot_matter():
    rng = np.random.default_rng(4)
    # Most of the energy lies in a few dimensions, as after a principal component analysis.
    vectors = (rng.normal(size=(500, 70)) * 1000 / np.arange(1, 71)).astype(np.int64)
    index, asked = NormIndex(vectors), vectors[::50]
    exact = asked @ vectors.T
    for least in (exact.max(1) // 2, np.zeros(10, np.int64), exact.min(1), np.full(10, np.iinfo(np.int64).min)):
        got = sorted(zip(*(x.tolist() for x in index.pairs(asked, least))))
        assert got == [(i, j, exact[i, j]) for i in range(10) for j in range(500) if exact[i, j] >= least[i]]
    huge = vectors * 2**20
    query, row, score = NormIndex(huge).pairs(huge[:1], np.array([2**50]))
    assert all(int(s) == sum(int(a) * int(b) for a, b in zip(huge[0], huge[r])) for r, s in zip(row, score)) and len(row)
