"""Removed repeats against a brute-force version over small made-up texts."""

import random
from collections import Counter

import pytest

from cohortkit.llm.repeats import remove_repeats


def plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(r, gone) if not g), bytes([0, *gone]).count(b"\0\1")))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [prose(rng.randint(25, 90)) for _ in range(6)]
    texts = [None, "", "short", "a" * 150, "a" * 700, "ab" * 400, "xyz " * 60, shared[0], shared[0]]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            cut = rng.randint(0, len(s) // 2)
            parts += [s[cut:cut + rng.randint(120, 400)], prose(rng.randint(0, 40))]
        texts.append("".join(parts))
    near = prose(200)
    for _ in range(12):
        at = rng.randrange(len(near))
        texts.append(near[:at] + "#" + near[at + 1:])
    return texts


@pytest.mark.parametrize("seed,length,crowd", [(1, 200, 4000), (2, 200, 2), (3, 131, 4000)])
def test_matches_brute_force(spark, seed, length, crowd):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeats(docs, length, crowd=crowd).collect()}
    want = dict(enumerate(plain(texts, length)))
    assert any(n for _, n in want.values())
    assert got == want


def test_text_longer_than_a_block(spark):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefgh ") for _ in range(150_000))
    texts = [long, "start" + long[65_400:65_700] + "end", long[131_000:131_199]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (len(r.kept), r.n_spans) for r in remove_repeats(docs).collect()}
    assert got == {0: (149_700, 1), 1: (8, 1), 2: (199, 0)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
