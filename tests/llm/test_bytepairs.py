"""Byte-pair encoding against tiktoken, and back."""

import base64
import os
import random

import pytest
import tiktoken

from cohortkit.llm import bytepairs
from cohortkit.llm.bytepairs import PATTERN, BytePairs, decode_ids, encode_texts, merge_pairs


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def odd_texts():
    """Made-up texts that mix scripts, controls, spaces and long runs."""
    rng = random.Random(7)
    signs = "abcdeéü中🙂 \n\t'sSTt12  ½Ⅷ́aaaa\x00‍　"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(3000)]
    return [*texts, "", "<|endoftext|>", "a" * 20_000, " " * 5000 + "x", "ab" * 9000, "".join(rng.choice("abcdefgh") for _ in range(30_000))]


def test_ids_equal_the_reference(spark, ranks, reference):
    texts = [*odd_texts(), None]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a.b` string")
    done = decode_ids(encode_texts(df, ranks), ranks)
    assert done.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    for r in done.collect():
        assert r.ids == reference.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()


def test_names_that_clash_and_empty_tables(spark, ranks):
    df = spark.createDataFrame([("hello there", 7), (None, None)], "ids string, given int")
    assert [r.ids for r in decode_ids(encode_texts(df, ranks, text_col="ids"), ranks, name="given").collect()][1] == []
    assert encode_texts(df.limit(0), ranks, text_col="ids").count() == 0


def test_the_lowest_rank_merges_first_and_the_leftmost_of_equals():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"aa": 256, b"aaa": 257}
    assert merge_pairs(b"aaab", ranks) == [257, ord("b")]
    assert merge_pairs(b"aaaaa", ranks) == [256, 257]
    assert merge_pairs(b"", ranks) == [] and merge_pairs(b"a", ranks) == [97]


def test_a_full_memory_changes_nothing(monkeypatch, ranks, reference):
    monkeypatch.setattr(bytepairs, "MOST_KEPT", 5)
    encoder = BytePairs(ranks)
    for text in odd_texts()[:500]:
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)
        assert len(encoder) <= 5
