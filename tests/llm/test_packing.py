"""Packed sequences are cut back into the documents they came from."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortkit.llm.encoding import encoder
from cohortkit.llm.packing import pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(VOCABULARY)


def test_encoder_matches_tokenizers(plain):
    texts = ["", " ", "a  b", "a   b \n\n c", "it's 12 o'clock\t", "né à Paris", "x<|endoftext|>y", "漢字 🙂", "\n \n"]
    for t in texts:
        assert np.frombuffer(encoder(VOCABULARY).encode(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids


def test_round_trip(spark, plain):
    rows = [(1, "short"), (2, None), (3, ""), (4, "word and more " * 300), (None, "no id"), (1, "short"), (5, "é" * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as length", "'x' as ids").repartition(3)
    pieces = pack(docs, VOCABULARY, length=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, ids))
    lengths = []
    for _, parts in sorted(sequences.items()):
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        lengths.append(sum(n for _, n in parts))
    assert sorted(sequences) == list(range(len(sequences)))
    assert set(lengths[:-1]) == {64} and 0 < lengths[-1] <= 64
    for doc_id, text in rows:
        if doc_id == 1:  # a repeated row: both are packed
            continue
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for _, ids in sorted(texts[doc_id]) for i in ids] == want
    assert sum(len(ids) for _, ids in texts[1]) == 2 * (len(plain.encode("short").ids) + 1)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
