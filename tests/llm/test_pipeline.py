"""Steps from raw documents to training sequences, over small made-up texts."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, keep_known_languages


def test_documents_of_uncertain_language_stay(spark):
    rng = random.Random(6)
    alphabets = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop"}
    rows = [(i, lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(20)))
            for lang, letters in alphabets.items() for i in range(40)]
    rows += [(1000, "aa", "abcd efgh ijkl mnop"), (1001, None, "qq"), (1002, "cc", "12 - 34"), (1003, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id >= 1000").collect()) == [1000, 1001]
    assert kept.count() == 162


def test_cuts_take_whole_characters_and_no_others(spark):
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=250))
    # Made-up texts. The letters beside the passage share a byte with their counterparts, so the repeat begins and
    # ends inside them; the replacement characters stand in the texts themselves.
    texts = ["x\u00e9" + passage + "\u00e81", "y\u00a9" + passage + "\u00ea2\ufffd", "a\ufffdb", "short"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: ("x1", 2), 1: ("y2\ufffd", 3), 2: ("a\ufffdb", 3), 3: ("short", 5)}


@pytest.mark.parametrize("labelled", [True, False])
def test_run_packs_what_each_stage_keeps(spark, labelled):
    """Made-up documents in two languages with a copy, a repeated passage, and texts without words."""
    import random
    import tempfile

    from cohortkit.llm.packing import pack
    from cohortkit.llm.queries import default_tokenizer

    rng = random.Random(2)
    words = {"en": "the of and house water under river stone winter morning".split(),
             "de": "der und ist über schön wasser straße nacht größe hören".split()}
    passage = " ".join(f"{rng.choice(words['en'])}{i}" for i in range(60))
    texts = [(lang, " ".join(f"{rng.choice(w)} {rng.randrange(10**6)}" for _ in range(40))) for lang, w in words.items() for _ in range(30)]
    texts[5] = ("en", f"{texts[5][1]} {passage}")
    texts[6] = ("en", f"{texts[6][1]} {passage}")
    texts += [texts[3], ("en", "12 34"), ("de", None), ("de", "")]
    rows = [(i, t, lang if labelled else None, f"s{i % 2}", len(t or "")) for i, (lang, t) in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    # Every document with words but the copy is there, unless its random number of copies is 0.
    assert kept <= set(range(60)) | (set() if labelled else {61, 62}) and len(kept) > 25
    named = dict(corpus_pipeline.STAGES)
    first = named["language"](spark, docs, folder)
    assert {r.doc_id for r in first.collect()} == (set(range(61)) if labelled else set(range(64)))
    mixed = named["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns
    pieces = named["packing"](spark, mixed, folder)
    assert pieces.columns == pack(docs, default_tokenizer()).columns
    assert pieces.where("start = 0").count() == mixed.count()
