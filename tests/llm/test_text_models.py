"""Trained text operators: held-out accuracy and odd rows, over small made-up texts."""

import random
import tracemalloc

import numpy as np

from cohortkit.llm.language import identify_languages, ngram_counts, train_language_model
from cohortkit.llm.pages import extract_main_text, fit_page_model, labelled_pages, read_page
from cohortkit.llm.quality import STATS, binomial_tail, cutoff, quality_verdicts, text_stats
from cohortkit.llm.sampling import sample_per_label
from cohortkit.llm.toxicity import read_words, score_toxicity, train_toxicity_model

ALPHABETS = {"aa": "abcdeio", "bb": "stuvwxyz", "cc": "éèçklmn"}


def prose(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, lang, prose(rng, letters, rng.randint(3, 40))) for lang, letters in ALPHABETS.items() for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = train_language_model(docs.where("doc_id >= 20"))
    odd = spark.createDataFrame([(None, None, None), (1, "aa", ""), (1, "aa", "12 - 34"), (2, None, "abc " * 50_000)], docs.schema)
    found = identify_languages(docs.where("doc_id < 20").union(odd).withColumn("lang_pred", docs.doc_id), model).collect()
    held_out, others = found[:60], found[60:]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 59
    assert all(0 <= r.lang_score <= 1 for r in found)
    assert [r.lang_pred for r in others] == ["und", "und", "und", "aa"]
    empty = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def test_language_training_holds_little_more_than_the_counts(spark):
    """The counts of long texts are read where they lie, without copies in wider numbers."""
    rng = random.Random(5)
    rows = [(lang, "".join(chr(rng.randrange(start, start + 3000)) for _ in range(15_000)))
            for lang, start in (("aa", 0x4E00), ("bb", 0x6000)) for _ in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts = sum(6 * len(ngram_counts(text)[0]) for _, text in rows)
    tracemalloc.start()
    try:
        model = train_language_model(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["aa", "bb"]
    assert most < 2 * counts, (most, counts)


def test_toxicity(spark):
    rng = random.Random(2)
    bad = ["vilest", "rotten", "dreck"]  # made-up stand-ins for toxic words
    rows = []
    for i in range(500):
        words = prose(rng, "abcdefghio", 60).split()
        if toxic := i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs, docs.where("doc_id >= 100"))
    odd = spark.createDataFrame([(None, None, None), (1, "", 0), (2, "é", None)], docs.schema)
    found = score_toxicity(docs.where("doc_id < 100").union(odd), model).collect()
    right = sum((r.toxicity >= 0.3) == bool(r.toxic) for r in found[:100])
    assert right >= 97 and all(0 <= r.toxicity <= 1 for r in found)
    assert all(r.toxicity < 0.3 for r in score_toxicity(docs, train_toxicity_model(docs, docs.limit(0))).collect())


def test_toxicity_learns_from_every_labelled_text(spark):
    """A rare toxic word among thousands of texts counts as well; several shards are fitted."""
    rng = random.Random(4)
    rows = [(i, f"{prose(rng, 'abcdefghio', 8)} {'dreck' if i % 2 else ''}", i % 2) for i in range(6000)]
    # Made-up stand-ins for toxic words: each stands in six texts only.
    rows += [(6000 + i, f"{prose(rng, 'abcdefghio', 8)} vile{chr(107 + i % 15) * 6}", 1) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs, docs, shard_rows=2000)
    words = np.array([read_words(f"vile{chr(107 + i) * 6}")[0][0] for i in range(15)])
    assert all(model.embeddings[words[:, 0]].any(1))  # none was left out
    found = score_toxicity(docs.where("doc_id < 400"), model).collect()
    assert sum((r.toxicity >= 0.3) == bool(r.toxic) for r in found) >= 390


def test_samples_hold_one_of_equal_rows(spark):
    rows = [("x", "common")] * 5000 + [("x", str(i)) for i in range(50)] + [(None, "unmarked")]
    docs = spark.createDataFrame(rows, "label string, text string")
    assert sample_per_label(docs, "label", "text", 10_000).count() == 51
    assert sample_per_label(docs, "label", "text", 100).count() == 51
    assert 10 <= sample_per_label(docs, "label", "text", 25).count() <= 40


def plain_repeated(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)})


def test_text_stats():
    rng = random.Random(3)
    words = [rng.choice("abc") for _ in range(300)]
    assert text_stats(" ".join(words))[STATS.index("n_repeat_words")] == plain_repeated(words)
    assert text_stats(None) == text_stats("") == [0] * len(STATS)
    assert text_stats("Éa #b\u00a0c\nx\n\nx\n \n \nx!") == [5, 10, 1, 4, 1, 0, 0, 1]


def test_cutoffs_keep_the_promised_risk():
    # 300 good documents and none above the cutoff: 0.98 ** 300 is the chance to see that at 2 % risk.
    assert abs(binomial_tail(0, 300, 0.02) - 0.98**300) < 1e-12
    assert abs(binomial_tail(3, 50, 0.1) - 0.2502939) < 1e-6
    assert cutoff({0: 300}, {900: 5}, 0.02, 0.05) == 899
    assert cutoff({0: 100}, {900: 5}, 0.02, 0.05) is None


def test_quality_verdicts(spark):
    rng = random.Random(4)
    rows = [(i, "en", prose(rng, "abcdefg", 40)) for i in range(900)]
    rows += [(i, "en", " ".join(w + "###" for w in prose(rng, "abcdefg", 40).split())) for i in range(900, 1000)]
    rows += [(None, None, None), (5, "en", "short"), (2000, "xx", prose(rng, "abc#", 40))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as kept")
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(1000)], "doc_id long, quality int")
    from pyspark.sql import functions as F
    found = quality_verdicts(docs, labels, F.col("n_words") < 20).collect()
    assert len(found) == len(rows)
    assert {r.kept for r in found if r.doc_id is not None and 900 <= r.doc_id < 1000} == {False}
    assert all(r.kept for r in found if r.doc_id is not None and r.doc_id < 900 and r.n_words >= 20)
    assert [r.kept for r in found if r.doc_id in (None, 2000)] == [False, True]


def test_pages(spark):
    model = fit_page_model(labelled_pages())
    for html in labelled_pages(60, seed=5):
        page = read_page(html, marked=True)
        belief = model.marginals(page)
        assert all((belief[i] > 0.5) == page.marks[i] for i, t in page.pieces if i >= 0 and t.strip())
    # Made-up pages for the test.
    pages = ["""<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>
             <p>One<b>two</b> three<br>four<p>five &lt;x&gt;</p><script>var p="</p>";</script>
             <div class="comments"><p>Nice!</p></div></article><footer>End</footer></body></html>""",
             None, "", "<nav>only a menu</nav>", "<article>" + "<p>x</p>" * 5000 + "</article>", "<<p <a"]
    got = [r.text for r in extract_main_text(spark.createDataFrame([(h, 1) for h in pages], "html string, text int"), model).collect()]
    assert got[:4] == ["A & B Onetwo three four five <x>", "", "", ""]
    assert got[4] == " ".join("x" * 5000)


def test_odd_markup_does_not_stop_a_page():
    model = fit_page_model(labelled_pages(60))
    # Made-up pages for the test.
    for odd in ['<script data-main="js/main" src="require.js"></script>', '<p data-cohortkit-main="no"></p>', "<![x]>", "<![>",
                "<![ 1 ]>", "<![endif]-->", "<![CDATA[x]]>", "<i title='&#" + "9" * 5000 + ";'></i>"]:
        assert model.main_text(f"<body>{odd}<article><p>One</p><p>two</p></article></body>") == "One two", odd
    assert model.main_text("<article>One <math><![CDATA[a > b]]></math> &#0000000065;<![x") == "One a > b A"


def test_head_without_end_tag():
    model = fit_page_model(labelled_pages(60))
    # Made-up pages for the test.
    head = "<html><head>\n<meta charset=utf-8><title>T <b>t</b></title><style>p{}</style><noscript><img src=x></noscript><script>1</script>"
    for start in ["<body>", "\n<body class=x>", "<head><body>", "<div>", "<a></a>", "<img src=x>", "</head><body>", ""]:
        assert model.main_text(f"{head}{start}<article><p>One<p>two</article>") == "One two", start
    assert read_page(head + "One").pieces[-1] == (1, "One")


def test_articles_without_a_telling_wrapper():
    model = fit_page_model(labelled_pages())
    article = "<h1>Title</h1><p>" + "One long sentence of the article. " * 6 + "</p><ul><li>First</li><li>Second</li></ul><p>The end.</p>"
    text = "Title " + "One long sentence of the article. " * 6 + "First Second The end."
    # Made-up page parts for the test.
    menu = "<nav><ul><li><a>Home</a><li><a>About us</a></ul></nav>"
    others = '<div class="comments"><p>' + "A reader says so. " * 4 + '</p></div><div class="ads"><p>Buy now!</p></div><footer>Imprint</footer>'
    for start, end in [("", ""), ("<div>", "</div>"), ("<section>", "</section>"), ("<table><tr><td>", "</td></tr></table>"),
                       ('<div class="container">', "</div>"), ("<div><div>", "</div></div>"), ("<article>", "</article>"), ("<center>", "</center>")]:
        assert model.main_text(f"<html><body>{menu}{start}{article}{end}{others}</body></html>") == text, start
        assert model.main_text(start + article + end) == text, start
    assert model.main_text(f"<html><body>{menu}{others}</body></html>") == ""


def test_broken_markup_takes_linear_time():
    import time

    model = fit_page_model(labelled_pages(60))
    # Made-up pages for the test.
    for part in ["<b></i>", "<!--", "<i><p><b></i>", "<b><p>", "</div>", "<div>", "<a <b"]:
        begun = time.process_time()
        assert model.main_text("<article><p>One</p></article>" + part * 20_000).startswith("One")
        assert time.process_time() - begun < 5, part
    assert model.main_text("<article>One<!-- never closed <p>two") == "One"
    assert model.main_text("<article>One<!--> two<!-- x --!> three") == "One two three"
