"""Document quality rules whose cutoffs bound how many good documents they reject."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import run_folder

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8
STATS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts"]
# Each rule's share of a document that looks bad: what is counted, and out of what.
RULES = {"symbols": ("n_symbols", "word_chars"), "repeated lines": ("n_dup_lines", "n_lines"),
         "repeated words": ("n_repeat_words", "n_words"), "capitals": ("n_capitals", "word_chars"),
         "exclamation marks": ("n_shouts", "word_chars")}
STEPS = 1000


def text_stats(text: str | None) -> list[int]:
    """The counts named by ``STATS`` over a whole text; all zero for a null one.

    Words are runs of anything but ASCII white space. ``n_lines`` are lines with a word,
    ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words inside any run of eight
    that occurs at least twice.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    spaces = sum(int(seen[c]) for c in SPACES)
    return [len(words), len(text) - spaces, sum(int(seen[c]) for c in SYMBOLS), len(lines), len(lines) - len(set(lines)),
            _repeated_words(words), int(seen[65:91].sum()), int(seen[33])]


def _repeated_words(words: list[bytes]) -> int:
    if len(words) <= WINDOW:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    runs, factor = np.zeros(count, np.uint64), 1
    for i in range(WINDOW):
        runs += hashed[i:i + count] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(runs, twice))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def document_stats(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of :func:`text_stats` for every row."""
    fields = [docs.schema[c] for c in keep]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_stats(t) for t in batch.column(len(keep)).to_pylist()], np.int64).reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *[pa.array(rows[:, i]) for i in range(len(STATS))]],
                                             [*keep, *STATS])

    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"{s} long" for s in STATS])
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(count, kinds)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials; for ``k`` up to ``n * p``."""
    if k > n * p:
        return 1.0
    term = total = 1.0
    for j in range(k, 0, -1):
        term *= j * (1 - p) / ((n - j + 1) * p)
        total += term
        if term < total * 1e-17:
            break
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    return min(1.0, total * math.exp(log))


def cutoff(good: dict[int, int], bad: dict[int, int], risk: float, chance: float) -> int | None:
    """The step above which a rule rejects, or None if no cutoff is proven safe and worth its cost.

    ``good`` and ``bad`` count labelled documents by step. A cutoff is safe if, were more than ``risk`` of
    all good documents above it, so few of the observed ones would lie there with at most ``chance``
    probability. Cutoffs are tried from the highest down, so the first failure ends the search without a
    correction for their number. Of the safe ones, the rule takes the highest of those with the largest
    surplus of bad documents over good ones above it.
    """
    n, good_above, bad_above, best, most = sum(good.values()), 0, 0, None, 0
    for step in range(STEPS, -1, -1):
        if binomial_tail(good_above, n, risk) > chance:
            break
        if bad_above - good_above > most:
            best, most = step, bad_above - good_above
        good_above += good.get(step, 0)
        bad_above += bad.get(step, 0)
    return best


def _step_of(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.lit(STEPS), F.floor(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1)))).cast("int")


def quality_verdicts(docs: DataFrame, labels: DataFrame, base_failed: Column, stratum: str = "lang",
                     id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", risk: float = 0.05,
                     chance: float = 0.05) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``.

    ``base_failed`` is a condition on the columns of ``STATS``; documents that meet it are not kept.
    The others are judged by ``RULES``. Among labelled documents that pass the base, good ones (label 1)
    decide each rule's cutoff in each stratum, such that with a confidence of ``1 - chance`` for all rules
    and strata together, the rules reject at most ``risk`` of any stratum's good documents: both are
    shared out equally among the rules, and ``chance`` among the strata too. Where labels are too few to
    prove a cutoff, the rule rejects nothing.

    Null texts count as empty, a null stratum is one of its own, rows with null or repeated ids are all
    judged, and a document with several labels counts once for each. An empty table gives no rows.
    Strata must be few: their cutoffs pass through the driver.
    """
    spark, path = docs.sparkSession, f"{run_folder(docs.sparkSession, 'quality')}/stats"
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum).alias("stratum"), F.col(text_col).alias("text"))
    document_stats(rows, ["id", "stratum"]).withColumn("base_failed", base_failed).write.parquet(path)
    stats = spark.read.parquet(path)
    judged = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    steps = F.explode(F.create_map(*[x for rule in RULES for x in (F.lit(rule), _step_of(rule))])).alias("rule", "step")
    counted = (stats.where(~F.col("base_failed")).join(judged, "id").select("stratum", "label", steps)
               .groupBy("stratum", "rule", "label", "step").count().collect())
    found: dict[tuple, tuple[dict[int, int], dict[int, int]]] = {}
    for r in counted:
        found.setdefault((r["stratum"], r["rule"]), ({}, {}))[r["label"]][r["step"]] = r["count"]
    rejected = F.lit(False)
    for (group, rule), (bad, good) in sorted(found.items(), key=str):
        step = cutoff(good, bad, risk / len(RULES), chance / len(found))
        if step is not None:
            rejected |= F.col("stratum").eqNullSafe(F.lit(group)) & (_step_of(rule) > step)
    return stats.withColumn("kept", ~F.col("base_failed") & ~rejected).withColumnsRenamed({"id": id_col, "stratum": stratum})
