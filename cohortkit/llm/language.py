"""Language identification with a sparse linear model over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LONGEST = 3
BLOCK = 1 << 20
# Shares of n-grams are small numbers; this puts them on the scale that the learning rate expects.
SCALE = 30.0
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return next(filter(str.isalpha, text), None) is not None


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """The buckets of the one to three character n-grams of the whole lower-case text, in blocks."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    for at in range(0, len(points), BLOCK):
        part = points[at:at + BLOCK + LONGEST - 1]
        hashed = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, LONGEST + 1):
            # Products wrap around at 32 bits; the top bits name the bucket.
            hashed = hashed[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:]
            yield (((hashed + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(17))[:BLOCK]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-gram buckets and how often each occurs."""
    return np.unique(np.concatenate([*ngram_slots(text), np.zeros(0, np.uint32)]), return_counts=True)


@dataclass
class LanguageModel:
    """``weights`` (n-gram bucket by language, times the bucket's inverse document frequency) and the
    temperature that calibrates scores."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        logits, n = np.zeros(len(self.languages)), 0
        for slots in ngram_slots(text):
            logits += self.weights.take(slots, axis=0).sum(0, dtype=np.float64)
            n += len(slots)
        p = _softmax(logits * SCALE / n / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language_model(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 4, alpha: float = 1.0,
                       beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, seed: int = 0) -> LanguageModel:
    """Fit on ``(language, n-gram buckets, their counts)`` triples.

    Multinomial logistic regression on TF-IDF vectors, learnt example by example with the
    follow-the-regularised-leader rule and an elastic-net penalty, which leaves most weights at zero. One
    example in five is kept back to choose the temperature. Without examples the model knows no language.
    """
    if not examples:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0)
    languages = sorted({e[0] for e in examples})
    seen = np.ones(BUCKETS)
    for _, slots, _ in examples:
        seen[slots] += 1
    idf = np.log((len(examples) + 1) / seen) + 1
    rows = [(languages.index(language), slots, counts) for language, slots, counts in examples]
    kept_back, rows = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows

    def tf_idf(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # Worked out at each use: kept for all examples, these would take far more memory than the counts.
        return SCALE * counts / counts.sum() * idf[slots]

    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            y, slots, counts = rows[i]
            x = tf_idf(slots, counts)
            zs, ns = z[slots], n[slots]
            w = weights(zs, ns)
            error = _softmax(x @ w)
            error[y] -= 1
            gradient = x[:, None] * error
            grown = ns + gradient**2
            z[slots] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[slots] = grown
    w = weights(z, n)
    logits = np.array([tf_idf(slots, counts) @ w[slots] for _, slots, counts in kept_back]).reshape(-1, len(languages))
    truth = [y for y, _, _ in kept_back]

    def surprise(temperature: float) -> float:
        p = _softmax(logits / temperature)[np.arange(len(truth)), truth]
        return float(-np.log(np.maximum(p, 1e-12)).sum())

    best = min(np.geomspace(0.05, 5, 60), key=surprise)
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), float(best))


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         most_per_language: int = 1500) -> LanguageModel:
    """Fit on ``labelled`` rows: about ``most_per_language`` of each language, chosen by a hash of their
    text; counts of n-grams, not texts, reach the driver. Rows without language or letters are left out."""
    from cohortkit.llm.sampling import sample_per_label

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sample_per_label(rows, "lang", "text", most_per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, slots, counts = [], [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if has_letter(text):
                    used, often = ngram_counts(text)
                    langs.append(lang)
                    slots.append(used.astype("<u2").tobytes())
                    counts.append(often.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(slots, pa.binary()),
                                              pa.array(counts, pa.binary())], ["lang", "slots", "counts"])

    found = chosen.mapInArrow(counted, "lang string, slots binary, counts binary").toArrow()
    order = pc.sort_indices(found, [(name, "ascending") for name in found.column_names]).to_pylist()
    langs, slots, counts = found.columns
    # The examples are views of the table's memory, not copies.
    return fit_language_model([(langs[i].as_py(), np.frombuffer(slots[i].as_buffer(), "<u2"),
                                np.frombuffer(counts[i].as_buffer(), "<u4")) for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "lang_pred",
                       score: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    Null texts and texts without a letter get ``und`` and 0. The columns ``name`` and ``score`` replace
    any that have those names; all rows and other columns are kept as they are.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({name: F.col("_found.lang"), score: F.col("_found.score")}).drop("_found")
