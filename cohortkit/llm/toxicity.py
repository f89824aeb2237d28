"""Toxicity scores from a small convolutional network over words."""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import run_folder

BITS = 18
BUCKETS = 1 << BITS
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
REMEMBERED = 400_000
DECISION = 0.3
# Common function words by which a text's language is told for the thresholds.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on are with as be at this from or an by not",
    "fr": "le la les des est une dans que qui pour pas sur avec du au il elle et ce ne",
    "de": "der die das und ist nicht von zu den mit dem ein eine auf für sich als auch es im",
    "es": "el los las una por con para del se al como más pero su lo y es en que no",
}
GROUPS = ["other", *FUNCTION_WORDS]


class Words(dict):
    """Packs what the network sees of a word: the hashes of the whole word and of its first five
    letters, and the languages that use it as a function word."""

    def __missing__(self, word: str) -> int:
        plain = word.strip(".,;:!?\"'()[]|*#$%&<>-_").lower() or word
        raw = plain.encode()
        packed = (zlib.crc32(raw) % BUCKETS) | (zlib.crc32(plain[:5].encode(), 7) % BUCKETS) << BITS
        packed |= _LANGUAGES_OF.get(plain, 0) << 2 * BITS
        if len(self) < REMEMBERED:
            self[word] = packed
        return packed


_LANGUAGES_OF: dict[str, int] = {}
for _i, _lang in enumerate(GROUPS[1:], 1):
    for _word in FUNCTION_WORDS[_lang].split():
        _LANGUAGES_OF[_word] = _LANGUAGES_OF.get(_word, 0) | 1 << _i
_words = Words()


def read_words(text: str | None) -> tuple[np.ndarray, int]:
    """The two embedding rows of each word of the whole text, and the text's language group."""
    parts = (text or "").split()
    packed = np.fromiter(map(_words.__getitem__, parts), dtype=np.int64, count=len(parts))
    rows = np.stack([packed % BUCKETS, (packed >> BITS) % BUCKETS + BUCKETS], axis=1)
    flags = np.bincount(packed >> 2 * BITS, minlength=1 << len(GROUPS))
    votes = [int(flags[1 << i:].reshape(-1, 1 << i)[::2].sum()) for i in range(1, len(GROUPS))]
    return rows, 1 + int(np.argmax(votes)) if any(votes) else 0


@dataclass
class ToxicityModel:
    """Embeddings, one filter bank for each width, output weights, and each language group's threshold
    and slope, which map its best cut on the network's output to a score of 0.3."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    bias: float
    thresholds: np.ndarray
    slope: float = 1.0

    def responses(self, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Blocks of each width's filter responses: index of the width, first word, responses."""
        most, every = max(WIDTHS), np.concatenate([m for f in self.filters for m in f], axis=1)
        for start in range(0, max(1, len(rows)), 1 << 15):
            part = rows[start:start + (1 << 15) + most - 1]
            words = self.embeddings[part[:, 0]] + self.embeddings[part[:, 1]]
            if len(words) < most:
                words = np.concatenate([words, np.zeros((most - len(words), SIZE), np.float32)])
            product, at = words @ every, 0
            for k, width in enumerate(WIDTHS):
                seen = len(words) - width + 1
                response = product[:seen, at:at + FILTERS]
                for j in range(1, width):
                    response = response + product[j:j + seen, at + j * FILTERS:at + (j + 1) * FILTERS]
                at += width * FILTERS
                yield k, start, response

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the text, and where it lies."""
        best, at = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32), np.zeros((len(WIDTHS), FILTERS), np.int64)
        for k, start, response in self.responses(rows):
            top = response.argmax(0)
            value = response[top, np.arange(FILTERS)]
            better = value > best[k]
            best[k][better], at[k][better] = value[better], top[better] + start
        return best, at

    def logit(self, rows: np.ndarray) -> float:
        best = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
        for k, _, response in self.responses(rows):
            best[k] = np.maximum(best[k], response.max(0))
        return float(np.maximum(best + np.stack(self.biases), 0).ravel() @ self.out + self.bias)

    def score(self, text: str | None) -> float:
        rows, group = read_words(text)
        x = self.slope * (self.logit(rows) - self.thresholds[group]) + np.log(DECISION / (1 - DECISION))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _untrained(seed: int = 0) -> ToxicityModel:
    draw = np.random.default_rng(seed)
    return ToxicityModel(
        draw.normal(0, 0.1, (2 * BUCKETS, SIZE)).astype(np.float32),
        [draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], draw.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        -2.0, np.full(len(GROUPS), 3.0))


def _start_from_counts(model: ToxicityModel, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> None:
    """Let the first embedding value start as how much likelier a word is in toxic texts, shrunk for rare
    words, and one filter start by looking at it: few labelled texts then suffice."""
    model.embeddings[toxic + clean == 0] = 0
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    model.embeddings[:, 0] = odds * (toxic + clean) / (toxic + clean + 5) / 2
    model.filters[0][0][:, 0] = 0
    model.filters[0][0][0, 0] = 1
    model.out[0] = 2


def _weights(model: ToxicityModel) -> np.ndarray:
    """All weights but the thresholds, as rows of ``SIZE`` values; the embeddings come first."""
    rest = np.concatenate([*(f.ravel() for f in model.filters), *model.biases, model.out, [model.bias]])
    return np.concatenate([model.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(np.float32)


def _set_weights(model: ToxicityModel, weights: np.ndarray) -> None:
    model.embeddings, rest = weights[:2 * BUCKETS].copy(), weights[2 * BUCKETS:].ravel()
    for part in (*model.filters, *model.biases, model.out):
        part[...] = rest[:part.size].reshape(part.shape)
        rest = rest[part.size:]
    model.bias = float(rest[0])


def _fit(model: ToxicityModel, texts: list[str | None], y: np.ndarray, heavier: float, epochs: int = 4, rate: float = 0.01,
         seed: int = 0) -> None:
    """Adagrad steps over whole texts with labels 0 and 1; an error on a toxic text counts ``heavier`` times."""
    draw, read = np.random.default_rng(seed), [read_words(t)[0] for t in texts]
    squares = {"e": np.full(2 * BUCKETS, 1e-3, np.float32), "f": [np.full_like(f, 1e-3) for f in model.filters],
               "b": [np.full_like(b, 1e-3) for b in model.biases], "o": np.full_like(model.out, 1e-3), "c": 1e-3}
    for _ in range(epochs):
        for i in draw.permutation(len(y)):
            _step(model, read[i], y[i], heavier if y[i] else 1.0, squares, 5 * rate)


def _step(model: ToxicityModel, rows: np.ndarray, y: int, weight: float, squares: dict, rate: float) -> None:
    """One step down the gradient of the logistic loss; only the words that won a maximum change."""
    best, at = model.pooled(rows)
    hidden = np.maximum(best + np.stack(model.biases), 0)
    error = weight * (1 / (1 + np.exp(-np.clip(hidden.ravel() @ model.out + model.bias, -30, 30))) - y)
    down = (error * model.out).reshape(hidden.shape) * (hidden > 0)
    step = error * hidden.ravel()
    squares["o"] += step**2
    squares["c"] += error**2
    model.out -= rate * step / np.sqrt(squares["o"])
    model.bias -= rate * error / squares["c"] ** 0.5
    touched, changes = [], []
    for k, width in enumerate(WIDTHS):
        gradient = np.zeros_like(model.filters[k])
        for j in range(width):
            inside = (at[k] + j < len(rows)) & (down[k] != 0)
            words = rows[(at[k] + j)[inside]]
            if len(words):
                gradient[j][:, inside] = model.embeddings[words].sum(1).T * down[k][inside]
                change = (model.filters[k][j][:, inside] * down[k][inside]).T
                touched += [words[:, 0], words[:, 1]]
                changes += [change, change]
        squares["f"][k] += gradient**2
        squares["b"][k] += down[k] ** 2
        model.filters[k] -= rate * gradient / np.sqrt(squares["f"][k])
        model.biases[k] -= rate * down[k] / np.sqrt(squares["b"][k])
    if touched:
        slots, places = np.unique(np.concatenate(touched), return_inverse=True)
        summed = np.zeros((len(slots), SIZE), np.float32)
        np.add.at(summed, places, np.concatenate(changes))
        squares["e"][slots] += (summed**2).sum(1)
        model.embeddings[slots] -= rate * summed / np.sqrt(squares["e"][slots])[:, None]


def _best_cut(found: pd.DataFrame) -> float:
    """The cut with the largest F1, halfway to the next lower value. ``found`` counts texts by ``logit`` and label ``y``."""
    by = found.assign(hits=found["n"] * found["y"]).groupby("logit")[["n", "hits"]].sum().sort_index(ascending=False)
    values, hits = by.index.to_numpy(), by["hits"].cumsum().to_numpy()
    k = int((2 * hits / (by["n"].cumsum().to_numpy() + hits[-1])).argmax())
    return float((values[k] + (values[k + 1] if k + 1 < len(values) else values[k] - 1)) / 2)


def _probably_marked(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """``texts`` without most of those whose id is not in ``marked``, so that few of them are shuffled in vain.

    Ids are looked up by their hash in a map of 2**26 bits, which takes 8 MB however many there are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 26)) + 1
    bits = marked.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select("id", "text")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", shard_rows: int = 4000) -> ToxicityModel:
    """Train on the whole texts of all labelled documents: hashed word embeddings, filters one to three words wide,
    the largest response of each, and a logistic output.

    Word counts over all texts give the start. Shards of about ``shard_rows`` texts are then fitted side by side, and
    each weight moves by the mean of the changes that shards made to it. One text in five is kept back; on those, and
    on the rest where there are no toxic ones among them, each language group's threshold is set. Without labels of
    both kinds every score is low. What reaches the driver is bounded by the model's size, not by the texts.

    Rows without an id or a label are left out; null texts are empty ones; of several texts with one id the
    first in order counts.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "toxicity")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).dropna().distinct()
    texts = _probably_marked(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), marked).join(marked, "id")
    place = F.xxhash64("id")
    (texts.groupBy("id", "y").agg(F.min("text").alias("text"))
     .select("y", "text", place.alias("place"), (F.pmod(place, F.lit(5)) == 0).alias("back")).write.parquet(folder))
    rows, model = spark.read.parquet(folder), _untrained()
    fitted = rows.where(~F.col("back"))
    sizes = {r.y: r.n for r in fitted.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return model

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 2 * BUCKETS), np.int64)
        for part in parts:
            for text, y in zip(part["text"], part["y"], strict=True):
                seen[y, np.unique(read_words(text)[0])] += 1
        slots = np.flatnonzero(seen.any(0))
        yield pd.DataFrame({"slot": slots, "clean": seen[0, slots], "toxic": seen[1, slots]})

    counted = (fitted.select("text", "y").mapInPandas(count, "slot long, clean long, toxic long")
               .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    toxic, clean = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    toxic[counted["slot"]], clean[counted["slot"]] = counted["toxic"], counted["clean"]
    _start_from_counts(model, toxic, clean, sizes[1], sizes[0])
    start, heavier = spark.sparkContext.broadcast(model), min(8.0, sizes[0] / sizes[1])
    shards = max(1, round(sum(sizes.values()) / shard_rows))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part, own = part.sort_values("place"), copy.deepcopy(start.value)
        _fit(own, part["text"].to_list(), part["y"].to_numpy(), heavier)
        change = _weights(own) - _weights(start.value)
        slots = np.flatnonzero(change.any(1))
        return pd.DataFrame({"slot": slots} | {f"w{i}": change[slots, i] for i in range(SIZE)})

    columns = [f"w{i}" for i in range(SIZE)]
    changes = (fitted.groupBy(F.pmod(F.xxhash64("place"), F.lit(shards))).applyInPandas(fit, ", ".join(["slot long", *(f"{c} float" for c in columns)]))
               .groupBy("slot").agg(*[F.avg(c).alias(c) for c in columns]).toPandas())
    weights = _weights(model)
    weights[changes["slot"]] += changes[columns].to_numpy(np.float32)
    _set_weights(model, weights)
    trained = spark.sparkContext.broadcast(model)

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            read = [read_words(t) for t in part["text"]]
            yield pd.DataFrame({"y": part["y"], "back": part["back"], "language": [g for _, g in read],
                                "logit": [round(trained.value.logit(r), 2) for r, _ in read]})

    found = (rows.select("text", "y", "back").mapInPandas(judge, "y int, back boolean, language int, logit double")
             .groupBy("y", "back", "language", "logit").agg(F.count("*").alias("n")).toPandas())
    back = found[found["back"]]
    model.thresholds[:] = _best_cut(back if back["y"].any() else found)
    for g, own in back.groupby("language"):
        if own["n"][own["y"] == 1].sum() >= 10:
            model.thresholds[g] = _best_cut(own)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with each whole text's score from 0 to 1; 0.3 is the calibrated cut for every language.

    Null and empty texts get the score of a text without words. A column called ``name`` is replaced;
    all rows and other columns are kept.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text_col)))
