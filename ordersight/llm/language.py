"""Language identification by sparse multinomial logistic regression.

A document is the relative frequencies of its character n-grams (one to three characters,
starting at a letter), hashed to a fixed number of features and weighted by inverse document
frequency. The weights are trained with follow-the-regularised-leader and an elastic-net
penalty; a temperature fitted on documents set aside makes the scores honest probabilities.

Document frequencies cover all labelled texts; the regression sees about
``sample_per_label`` texts of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_BITS = 15
LONGEST = 3
SLICE_CHARS = 100_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, some at a time, so that work on them fits in memory."""
    part, chars = [], 0
    for text in texts:
        part.append((text or "").lower())
        chars += len(part[-1])
        if chars > SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _grams(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text that each letter belongs to, and for each length the features of the
    n-grams that start at the letters. Anything but a letter counts as a space."""
    pad = " " * LONGEST  # keeps n-grams inside their text
    codes = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[codes]
    codes = np.where(is_letter, codes, 32).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    ends = np.cumsum([len(t) + LONGEST for t in texts])
    gram, grams = np.zeros(len(at), np.uint32), []
    for n in range(LONGEST):
        gram = (gram ^ codes[at + n]) * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        grams.append(gram >> np.uint32(32 - FEATURE_BITS))
    return np.searchsorted(ends, at, "right"), grams


@dataclass
class LanguageModel:
    """Weights per feature and label, inverse document frequencies included."""

    labels: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label, and which texts have a letter at all."""
        found, known = [], []
        for part in _slices(texts):
            owner, grams = _grams(part)
            letters = np.bincount(owner, minlength=len(part))
            sums = np.zeros((len(part), len(self.labels)))
            if len(owner):
                total = sum(self.weights[g] for g in grams)
                has = np.flatnonzero(letters)
                sums[has] = np.add.reduceat(total, np.searchsorted(owner, has), dtype=np.float64)
            found.append(sums / np.maximum(letters, 1)[:, None])
            known.append(letters > 0)
        if not found:
            return np.zeros((0, len(self.labels))), np.zeros(0, bool)
        return _softmax(np.concatenate(found) / self.temperature), np.concatenate(known)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-1e300))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for part in _slices(batch.column(0).to_pylist()):
                owner, grams = _grams(part)
                for some in range(0, len(part), 256):
                    a, b = np.searchsorted(owner, [some, some + 256])
                    seen = np.zeros((256, 1 << FEATURE_BITS), bool)
                    for g in grams:
                        seen[owner[a:b] - some, g[a:b]] = True
                    found += seen.sum(axis=0)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int32()), pa.array([n, *found[at]], pa.int64())], ["feature", "texts"])

    rows = texts.select(text).mapInArrow(count, "feature int, texts long")
    counts = rows.groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    found, features = np.zeros(1 << FEATURE_BITS, np.int64), counts[counts.feature >= 0]
    found[features.feature] = features.texts
    return found, int(counts.texts[counts.feature < 0].sum())


def _train(samples: list[tuple[np.ndarray, np.ndarray, int]], n_labels: int, passes: int, step: float, lasso: float, ridge: float) -> np.ndarray:
    """Follow-the-regularised-leader over sparse samples of (features, values, label)."""
    z = np.zeros((1 << FEATURE_BITS, n_labels))
    squares = np.zeros_like(z)
    start = 1e-3

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((start + np.sqrt(squares)) / step + ridge)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(samples)):
            at, x, label = samples[i]
            w = weights(z[at], squares[at])
            miss = _softmax(x @ w)
            miss[label] -= 1
            gradient = x[:, None] * miss
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / step * w
            squares[at] = grown
    return weights(z, squares)


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    sample_per_label: int = 500,
    passes: int = 4,
    step: float = 1.0,
    lasso: float = 1e-3,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` that have a text and a label.

    ``sample_per_label`` bounds what the regression is trained on: about as many texts of
    each label, drawn by a hash of ``key``, every fifth of which only sets the temperature.
    Without any labelled text the model has no labels and knows no language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    rows = rows.select(F.col(text).alias("text"), F.col(label).alias("label"), F.col(key).cast("string").alias("key"))
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    frequencies, texts = document_frequencies(rows)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1

    rates = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, sample_per_label / n)))])
    draw = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n = [], []
            for t in batch.column("text").to_pylist():
                _, grams = _grams([t.lower()])
                f, c = np.unique(np.concatenate(grams), return_counts=True)
                at.append(f.astype(np.int32))
                n.append(c.astype(np.int32))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (at, n)]
            yield pa.RecordBatch.from_arrays([*lists, batch.column("label"), batch.column("key")], ["at", "n", "label", "key"])

    sample = rows.where(draw < rates[F.col("label")]).mapInArrow(features, "at array<int>, n array<int>, label string, key string")
    taken = sample.toArrow().to_pandas().sort_values(["key", "label"], kind="stable")
    samples = []
    for at, n, name in zip(taken["at"], taken["n"], taken["label"]):
        if len(at):
            at = np.asarray(at)
            samples.append((at, np.asarray(n) / (np.sum(n) / LONGEST) * idf[at], labels.index(name)))
    aside = samples[::5] if len(samples) >= 10 * len(labels) else samples
    learned = [s for i, s in enumerate(samples) if i % 5] if aside is not samples else samples
    weights = _train(learned, len(labels), passes, step, lasso, ridge)
    logits = np.array([x @ weights[at] for at, x, _ in aside]).reshape(len(aside), len(labels))
    truth = np.array([y for *_, y in aside], int)
    temperatures = np.geomspace(0.02, 50, 60)
    doubt = 0.01  # of the labels; without it, a faultless model would be certain of everything
    target = np.eye(len(labels))[truth] * (1 - doubt) + doubt / len(labels)
    losses = [-(target * np.log(_softmax(logits / t) + 1e-12)).sum() for t in temperatures]
    return LanguageModel(labels, (weights * idf[:, None]).astype(np.float32), float(temperatures[int(np.argmin(losses))]))


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The language of every whole text, as a struct of ``lang`` and its ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with a score of 0; so is every text if
    the model knows no language.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        model = sent.value
        if model.labels:
            p, known = model.probabilities(texts.to_pylist())
            names = np.where(known, np.array(model.labels, object)[p.argmax(axis=1)], UNKNOWN)
            scores = np.where(known, p.max(axis=1), 0.0)
        else:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return languages(text)
