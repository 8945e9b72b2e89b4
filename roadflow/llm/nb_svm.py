"""Text quality by naive Bayes support vectors.

Indicators of word and word-shape n-grams are scaled by their class log-count ratios; a
linear hinge-loss model is then fitted on them by dual coordinate descent, and its margin
turned into a probability. A word's shape keeps symbols and reduces letters and digits to
one sign each, so that it speaks of layout rather than of vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.labelled import Distinct, WordCodes, fold, hash32, logistic_fit, training_rows

BUCKETS = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")


def word_shape(word: str) -> str:
    """Aa for a capitalised word, A for capitals, a for others, 0 for digits; symbols stay."""
    found = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if m[0].isupper() and len(m[0]) > 1 else "Aa", word)
    return re.sub(r"(.)\1+", r"\1\1", re.sub(r"\d+", "0", found))[:24]


class Ngrams:
    """Distinct bucket numbers of a text's n-grams: words to 2, shapes to 3."""

    def __init__(self, buckets: int = BUCKETS):
        self._mask = buckets - 1
        self._codes = WordCodes(lambda w: hash32(w.lower()) << 31 | hash32(word_shape(w)) >> 1)
        self._distinct = Distinct(buckets)

    def of(self, text: str | None) -> np.ndarray:
        codes = self._codes.of((text or "").replace("\n", " \n ").split(" "))
        word, shape = codes >> 31, codes & 0x7FFFFFFF
        grams = [word, word[1:] * 31 + word[:-1] * 0x9E3779B1, shape + 7, shape[1:] * 37 + shape[:-1] * 0x85EBCA77, shape[2:] * 41 + shape[1:-1] * 0xC2B2AE3D + shape[:-2] * 0x27D4EB2F]
        found = np.concatenate(grams).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return self._distinct.of((found >> np.uint64(40)).astype(np.int64) & self._mask)


@dataclass
class Model:
    """``weight`` already holds the ratios. An n-gram of too few training texts has none."""

    weight: np.ndarray
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weight[grams].sum()) / max(1, len(grams)) ** 0.5

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, c: float = 1.0, passes: int = 12, least: int = 3, seed: int = 7) -> Model:
    """Fit on distinct n-gram buckets per text. A fifth of the texts serves to set the
    probabilities. With one class only (or no rows), every text gets that class's share."""
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(buckets, np.float32), 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    inner = order[len(rows) // 5 :] if len(rows) >= 50 else order
    if len(set(labels[inner].tolist())) < 2:
        inner = order
    count = [np.bincount(np.concatenate([rows[i] for i in inner if labels[i] == k]), minlength=buckets) for k in (0, 1)]
    ratio = np.log((count[1] + 1) / (count[1].sum() + buckets)) - np.log((count[0] + 1) / (count[0].sum() + buckets))
    ratio[count[0] + count[1] < least] = 0

    values = {i: ratio[rows[i]] / max(1, len(rows[i])) ** 0.5 for i in inner}
    square = {i: float(v @ v) + 1.0 for i, v in values.items()}
    sign, weight, bias, alpha = np.where(labels == 1, 1.0, -1.0), np.zeros(buckets), 0.0, np.zeros(len(rows))
    most = c * len(inner) / (2 * np.array([(labels[inner] == k).sum() for k in (0, 1)]))  # both classes weigh alike
    for _ in range(passes):
        for i in rng.permutation(inner):
            gradient = sign[i] * (float(weight[rows[i]] @ values[i]) + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), most[labels[i]])
            if new != alpha[i]:
                step, alpha[i] = (new - alpha[i]) * sign[i], new
                weight[rows[i]] += step * values[i]
                bias += step
    model = Model((weight * ratio).astype(np.float32), 1.0, 0.0)
    outer = order[: len(rows) // 5] if len(inner) < len(rows) else order
    model.slope, model.offset = logistic_fit(np.array([model.margin(rows[i]) for i in outer]), labels[outer])
    return model


def trained_model(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, folds: int, held_out: int, max_training_rows: int) -> Model:
    """Fitted on at most ``max_training_rows`` labelled documents outside the held-out fold."""

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams = Ngrams()
        for frame in frames:
            yield pd.DataFrame({"grams": [ngrams.of(t).astype(np.int32).tobytes() for t in frame.text], "label": frame.label})

    sample = training_rows(docs, labels, label, key, text, folds, held_out, max_training_rows)
    found = sample.mapInPandas(extract, "grams binary, label int").toPandas()
    return fit([np.frombuffer(g, np.int32) for g in found.grams], found.label.to_numpy(int))


def good_documents(
    docs: DataFrame,
    labels: DataFrame,
    at_least: float = 0.3,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    folds: int = 5,
    held_out: int = 0,
    max_training_rows: int = 10_000,
) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` scores ``at_least`` so high, unchanged.
    Rows are scored and sorted out in one step, a few at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_model(docs, labels, label, key, text, folds, held_out, max_training_rows))
    place = docs.columns.index(text)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = Ngrams()
        for batch in batches:
            good = [shared.value.probability(ngrams.of(t.as_py())) >= at_least for t in batch.column(place)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    folds: int = 5,
    held_out: int = 0,
    max_training_rows: int = 10_000,
    keep_columns: bool = False,
) -> DataFrame:
    """``key``, ``held_out`` and ``score`` (probability of label 1) for each row of ``docs``.

    The model is fitted on at most ``max_training_rows`` labelled documents outside the
    held-out fold and scores every text whole, from its words alone. A null text counts as
    empty. Repeated rows get equal scores; an empty table gives no rows. ``keep_columns``
    returns all other columns too.
    """

    model = trained_model(docs, labels, label, key, text, folds, held_out, max_training_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = Ngrams()
        for batch in texts:
            yield pd.Series([shared.value.probability(found.of(t)) for t in batch], dtype="float64")

    kept = docs.columns if keep_columns else [key]
    return docs.select(*kept, (fold(key, folds) == held_out).alias("held_out"), score(text).alias("score"))
