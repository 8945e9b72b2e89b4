"""Toxicity by a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a text adds the
product of their vectors. So a pair that is toxic only together, such as an insult and the
mention of a group, counts for more than the sum of its terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.labelled import Distinct, WordCodes, fold, hash32, logistic_fit, training_rows

BUCKETS = 1 << 20
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&/\\-_=+~^`"


class Terms:
    """Distinct bucket numbers of a text's terms: its words in lower case and without outer
    marks, and their first five and seven letters, which compounds and endings leave."""

    def __init__(self, buckets: int = BUCKETS):
        self._bits = buckets.bit_length() - 1
        self._codes = WordCodes(self._code)
        self._distinct = Distinct(buckets)

    def _code(self, word: str) -> int:
        word, mask = word.strip(_MARKS).lower(), (1 << self._bits) - 1
        whole, short, long = (hash32(x) & mask for x in (word, word[:5] + "-", word[:7] + "="))
        return whole | short << self._bits | long << 2 * self._bits

    def of(self, text: str | None) -> np.ndarray:
        codes, mask = self._codes.of((text or "").split()), (1 << self._bits) - 1
        return self._distinct.of(np.concatenate([codes & mask, codes >> self._bits & mask, codes >> 2 * self._bits]))


@dataclass
class Machine:
    """``place`` gives the row of each bucket in ``weight`` and ``vector``; row 0, all
    zeros, is for terms that were rare in training or tell nothing about the class, neither
    alone nor with another term."""

    place: np.ndarray
    weight: np.ndarray
    vector: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, terms: np.ndarray) -> float:
        rows = self.place[terms]
        rows = rows[rows > 0]
        v = self.vector[rows]
        total = v.sum(axis=0)
        return self.bias + float(self.weight[rows].sum()) + 0.5 * float(total @ total - np.vdot(v, v))

    def probability(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(terms) + self.offset, -30, 30))))


def interacting(rows: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, share: float, least: int = 20, apart: float = 7, chunk: int = 2000) -> np.ndarray:
    """Those of ``terms`` that, together with another one, occur in one class far more often
    than the two do alone: by ``apart`` deviations, in at least ``least`` texts."""
    place = np.full(1 + max([int(terms.max(initial=0)), *(int(r.max(initial=0)) for r in rows)]), -1, np.int32)
    place[terms] = np.arange(len(terms))
    both, toxic = np.zeros((2, len(terms), len(terms)), np.float32)
    for start in range(0, len(rows), chunk):
        has = np.zeros((min(chunk, len(rows) - start), len(terms)), np.float32)
        for line, row in zip(has, rows[start : start + chunk], strict=True):
            line[place[row][place[row] >= 0]] = 1
        both += has.T @ has
        has = has[labels[start : start + chunk] == 1]
        toxic += has.T @ has
    alone = (np.diag(toxic) + share) / (np.diag(both) + 1)
    logit = np.log(alone / (1 - alone))
    expected = 1 / (1 + np.exp(np.log(share / (1 - share)) - logit[:, None] - logit))
    off = np.abs(toxic - both * expected) / np.sqrt(both * expected * (1 - expected) + 1)
    return terms[((off > apart) & (both >= least)).any(axis=1)]


def fit(
    rows: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, rank: int = 8, passes: int = 20,
    batch: int = 64, rates: tuple[float, float] = (0.5, 0.05), decay: float = 2e-3, least: int = 5, most_terms: int = 4096, most_paired: int = 1024, seed: int = 7,
) -> Machine:
    """Fit by mini-batches of logistic loss with adaptive steps. A fifth of the texts
    serves to set the probabilities. With one class only, every text gets its share.

    Terms have weights and vectors if they stand apart between the classes (``most_terms`` at
    most), or if, among the ``most_paired`` most frequent terms, they do so with another one.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(seed)
    count, hits = (np.bincount(np.concatenate(x), minlength=buckets) if x else np.zeros(buckets) for x in (rows, [r for r, k in zip(rows, labels, strict=True) if k]))
    apart = np.abs(hits - count * share) / np.sqrt(np.maximum(count, 1) * share * (1 - share))
    known = np.flatnonzero((count >= least) & (apart > 3))
    known = known[np.argsort(-apart[known], kind="stable")[:most_terms]]
    frequent = np.argsort(-count, kind="stable")[:most_paired]
    known = np.union1d(known, interacting(rows, labels, frequent[(count[frequent] >= least) & (count[frequent] < len(rows))], share))
    place = np.zeros(buckets, np.int32)
    place[known] = np.arange(1, len(known) + 1)
    model = Machine(place, np.zeros(len(known) + 1), rng.normal(0, 0.01, (len(known) + 1, rank)), float(np.log(share / (1 - share))))
    model.vector[0] = 0
    if len(set(labels.tolist())) < 2:
        return model
    found = [r[r > 0] for r in (place[x] for x in rows)]
    order = rng.permutation(len(rows))
    outer, inner = (order[: len(rows) // 5], order[len(rows) // 5 :]) if len(rows) >= 50 else (order, order)
    past = [np.full(len(model.weight), 1e-2), np.full(model.vector.shape, 1e-2)]
    for _ in range(passes):
        for part in np.array_split(rng.permutation(inner), max(1, len(inner) // batch)):
            terms, sizes = np.concatenate([found[i] for i in part]), np.array([len(found[i]) for i in part])
            text = np.repeat(np.arange(len(part)), sizes)
            v = model.vector[terms]
            total = np.zeros((len(part), rank))
            np.add.at(total, text, v)
            margin = model.bias + np.bincount(text, model.weight[terms], len(part)) + 0.5 * ((total**2).sum(1) - np.bincount(text, (v**2).sum(1), len(part)))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]
            model.bias -= 0.01 * float(error.mean())
            own, at = np.unique(terms, return_inverse=True)
            steps = np.bincount(at, error[text]), np.stack([np.bincount(at, x) for x in (error[text, None] * (total[text] - v)).T], axis=1)
            for values, step, sums, rate in zip((model.weight, model.vector), steps, past, rates, strict=True):
                step = step / len(part)
                sums[own] += step**2
                values[own] -= rate * step / np.sqrt(sums[own])
                values *= 1 - rate * decay  # on all terms, so that those of few texts stay small
    model.weight, model.vector = model.weight.astype(np.float32), model.vector.astype(np.float32)
    model.slope, model.offset = logistic_fit(np.array([model.margin(rows[i]) for i in outer]), labels[outer])
    return model


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    folds: int = 5,
    held_out: int = 0,
    max_training_rows: int = 20_000,
    keep_columns: bool = False,
) -> DataFrame:
    """``key``, ``held_out`` and ``score`` (probability of label 1) for each row of ``docs``.

    The machine is fitted on at most ``max_training_rows`` labelled documents outside the
    held-out fold and scores every text whole, from its words alone. A null text counts as
    empty. Repeated rows get equal scores; an empty table gives no rows. ``keep_columns``
    returns all other columns too.
    """

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for frame in frames:
            yield pd.DataFrame({"terms": [terms.of(t).astype(np.int32).tobytes() for t in frame.text], "label": frame.label})

    sample = training_rows(docs, labels, label, key, text, folds, held_out, max_training_rows)
    found = sample.mapInPandas(extract, "terms binary, label int").toPandas()
    model = fit([np.frombuffer(t, np.int32) for t in found.terms], found.label.to_numpy(int))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = Terms()
        for batch in texts:
            yield pd.Series([shared.value.probability(found.of(t)) for t in batch], dtype="float64")

    kept = docs.columns if keep_columns else [key]
    return docs.select(*kept, (fold(key, folds) == held_out).alias("held_out"), score(text).alias("score"))
