"""Bounded training sets for text classifiers, and the folds that are kept out of them."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``. A null key is ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents outside fold ``held_out``.

    Which ones is decided by a hash of the key, so it does not depend on row order. A key
    labelled more than once counts as 1 if any of its labels is 1; null labels are left out.
    The chosen keys are at most ``most`` rows, so they are broadcast to the documents.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & (fold(key, folds) != held_out))
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(most)
    )
    return docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "_key").select("text", "label")


class WordCodes(dict):
    """Remembers ``code(word)`` for the words met so far; forgets all of them when full."""

    def __init__(self, code, most: int = 600_000):
        super().__init__()
        self._code, self._most = code, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self._most:
            self.clear()
        self[word] = found = self._code(word)
        return found

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def hash32(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


class Distinct:
    """Removes repeated bucket numbers without sorting; keeps the last of each."""

    def __init__(self, buckets: int):
        self._seen = np.zeros(buckets, np.int32)

    def of(self, found: np.ndarray) -> np.ndarray:
        order = np.arange(len(found), dtype=np.int32)
        self._seen[found] = order
        return found[self._seen[found] == order]


def logistic_fit(margin: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling by Newton steps)."""
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((label == 0).sum() + 2))
    x, w = np.stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2), x @ (target - p) - 1e-6 * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])
