"""Draws the documents that look most like a target collection, by importance resampling.

Word runs of one to three words are hashed into buckets. A bucket's gain is the logarithm
of how much more often it occurs in the target than in the corpus; a document's weight is
the sum of its gains. Random noise that follows from the document's id is added, and the
highest scores are drawn without replacement (Gumbel top-k), ranked by a radix sort.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.labelled import WordCodes
from roadflow.llm.radix_sort import ranks
from roadflow.llm.storage import written

BUCKETS = 10_000
#: Words are runs of digits, letters and all characters beyond ASCII; A to Z become lower case.
_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_LONGEST = 64
_CHUNK_BYTES = 1 << 20


def _shift_tables() -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a CRC-32 becomes if it is ``b`` and ``n`` zero bytes follow."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    tables = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(_LONGEST):
        tables.append(step[tables[-1] & 255] ^ (tables[-1] >> np.uint32(8)))
    return np.stack(tables)


class WordRuns:
    """Buckets of the runs of one to three words of texts: the CRC-32 of a run follows from
    those of its words, so each different word is hashed only once."""

    def __init__(self, buckets: int = BUCKETS):
        self._buckets, self._tables = buckets, _shift_tables().ravel()
        self._codes = WordCodes(lambda w: min(len(w), _LONGEST) << 32 | zlib.crc32(w))
        self._space = np.uint32(zlib.crc32(b" "))

    def _append(self, crc: np.ndarray, length: np.ndarray, after: np.ndarray | np.uint32) -> np.ndarray:
        at = length << 10
        for k in range(4):
            after = after ^ self._tables[at + (k << 8) + ((crc >> np.uint32(8 * k)) & np.uint32(255))]
        return after

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of every run, the number of its text, and each text's number of words."""
        words = [(t or b"").translate(_WORDS).split() for t in texts]
        count = np.array([len(w) for w in words], np.int64)
        flat = [w for own in words for w in own]
        codes, text = self._codes.of(flat), np.repeat(np.arange(len(texts)), count)
        crc, length = (codes & 0xFFFFFFFF).astype(np.uint32), codes >> 32
        spaced = self._append(crc, np.ones_like(length), self._space)
        runs, owner = [crc], [text]
        for n in (2, 3):
            if len(flat) < n:
                break
            last = slice(n - 1, None)
            # The run so far and a space, then the next word.
            found = self._append(spaced[: len(flat) - 1] if n == 2 else self._append(before, np.ones_like(length[last]), self._space), length[last], crc[last])
            inside = text[last] == text[: len(text) - n + 1]
            for i in np.flatnonzero(inside & (length[last] == _LONGEST)).tolist():
                found[i] = zlib.crc32(b" ".join(flat[i : i + n]))
            runs.append(found[inside])
            owner.append(text[last][inside])
            before = found[:-1]
        return np.concatenate(runs) % np.uint32(self._buckets), np.concatenate(owner), count


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes | None], list]]:
    """Texts (first column) with the other columns' values, about a megabyte at a time."""
    for batch in batches:
        texts, size, start = batch.column(0), 0, 0
        for i in range(batch.num_rows):
            size += len(texts[i].as_buffer() or b"") if texts[i].is_valid else 0
            if size >= _CHUNK_BYTES or i == batch.num_rows - 1:
                part = batch.slice(start, i + 1 - start)
                yield part.column(0).to_pylist(), part.columns[1:]
                size, start = 0, i + 1


def bucket_counts(docs: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Tasks count for themselves, so
    one small row for each bucket and task is shuffled, and one for each bucket returned."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = WordRuns(buckets), np.zeros(buckets, np.int64)
        for texts, _ in _chunks(batches):
            found += np.bincount(runs.of(texts)[0], minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "runs"])

    total = np.zeros(buckets, np.int64)
    for bucket, runs in docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs")).collect():
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of target to corpus frequency, rounded down."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log(((t + 1) * (all_corpus + buckets)) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ])


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the key."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296))).cast("bigint")


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    Of the texts with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, ties going to the smaller key, null keys last. ``rank``
    numbers them from 1 and is null for all others. A null text counts as empty. Repeated
    rows each take part; an empty target or corpus counts as one without words. ``key`` is
    an integer column.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WordRuns(buckets)
        for texts, (keys,) in _chunks(batches):
            found, owner, words = runs.of(texts)
            weight = np.bincount(owner, gains.value[found], len(texts)).astype(np.int64)  # exact below 2^53
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.bincount(owner, minlength=len(texts))), pa.array(words), pa.array(weight)], ["key", "n_features", "words", "weight"])

    weighed = docs.select(F.col(text).cast("binary").alias("text"), F.col(key).cast("bigint").alias("key")).mapInArrow(weigh, "key bigint, n_features bigint, words bigint, weight bigint")
    scored = written(weighed.select("*", (F.col("weight") + noise(F.col("key"), seed)).alias("score"), F.monotonically_increasing_id().alias("row")), "resampling-scores")
    eligible = scored.where(F.col("words") >= least_words)
    drawn = percent * eligible.count() // 100
    order = eligible.select("row", (-F.col("score")).alias("down"), F.col("key").isNull().cast("bigint").alias("no_key"), F.coalesce("key", F.lit(0)).alias("key"))
    best = ranks(order, "row", ["down", "no_key", "key"]).where(F.col("rank") <= drawn)
    return scored.join(best, "row", "left").select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
