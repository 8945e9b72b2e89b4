"""Ranks of rows by a composite integer key: a distributed radix sort.

Rows lie in blocks of fixed size. Each pass takes one digit of the key, the least
significant first, and is a stable counting sort: every block counts its digits, prefix
sums over digits and blocks tell where a row goes, and the rows move to the blocks of their
new places. After the last pass a row's place is its rank. No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.storage import written

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 16


def digit(keys: Sequence[np.ndarray], widths: Sequence[int], low: int, bits: int = DIGIT_BITS) -> np.ndarray:
    """Bits ``low`` to ``low + bits`` of the number that the keys form side by side, the
    first one on top, each with its own width in bits."""
    found, at = np.zeros(len(keys[0]), np.uint64), 0
    for key, width in zip(reversed(keys), reversed(widths), strict=True):
        if width and at < low + bits and low < at + width:
            found |= key >> np.uint64(low - at) if low >= at else key << np.uint64(at - low)
        at += width
    return (found & np.uint64((1 << bits) - 1)).astype(np.uint16)


def _matrix(parts: list[bytes], columns: int) -> np.ndarray:
    """The rows of a block in order of their places (first column)."""
    rows = np.frombuffer(b"".join(parts), np.uint64).reshape(-1, columns)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def ranks(rows: DataFrame, row: str, keys: Sequence[str]) -> DataFrame:
    """``row`` and its ``rank``, from 1, in ascending order of the ``keys``, the first
    counting most. ``row`` and ``keys`` are bigint columns without nulls. Rows with equal
    keys keep some order; an empty table gives no rows.
    """
    spark = rows.sparkSession
    ends = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return rows.select(row, F.lit(0).cast("bigint").alias("rank"))
    least = np.array(ends[::2], np.int64).view(np.uint64)
    widths = [(high - low).bit_length() for low, high in zip(ends[::2], ends[1::2], strict=True)]
    columns = 2 + len(keys)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in batch.columns]
            table = np.stack([np.arange(batch.num_rows, dtype=np.uint64), values[0], *[v - m for v, m in zip(values[1:], least, strict=True)]], axis=1)
            parts = [[table[at : at + BLOCK_ROWS].tobytes()] for at in range(0, len(table), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.list_(pa.binary()))], ["parts"])

    packed = rows.select(row, *keys).mapInArrow(pack, "parts array<binary>")
    blocks = written(packed.select(F.monotonically_increasing_id().alias("block"), "parts"), "radix-blocks")

    for low in range(0, sum(widths), DIGIT_BITS):

        def count(batches: Iterable[pa.RecordBatch], low: int = low) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found = np.bincount(digit(_matrix(parts, columns)[:, 2:].T, widths, low))
                    used = np.flatnonzero(found)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), block)), pa.array(used), pa.array(found[used])], ["block", "digit", "rows"])

        counts = written(blocks.mapInArrow(count, "block bigint, digit bigint, rows bigint"), "radix-counts")
        totals = np.zeros(1 + (1 << DIGIT_BITS), np.int64)
        for value, size in counts.groupBy("digit").agg(F.sum("rows")).collect():  # one row a digit
            totals[value + 1] = size
        first = spark.sparkContext.broadcast(totals.cumsum())
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
            .groupBy("block")
            .agg(F.collect_list("digit").alias("digits"), F.collect_list("before").alias("before"))
        )

        def move(batches: Iterable[pa.RecordBatch], low: int = low, first=first) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for parts, digits, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    table = _matrix(parts, columns)
                    own = digit(table[:, 2:].T, widths, low)
                    order = np.argsort(own, kind="stable")
                    table, own = table[order], own[order]
                    start = np.zeros(1 << DIGIT_BITS, np.int64)
                    start[digits] = before
                    start += first.value[:-1]
                    place = start[own] + np.arange(len(own)) - np.searchsorted(own, own)
                    table[:, 0] = place
                    target = place // BLOCK_ROWS
                    cut = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
                    yield pa.RecordBatch.from_arrays([pa.array(target[cut]), pa.array([t.tobytes() for t in np.split(table, cut[1:])], pa.binary())], ["block", "part"])

        moved = blocks.join(offsets, "block").select("parts", "digits", "before").mapInArrow(move, "block bigint, part binary")
        blocks = written(moved.groupBy("block").agg(F.collect_list("part").alias("parts")), "radix-blocks")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table = _matrix(parts, columns).view(np.int64)
                place = table[:, 0] if sum(widths) else np.arange(len(table))
                yield pa.RecordBatch.from_arrays([pa.array(table[:, 1]), pa.array(place + 1)], [row, "rank"])

    return blocks.mapInArrow(unpack, f"`{row}` bigint, rank bigint")
