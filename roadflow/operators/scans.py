"""Ordered scans over long keyed histories, split into bounded blocks.

A plain window partitioned by camera puts a camera's whole history in one task;
one busy camera can hold a large share of all rows. These helpers partition the
window by ``(keys, block)``, where ``block`` is a coarse, order-preserving bucket
(an hour of time, a range of frame numbers), and carry the state across blocks
through a small per-block aggregate. Results equal the unsplit window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keyed(df: DataFrame, order_key: Sequence[Column], block: Column) -> tuple[DataFrame, list[str]]:
    names = [f"_ok{i}" for i in range(len(order_key))]
    return df.select("*", *[c.alias(n) for c, n in zip(order_key, names)], block.alias("_blk")), names


def previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_key: Sequence[Column],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the nearest earlier row within ``keys`` whose ``value``
    is not null, earlier meaning smaller ``order_key`` (compared as a struct,
    nulls first). ``block`` must not decrease along ``order_key``."""
    d, names = _keyed(df, order_key, block)
    tails = d.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*names))).alias("_tail")
    )
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_blk", F.last("_tail", ignorenulls=True).over(across).alias("_carry"))
    within = Window.partitionBy(*keys, "_blk").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return (
        d.join(carry, [*keys, "_blk"], "left")
        .withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry")))
        .drop("_carry", "_blk", *names)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_key: Sequence[Column],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows within ``keys`` up to and including
    this row in ``order_key`` order. Make ``order_key`` total (unique per key) when
    tied rows must get consistent results."""
    d, names = _keyed(df, order_key, block)
    sums = d.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_blk", F.coalesce(F.sum("_bsum").over(across), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_blk").orderBy(*names).rowsBetween(Window.unboundedPreceding, 0)
    return (
        d.join(offsets, [*keys, "_blk"], "left")
        .withColumn(out, F.sum(value).over(within) + F.col("_offset"))
        .drop("_offset", "_blk", *names)
    )


def carry_into_blocks(
    tails: DataFrame, keys: Sequence[str], last_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """From one row per ``(keys, _blk)`` holding, for each of ``last_cols``, the value
    at the block's last row (null if it has none) and, for each of ``sum_cols``, the
    block's sum, compute what flows into each block from the blocks before it:
    ``_carry_<c>`` is the last non-null value, or the sum (0 when there is none)."""
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return tails.select(
        *keys,
        "_blk",
        *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in last_cols],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_carry_{c}") for c in sum_cols],
    )
