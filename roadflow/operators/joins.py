"""Joins to small dimension tables, broadcast only when their size is proven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows.
MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``dim``: a broadcast hash join when ``dim`` is proven small,
    otherwise a shuffled join planned by Spark (with adaptive skew handling)."""
    right = F.broadcast(dim) if is_small(dim, max_broadcast_rows) else dim
    return facts.join(right, on, how)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a global ``agg``) to every row of
    ``df``: a broadcast join on a constant key, one match per row."""
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key).drop(key)
