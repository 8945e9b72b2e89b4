"""Run a caller's pandas function once per camera, all cameras concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PROFILE_SCHEMA = "camera_id string, rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, mean_vehicles double"


def per_camera_apply(rows: DataFrame, fn: Callable, schema: str, key: str = "camera_id") -> DataFrame:
    """``fn`` runs once per camera on that camera's rows.

    ``fn`` may take ``(key, pandas.DataFrame)``, or, to stream a busy camera in
    Arrow batches with bounded memory, ``(key, Iterator[pandas.DataFrame])`` with
    matching type hints; it returns or yields frames matching ``schema``.
    """
    return rows.filter(rows[key].isNotNull()).groupBy(key).applyInPandas(fn, schema)


def camera_profile(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example per-camera function over batches: rows, first and last snapshot time
    and mean vehicles per row, accumulated batch by batch."""
    n, vsum, vn = 0, 0.0, 0
    first = last = None
    for b in batches:
        n += len(b)
        v = b[["car", "motorcycle", "bus", "truck"]].fillna(0).sum(axis=1)
        vsum += float(v.sum())
        vn += len(v)
        ts = b["timestamp"].dropna()
        if len(ts):
            first = ts.min() if first is None else min(first, ts.min())
            last = ts.max() if last is None else max(last, ts.max())
    yield pd.DataFrame(
        {
            "camera_id": [key[0]],
            "rows": [n],
            "first_ts": [first],
            "last_ts": [last],
            "mean_vehicles": [vsum / vn if vn else np.nan],
        }
    )
