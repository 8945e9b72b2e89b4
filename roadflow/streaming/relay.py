"""Relay the traffic log to the traffic-events topic: each camera's newest row,
published whenever new rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.schemas import LOG_COLUMNS, LOG_FIELDS


def newest_per_camera(logs: DataFrame) -> DataFrame:
    """Per camera, the row with the largest timestamp, then larger id, then larger
    total (nulls lowest). Rows without camera or time are not published. On a
    stream in update mode, only cameras with new rows are emitted."""
    cols = [c for c in LOG_COLUMNS if c in logs.columns]
    order = F.struct(*[F.col(c) for c in ("timestamp", "id", "total") if c in cols])
    located = logs.filter(F.col("camera_id").isNotNull() & F.col("timestamp").isNotNull())
    best = located.groupBy(F.col("camera_id").alias("msg_key")).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r")
    )
    return best.select("msg_key", *[F.col(f"_r.{c}").alias(c) for c in LOG_FIELDS])
