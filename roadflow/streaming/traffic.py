"""Windowed traffic aggregates over the decoded, deduplicated event stream.

Event time is the payload timestamp. Rows count however late they arrive up to
the watermark delay (6 hours by default); replayed messages within that delay are
dropped with bounded state (``dropDuplicatesWithinWatermark``). Windowed results
use append mode: each window is emitted once, when the watermark closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import class_sums, congestion_level, vehicles, zero_if_null
from roadflow.operators.joins import lookup_join
from roadflow.schemas import LOG_FIELDS
from roadflow.sources.events import event_time, good_rows, wall_clock

LATENESS = "6 hours"


def decoded_stream(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Good messages as log rows with an ``event_time``, replays dropped within ``lateness``."""
    rows = good_rows(messages).withColumn("event_time", event_time("timestamp"))
    return rows.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(LOG_FIELDS))


def _windowed(rows: DataFrame, duration: str, slide: str | None, aggs) -> DataFrame:
    w = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    g = rows.filter(F.col("camera_id").isNotNull()).groupBy("camera_id", w.alias("w")).agg(*aggs)
    return g.select(
        "camera_id",
        wall_clock(F.col("w.start")).alias("window_start"),
        wall_clock(F.col("w.end")).alias("window_end"),
        *[c for c in g.columns if c not in ("camera_id", "w")],
    )


def minute_counts(rows: DataFrame, window: str = "1 minute") -> DataFrame:
    """Class sums and snapshot count per camera and tumbling window."""
    return _windowed(rows, window, None, [*class_sums(), F.count(F.lit(1)).alias("samples")])


def sliding_density(rows: DataFrame, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Density, level, mean persons and samples per camera over sliding windows."""
    d = _windowed(
        rows,
        window,
        slide,
        [
            F.avg(vehicles()).alias("density"),
            F.avg(zero_if_null("person")).alias("mean_person"),
            F.count(F.lit(1)).alias("samples"),
        ],
    )
    return d.select(
        "camera_id", "window_start", "window_end", "density", congestion_level("density").alias("level"),
        "mean_person", "samples",
    )


def congestion_alerts(density: DataFrame, cameras: DataFrame) -> DataFrame:
    """One alert per window at level high, with the camera's name and position."""
    high = density.filter(F.col("level") == "high").select("camera_id", "window_start", "window_end", "density", "samples")
    return lookup_join(high, cameras.select("camera_id", "name", "lat", "lon"), "camera_id", "left")


def hourly_aggregates(rows: DataFrame, window: str = "1 hour") -> DataFrame:
    """Class sums, peak vehicles in one snapshot, mean fps and samples per camera-hour."""
    return _windowed(
        rows,
        window,
        None,
        [
            *class_sums(),
            F.max(vehicles()).cast("int").alias("peak_vehicles"),
            F.avg("fps").alias("mean_fps"),
            F.count(F.lit(1)).alias("samples"),
        ],
    )
