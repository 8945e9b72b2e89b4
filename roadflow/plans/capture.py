"""The capture job: stored pictures of many cameras to traffic log snapshot rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import detections, inference, tracking
from roadflow.plans.workspace import run_dir
from roadflow.sources import frames as frame_source
from roadflow.sources import logstore
from roadflow.sources.tables import read_table

log = logging.getLogger(__name__)


def capture_to_log(
    spark: SparkSession,
    images: DataFrame,
    model_factory,
    out_dir: str | None = None,
    window_seconds: int = 10,
    db: logstore.Database | None = None,
) -> DataFrame:
    """Detect boxes in pictures with the supplied model, track them per session, count
    vehicles and write one snapshot row per session and window to a CSV folder and a
    database table. Returns the snapshot rows.

    ``images`` comes from ``scan_frames`` or is a table of pictures. Those that can't be read
    are listed in ``unreadable`` and count as frames that were never taken."""
    out = run_dir(spark, "capture", out_dir)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    frames = kept(frame_source.frame_table(images), "frames")
    unreadable = kept(frames.where("problem is not null"), "unreadable").count()
    boxes = kept(inference.detect_objects(images, model_factory), "boxes")
    tracked = tracking.track_objects(boxes)
    snaps = kept(detections.snapshots(detections.frame_timeline(frames.where("problem is null"), tracked), window_seconds), "snapshots")
    status = logstore.store_log_rows(logstore.normalize_log(snaps), f"{out}/csv", db or logstore.derby(f"{out}/database"))
    log.info("capture_to_log: %s, %s unreadable pictures", status, unreadable)
    return snaps


def frame_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored picture's camera, session, frame number, time and size, or its problem."""
    return frame_source.scan_pictures(read_table(spark, tables_dir, "frame_images"))


def detect_objects(spark: SparkSession, tables_dir: str, model_factory=inference.RectangleDetector) -> DataFrame:
    """Boxes that a model finds in the stored pictures, one row each."""
    return inference.detect_objects(read_table(spark, tables_dir, "frame_images"), model_factory)


def frames_to_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_factory=inference.RectangleDetector) -> DataFrame:
    """Snapshot log rows from the stored pictures: detected, tracked, counted and stored."""
    return capture_to_log(spark, read_table(spark, tables_dir, "frame_images"), model_factory, out_dir)
