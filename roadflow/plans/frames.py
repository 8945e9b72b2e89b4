"""Jobs over recorded frames and their detection boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import detections as det
from roadflow.operators import movement, tracking
from roadflow.sources.tables import read_table


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frames")


def _boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def class_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes of the traffic classes."""
    return det.class_filter(_boxes(spark, tables_dir))


def vehicle_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle boxes with integer corners."""
    return det.vehicle_boxes(_boxes(spark, tables_dir))


def track_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels such as 'car #12' per box."""
    return det.track_labels(_boxes(spark, tables_dir))


def frame_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes per class in every frame."""
    return det.frame_class_counts(_frames(spark, tables_dir), _boxes(spark, tables_dir))


def active_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked traffic-class boxes in every frame."""
    return det.active_objects(_frames(spark, tables_dir), _boxes(spark, tables_dir))


def unique_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicle tracks per camera session."""
    return det.unique_vehicles(_boxes(spark, tables_dir))


def running_vehicle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle tracks counted so far at every frame."""
    return det.running_vehicle_count(_frames(spark, tables_dir), _boxes(spark, tables_dir))


def frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per second per session over aligned seconds."""
    return det.frame_rate(_frames(spark, tables_dir))


def track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked object: frames, boxes, dominant class and seconds on screen."""
    return det.track_summary(_boxes(spark, tables_dir), _frames(spark, tables_dir))


def approx_unique_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vehicle tracks per camera and date."""
    return det.approx_unique_vehicles(_boxes(spark, tables_dir), _frames(spark, tables_dir))


def track_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids assigned by our tracker to the traffic-class boxes (the stored ids are ignored)."""
    return tracking.track_objects(_boxes(spark, tables_dir))


def stopped_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that stand still in view for 30 seconds or more, with place and duration."""
    return movement.stopped_vehicles(_boxes(spark, tables_dir), _frames(spark, tables_dir))


def directional_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per camera, hour and direction of travel through the picture."""
    return movement.directional_flow(_boxes(spark, tables_dir), _frames(spark, tables_dir))
