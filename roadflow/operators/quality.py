"""Validation of traffic log rows: good rows pass, bad rows get a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.joins import lookup_join
from roadflow.schemas import MEASURE_COLUMNS


def failed_rule():
    """The first failed rule, or null: null_timestamp, missing_camera, null_measure,
    negative_measure, bad_fps."""
    cam = F.col("camera_id")
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in MEASURE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | (F.col(c) < 0)
    return (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(cam.isNull() | (cam == "0") | (F.trim(cam) == ""), F.lit("missing_camera"))
        .when(any_null, F.lit("null_measure"))
        .when(any_negative, F.lit("negative_measure"))
        .when(F.col("fps").isNull() | (F.col("fps") < 0), F.lit("bad_fps"))
    )


def check_rows(logs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every log row with ``valid``, ``reason`` and ``registered`` (exact camera match)."""
    reg = cameras.select("camera_id", F.lit(True).alias("_reg"))
    j = lookup_join(logs, reg, "camera_id", "left")
    return j.select(
        *logs.columns,
        failed_rule().alias("reason"),
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    ).withColumn("valid", F.col("reason").isNull())
