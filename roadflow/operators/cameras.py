"""The camera registry: listing, lookups and activity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import ntz, parse_instant, zero_if_null
from roadflow.operators.joins import attach_scalars, lookup_join
from roadflow.schemas import CAMERAS, CLASS_COLUMNS


def camera_list(cameras: DataFrame) -> DataFrame:
    """Registry entries with all five columns unchanged."""
    return cameras.select(*CAMERAS.fieldNames())


def camera_enrich(logs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every log row plus name, url, lat and lon of its camera (exact id match; else nulls)."""
    return lookup_join(logs, camera_list(cameras), "camera_id", "left").select(
        *logs.columns, "name", "url", "lat", "lon"
    )


def active_cameras(
    cameras: DataFrame,
    logs: DataFrame,
    as_of: str | datetime | None = None,
    max_age: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Per registered camera: last log time at or before ``as_of``, whether that is within
    ``max_age``, and the number of active cameras on every row."""
    now = parse_instant(as_of)
    seen = (
        logs.filter(F.col("camera_id").isNotNull() & (F.col("timestamp") <= ntz(now)))
        .groupBy("camera_id")
        .agg(F.max("timestamp").alias("last_seen"))
    )
    reg = cameras.select("camera_id")
    status = lookup_join(seen, reg, "camera_id", "right").select(
        "camera_id",
        "last_seen",
        F.coalesce(F.col("last_seen") >= ntz(now - max_age), F.lit(False)).alias("active"),
    )
    count = status.agg(F.count_if("active").alias("active_count"))
    return attach_scalars(status, count)


def class_share_by_camera(logs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per camera and class: count, share of the camera's five counts, and whether the
    camera is registered."""
    sums = logs.filter(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        *[F.sum(zero_if_null(c)).cast("bigint").alias(c) for c in CLASS_COLUMNS]
    )
    grand = sum((F.col(c) for c in CLASS_COLUMNS[1:]), F.col(CLASS_COLUMNS[0]))
    reg = cameras.select("camera_id", F.lit(True).alias("registered"))
    tagged = lookup_join(sums.withColumn("_grand", grand), reg, "camera_id", "left")
    stacked = tagged.select(
        "camera_id",
        "_grand",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("class_name"), F.col(c).alias("count")) for c in CLASS_COLUMNS])
        ).alias("_c"),
    )
    return stacked.select(
        "camera_id",
        "_c.class_name",
        "_c.count",
        F.when(F.col("_grand") != 0, F.col("_c.count") / F.col("_grand")).alias("share"),
        "registered",
    )
