"""Density and flow per camera and period, and the hourly series built on them.

Density is the mean of vehicles (car + motorcycle + bus + truck) per snapshot row;
flow is the sum of counter increments (``counters.with_counter_deltas``). Fact rows
are aggregated once per camera-hour; every later step works on that far smaller
table, partitioned by camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    congestion_level,
    day_type,
    floor_time,
    hour_start,
    seconds_between,
    vehicles,
    week_start,
    zero_if_null,
)
from roadflow.operators.counters import with_counter_deltas
from roadflow.operators.joins import lookup_join


def _located(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())


def camera_hour_density(logs: DataFrame) -> DataFrame:
    """camera_id, hour_start, density for every camera-hour with rows."""
    return (
        _located(logs)
        .groupBy("camera_id", hour_start("timestamp").alias("hour_start"))
        .agg(F.avg(vehicles()).alias("density"))
    )


def _density_flow(logs: DataFrame, period: Column, name: str) -> DataFrame:
    d = with_counter_deltas(logs)
    out = d.groupBy("camera_id", period.alias(name)).agg(
        F.avg(vehicles()).alias("density"),
        F.avg(zero_if_null("person")).alias("mean_person"),
        F.sum(zero_if_null("new_vehicles")).cast("bigint").alias("flow"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        "camera_id", name, "density", congestion_level("density").alias("level"), "mean_person", "flow", "rows"
    )


def hourly_density(logs: DataFrame) -> DataFrame:
    """Density, level, mean persons, flow and row count per camera and calendar hour."""
    return _density_flow(logs, hour_start("timestamp"), "hour_start")


def daily_density(logs: DataFrame) -> DataFrame:
    """Density, level, mean persons, flow and row count per camera and date."""
    return _density_flow(logs, F.to_date("timestamp"), "date")


def peak_hours(logs: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` densest hours per camera and date, the earlier hour first on ties."""
    h = camera_hour_density(logs).withColumn("date", F.to_date("hour_start"))
    w = Window.partitionBy("camera_id", "date").orderBy(F.desc("density"), F.asc("hour_start"))
    return (
        h.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("camera_id", "date", "rank", "hour_start", "density")
    )


def weekly_trend(logs: DataFrame) -> DataFrame:
    """Density and flow per camera and Monday-based week, with the change from the
    week before (null when that week has no rows or its value is 0)."""
    d = with_counter_deltas(logs)
    weeks = d.groupBy("camera_id", week_start("timestamp").alias("week_start")).agg(
        F.avg(vehicles()).alias("density"),
        F.sum(zero_if_null("new_vehicles")).cast("bigint").alias("flow"),
    )
    before = weeks.select(
        "camera_id",
        (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).alias("week_start"),
        F.col("density").alias("_pd"),
        F.col("flow").alias("_pf"),
    )
    j = weeks.join(before, ["camera_id", "week_start"], "left")
    return j.select(
        "camera_id",
        "week_start",
        "density",
        "flow",
        F.when(F.col("_pd") != 0, F.col("density") / F.col("_pd") - 1.0).alias("density_change"),
        F.when(F.col("_pf") != 0, F.col("flow") / F.col("_pf") - 1.0).alias("flow_change"),
    )


def hourly_grid(hours: DataFrame, step: str = "1 hour", time_col: str = "hour_start") -> DataFrame:
    """Every step from each camera's first to last ``time_col``, gaps included."""
    bounds = hours.groupBy("camera_id").agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    return bounds.select(
        "camera_id", F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias(time_col)
    )


def forecast_features(logs: DataFrame) -> DataFrame:
    """Gap-free hourly density per camera with lags of 1, 2, 3 and 24 hours, the mean
    of the 24 hours before, hour of day and day type. Missing hours stay null."""
    h = camera_hour_density(logs)
    g = hourly_grid(h).join(h, ["camera_id", "hour_start"], "left")
    w = Window.partitionBy("camera_id").orderBy("hour_start")
    return g.select(
        "camera_id",
        "hour_start",
        "density",
        *[F.lag("density", k).over(w).alias(f"lag_{k}") for k in (1, 2, 3, 24)],
        F.avg("density").over(w.rowsBetween(-24, -1)).alias("mean_24"),
        F.hour("hour_start").cast("int").alias("hour"),
        day_type("hour_start").alias("day_type"),
    )


def forecast_baseline(logs: DataFrame, horizons: int = 6) -> DataFrame:
    """Same-hour-yesterday forecast for 1 to ``horizons`` hours after each hour with rows,
    beside the actual density."""
    h = camera_hour_density(logs)
    origins = h.select(
        "camera_id",
        F.col("hour_start").alias("origin"),
        F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"),
    ).withColumn("target_hour", F.timestamp_add("HOUR", F.col("horizon"), F.col("origin")))
    actual = h.select("camera_id", F.col("hour_start").alias("target_hour"), F.col("density").alias("actual"))
    past = h.select(
        "camera_id",
        F.timestamp_add("HOUR", F.lit(24), F.col("hour_start")).alias("target_hour"),
        F.col("density").alias("forecast"),
    )
    j = origins.join(past, ["camera_id", "target_hour"], "left").join(actual, ["camera_id", "target_hour"], "left")
    return j.filter(F.col("forecast").isNotNull() | F.col("actual").isNotNull()).select(
        "camera_id", "origin", F.col("horizon").cast("int").alias("horizon"), "target_hour", "forecast", "actual"
    )


def density_anomalies(logs: DataFrame, threshold: float = 3.0, min_refs: int = 5) -> DataFrame:
    """Camera-hours more than ``threshold`` sample standard deviations from the earlier
    hours of the same camera, day type and hour of day (at least ``min_refs`` of them)."""
    h = camera_hour_density(logs).withColumn("_dt", day_type("hour_start")).withColumn("_hod", F.hour("hour_start"))
    w = (
        Window.partitionBy("camera_id", "_dt", "_hod")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    s = h.select(
        "camera_id",
        "hour_start",
        "density",
        F.avg("density").over(w).alias("base_mean"),
        F.stddev_samp("density").over(w).alias("base_sd"),
        F.count("density").over(w).alias("refs"),
    )
    dev = F.col("density") - F.col("base_mean")
    return s.filter(
        (F.col("refs") >= min_refs) & (F.col("base_sd") > 0) & (F.abs(dev) > threshold * F.col("base_sd"))
    ).select("camera_id", "hour_start", "density", "base_mean", "base_sd", "refs", (dev / F.col("base_sd")).alias("z"))


def congestion_map(logs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Latest hourly density and level per camera with its name and coordinates."""
    h = camera_hour_density(logs)
    latest = h.groupBy("camera_id").agg(F.max_by(F.struct("hour_start", "density"), F.col("hour_start")).alias("_l"))
    out = latest.select(
        "camera_id",
        F.col("_l.hour_start").alias("hour_start"),
        F.col("_l.density").alias("density"),
        congestion_level(F.col("_l.density")).alias("level"),
    )
    return lookup_join(out, cameras.select("camera_id", "name", "lat", "lon"), "camera_id", "left")


def feed_health(logs: DataFrame, slot_minutes: int = 30, expected: int = 180) -> DataFrame:
    """Per camera and slot: rows received against ``expected``, the longest silence in
    seconds (slot bounds included) and mean fps; silent slots are included."""
    slot_s = slot_minutes * 60
    base = _located(logs).select("camera_id", "timestamp", "fps", floor_time("timestamp", slot_s).alias("slot_start"))
    w = Window.partitionBy("camera_id", "slot_start").orderBy("timestamp")
    gaps = base.withColumn("_gap", seconds_between(F.lag("timestamp").over(w), F.col("timestamp")))
    stats = gaps.groupBy("camera_id", "slot_start").agg(
        F.count(F.lit(1)).alias("received"),
        F.max("_gap").alias("_inner"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.avg("fps").alias("mean_fps"),
    )
    slot_end = F.timestamp_add("SECOND", F.lit(slot_s), F.col("slot_start"))
    stats = stats.withColumn(
        "max_gap_s",
        F.greatest(
            F.coalesce("_inner", F.lit(0.0)),
            seconds_between(F.col("slot_start"), F.col("_first")),
            seconds_between(F.col("_last"), slot_end),
        ),
    )
    grid = hourly_grid(stats, f"{slot_minutes} minutes", "slot_start")
    j = grid.join(stats, ["camera_id", "slot_start"], "left")
    received = F.coalesce("received", F.lit(0)).cast("bigint")
    return j.select(
        "camera_id",
        "slot_start",
        received.alias("received"),
        F.lit(expected).cast("int").alias("expected"),
        (received / F.lit(float(expected))).alias("ratio"),
        F.coalesce("max_gap_s", F.lit(float(slot_s))).alias("max_gap_s"),
        "mean_fps",
    )


def density_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of vehicles per snapshot per camera and
    hour of day; rank error at most about n / ``accuracy``."""
    q = F.percentile_approx(vehicles(), [0.5, 0.9], accuracy)
    return (
        _located(logs)
        .groupBy("camera_id", F.hour("timestamp").cast("int").alias("hour"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
        .select("camera_id", "hour", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), "rows")
    )


def density_profile(logs: DataFrame) -> DataFrame:
    """Typical density by camera, day type and hour of day: the mean vehicles per
    snapshot over all rows of that hour, with the rows and dates behind it."""
    located = _located(logs)
    return located.groupBy(
        "camera_id", day_type("timestamp").alias("day_type"), F.hour("timestamp").cast("int").alias("hour")
    ).agg(
        F.avg(vehicles()).alias("density"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.to_date("timestamp")).alias("dates"),
    ).withColumn("level", congestion_level("density"))


def daily_coverage(logs: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Per camera and date: rows, first and last snapshot, the slots of
    ``slot_minutes`` holding at least one row, and the share of the day they cover."""
    slots_per_day = 24 * 60 // slot_minutes
    located = _located(logs)
    slot = floor_time("timestamp", slot_minutes * 60)
    return located.groupBy("camera_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct(slot).alias("active_slots"),
    ).withColumn("coverage", F.col("active_slots") / F.lit(float(slots_per_day)))
