"""Notices of congested spells, kept right while log rows arrive, late ones too.

The stream keeps each camera's sum and count for every five minutes. When some of them
change, only the spells that they touch are worked out again: the stored notices next to
the changed windows say how far to look. A notice that grew, shrank or merged is published
anew; one that no longer holds is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import floor_time, seconds_between, vehicles
from roadflow.operators.joins import lookup_join
from roadflow.sources import events
from roadflow.sources.tables import path_exists
from roadflow.streaming import sinks

WINDOW_SECONDS = 300
_WINDOWS = "camera_id string, start timestamp_ntz, vehicles bigint, rows bigint, date date, batch bigint"
_NOTICES = "camera_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, peak_density double, withdrawn boolean, batch bigint"


def window_sums(logs: DataFrame) -> DataFrame:
    """Vehicles and rows of each camera in each five minutes; for batches and streams."""
    known = logs.where("timestamp is not null and camera_id is not null")
    return known.groupBy("camera_id", floor_time("timestamp", WINDOW_SECONDS).alias("start")).agg(
        F.sum(vehicles()).cast("bigint").alias("vehicles"), F.count(F.lit(1)).alias("rows")
    )


def congested_spells(windows: DataFrame, threshold: float) -> DataFrame:
    """Unbroken series of windows whose mean is at least ``threshold``."""
    congested = windows.withColumn("density", F.col("vehicles") / F.col("rows")).where(F.col("density") >= threshold)
    camera = Window.partitionBy("camera_id").orderBy("start")
    begins = F.coalesce(seconds_between(F.lag("start").over(camera), F.col("start")) > WINDOW_SECONDS, F.lit(True))
    spells = congested.withColumn("begins", begins).withColumn("spell_start", F.last(F.when(F.col("begins"), F.col("start")), ignorenulls=True).over(camera))
    return spells.groupBy("camera_id", "spell_start").agg(_after(F.max("start")).alias("spell_end"), F.max("density").alias("peak_density"))


def _after(start):
    return F.timestamp_add("SECOND", F.lit(WINDOW_SECONDS), start)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """The version of the last batch for each key."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch").alias("v")).select(*keys, "v.*")


def current_notices(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Notices that hold, as of the last micro-batch or of the one before ``before``."""
    stored = _stored(spark, f"{out_dir}/notices", _NOTICES)
    stored = stored if before is None else stored.where(F.col("batch") < before)
    return _latest(stored, "camera_id", "spell_start").where("not withdrawn").drop("withdrawn", "batch")


def _changes(changed: DataFrame, out_dir: str, batch_id: int, threshold: float) -> DataFrame:
    """Notices that are new, changed or withdrawn now that the windows ``changed`` have new sums."""
    spark = changed.sparkSession
    touched = changed.groupBy("camera_id").agg(F.min("start").alias("first"), _after(F.max("start")).alias("last"))
    notices = current_notices(spark, out_dir, batch_id).withColumnRenamed("camera_id", "camera")
    near = touched.join(notices, (F.col("camera") == F.col("camera_id")) & (F.col("spell_end") >= F.col("first")) & (F.col("spell_start") <= F.col("last")), "left")
    # From here on only the cameras and times that the new sums can affect.
    spans = near.groupBy("camera_id").agg(F.least(F.min("first"), F.min("spell_start")).alias("first"), F.greatest(F.max("last"), F.max("spell_end")).alias("last")).persist()
    try:
        first, last = spans.agg(F.min("first"), F.max("last")).first()
        if first is None:
            return spark.createDataFrame([], _NOTICES).drop("batch")
        days = F.col("date").between(F.lit(first.date()), F.lit(last.date()))
        windows = _latest(_stored(spark, f"{out_dir}/windows", _WINDOWS).where((F.col("batch") <= batch_id) & days), "camera_id", "start")
        windows = windows.join(spans, "camera_id").where("start between first and last").select("camera_id", "start", "vehicles", "rows")
        new = congested_spells(windows, threshold).select("camera_id", "spell_start", F.struct("spell_end", "peak_density").alias("new"))
        old = near.where("spell_start is not null").select("camera_id", "spell_start", F.struct("spell_end", "peak_density").alias("old"))
        both = new.join(old, ["camera_id", "spell_start"], "full").where("not (new <=> old)")
        kept = F.coalesce("new", "old")
        found = both.select("camera_id", "spell_start", kept["spell_end"].alias("spell_end"), kept["peak_density"].alias("peak_density"), F.col("new").isNull().alias("withdrawn"))
        sinks.write_batch(found, f"{out_dir}/notices", batch_id)
    finally:
        spans.unpersist()
    return spark.read.schema(found.schema).parquet(sinks.batch_folder(f"{out_dir}/notices", batch_id))


def with_camera(notices: DataFrame, cameras: DataFrame) -> DataFrame:
    return lookup_join(notices, cameras.select("camera_id", "name", "lat", "lon"), "camera_id", "left")


def notice_writer(cameras: DataFrame, out_dir: str, threshold: float = 30.0, bootstrap_servers: str | None = None):
    """A ``foreachBatch`` function for ``window_sums`` of a stream in update mode. It stores
    the sums, then the notices they change, and publishes these to the alerts topic, with
    ``withdrawn`` set where a notice no longer holds. A repeated batch replaces its first attempt."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            dated = changed.withColumn("date", F.to_date("start"))
            dated.write.mode("overwrite").partitionBy("date").parquet(sinks.batch_folder(f"{out_dir}/windows", batch_id))
            notices = with_camera(_changes(changed, out_dir, batch_id, threshold), cameras)
            events.publish(events.encode_json(notices, "camera_id"), events.ALERTS_TOPIC, bootstrap_servers, f"{out_dir}/topics", batch_id)
        finally:
            changed.unpersist()

    return handle
