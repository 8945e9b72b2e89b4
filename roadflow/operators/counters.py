"""The cumulative ``total`` counter: per-row increments, restarts and logger runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import epoch_micros, seconds_between
from roadflow.operators.scans import previous_non_null
from roadflow.schemas import LOG_FIELDS

# Rows of one camera are scanned in blocks of this many seconds of time.
BLOCK_SECONDS = 3600


def _time_block(ts: str = "timestamp", seconds: int = BLOCK_SECONDS):
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000))


def with_counter_deltas(logs: DataFrame, keys: Sequence[str] = ("camera_id",)) -> DataFrame:
    """Add ``prev_total``, ``new_vehicles`` and ``restart`` to rows with a time and camera.

    Rows of a camera are ordered by timestamp, then id (nulls last), then total. The
    previous total is the nearest earlier non-null total. ``new_vehicles`` is the
    increment, or ``total`` itself on the first row and after a drop (a restart);
    null when ``total`` is null. Run this over all history before any period filter.
    """
    base = logs.filter(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())
    order_key = [F.col("timestamp")]
    if "id" in base.columns:
        order_key += [F.col("id").isNull(), F.col("id")]
    order_key.append(F.col("total"))
    d = previous_non_null(base, keys, order_key, "total", _time_block(), "prev_total")
    t, p = F.col("total"), F.col("prev_total")
    return d.withColumn(
        "new_vehicles",
        F.when(t.isNull(), F.lit(None)).when(p.isNull() | (t < p), t).otherwise(t - p).cast("int"),
    ).withColumn("restart", F.coalesce(t < p, F.lit(False)))


def counter_deltas(logs: DataFrame) -> DataFrame:
    """Vehicles newly counted per log row: id, timestamp, camera_id, total, new_vehicles."""
    return with_counter_deltas(logs).select("id", "timestamp", "camera_id", "total", "new_vehicles")


def dedupe_log_rows(logs: DataFrame) -> DataFrame:
    """One row per distinct nine-column record; the database id is ignored, nulls equal."""
    return logs.select(*LOG_FIELDS).dropDuplicates()


def session_segments(logs: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Rebuild logger runs: a camera's rows split where ``total`` falls or time gaps exceed
    ``max_gap_seconds``. Exact nine-column copies count once.

    An ordered pass over (camera, hour block) marks run starts and copies, which are
    adjacent in the full order, and sums up the runs of each block. One row per block then
    tells whether its first run goes on from the block before, and from which number on its
    runs count, so no task needs all rows or runs of a camera.
    """
    rows = logs.filter(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull() & F.col("total").isNotNull())
    order_cols = ["timestamp", "total", "car", "motorcycle", "bus", "truck", "person", "fps"]
    point = F.struct(*[F.col(c) for c in order_cols])

    def starts(total_before, time_before, total, time):
        """Whether a new run starts; null if there is no row before."""
        return (F.col(total) < total_before) | (seconds_between(time_before, F.col(time)) > max_gap_seconds)

    w = Window.partitionBy("camera_id", "_blk").orderBy(*order_cols)
    marked = rows.select("camera_id", _time_block().alias("_blk"), *order_cols).withColumns({
        "_start": starts(F.lag("total").over(w), F.lag("timestamp").over(w), "total", "timestamp"),
        "_copy": F.lag(point).over(w).eqNullSafe(point),
    })
    local = marked.withColumns({
        "_seg": F.sum(F.coalesce(F.col("_start"), F.lit(False)).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_last": F.coalesce(F.lead("_start").over(w), F.lit(True)),
    })
    segments = local.groupBy("camera_id", "_blk", "_seg").agg(
        F.min("timestamp").alias("_first_ts"),
        F.max("timestamp").alias("_last_ts"),
        F.count_if(~F.col("_copy")).alias("_rows"),
        F.max(F.when(F.coalesce("_start", F.lit(True)), F.col("total"))).alias("_first_total"),
        F.max(F.when(F.col("_last"), F.col("total"))).alias("_last_total"),
    )
    blocks = segments.groupBy("camera_id", "_blk").agg(
        F.min("_first_ts").alias("_first_ts"),
        F.max("_last_ts").alias("_last_ts"),
        F.min_by("_first_total", "_seg").alias("_first_total"),
        F.max_by("_last_total", "_seg").alias("_last_total"),
        F.max("_seg").alias("_more"),
    )
    chain = Window.partitionBy("camera_id").orderBy("_blk")
    new = starts(F.lag("_last_total").over(chain), F.lag("_last_ts").over(chain), "_first_total", "_first_ts")
    opened = blocks.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int"))
    until = F.sum(F.col("_new") + F.col("_more")).over(chain.rowsBetween(Window.unboundedPreceding, 0))
    numbers = opened.select("camera_id", "_blk", (until - F.col("_more")).alias("_number"))
    numbered = segments.join(numbers, ["camera_id", "_blk"]).withColumn("run_no", (F.col("_number") + F.col("_seg")).cast("int"))
    return numbered.groupBy("camera_id", "run_no").agg(
        F.min("_first_ts").alias("run_start"),
        F.max("_last_ts").alias("run_end"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.min_by("_first_total", "_blk").alias("first_total"),
        F.max_by("_last_total", "_blk").alias("last_total"),
    )


def true_flow_summary(logs: DataFrame) -> DataFrame:
    """Per camera and date: vehicles that passed (sum of increments), the busiest hour by
    that flow (earliest on ties) and the number of counter restarts."""
    d = with_counter_deltas(logs)
    hourly = d.groupBy("camera_id", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).agg(
        F.sum(F.coalesce("new_vehicles", F.lit(0))).cast("bigint").alias("flow_h"),
        F.count_if("restart").alias("restarts_h"),
    )
    daily = hourly.groupBy("camera_id", "date").agg(
        F.sum("flow_h").cast("bigint").alias("flow"),
        F.max(F.struct("flow_h", (-F.col("hour")).alias("neg_hour"))).alias("p"),
        F.sum("restarts_h").cast("bigint").alias("restarts"),
    )
    return daily.select(
        "camera_id",
        "date",
        "flow",
        (-F.col("p.neg_hour")).cast("int").alias("peak_hour"),
        F.col("p.flow_h").alias("peak_flow"),
        "restarts",
    )


def counter_restarts(logs: DataFrame) -> DataFrame:
    """Every row where a camera's counter fell: id, timestamp, camera_id, the total
    before and after. Several loggers writing one camera id show up here often."""
    d = with_counter_deltas(logs).filter(F.col("restart"))
    return d.select("id", "timestamp", "camera_id", F.col("prev_total").alias("total_before"), F.col("total").alias("total_after"))


def daily_camera_ranking(logs: DataFrame, top: int = 3) -> DataFrame:
    """Per date, the ``top`` cameras by true flow (sum of counter increments), with
    the flow and its share of the day's flow over all cameras; ties go to the
    smaller camera id."""
    d = with_counter_deltas(logs)
    daily = d.groupBy(F.to_date("timestamp").alias("date"), "camera_id").agg(
        F.sum(F.coalesce("new_vehicles", F.lit(0))).cast("bigint").alias("flow")
    )
    day = Window.partitionBy("date")
    ranked = daily.withColumn("rank", F.row_number().over(day.orderBy(F.desc("flow"), F.asc("camera_id"))).cast("int"))
    ranked = ranked.withColumn("day_flow", F.sum("flow").over(day))
    return ranked.filter(F.col("rank") <= top).select(
        "date", "rank", "camera_id", "flow", F.when(F.col("day_flow") != 0, F.col("flow") / F.col("day_flow")).alias("share")
    )
