"""From per-frame detection boxes to counts, running totals, frame rates and
snapshot log rows.

Frames and boxes join on ``(session_id, frame_no)``. Frame numbers spread a
session over many tasks, so a long session does not become a hot key; ordered
per-session scans run in blocks of frame numbers (see ``scans``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    TRAFFIC_CLASS_IDS,
    VEHICLE_CLASS_IDS,
    class_label,
    floor_time,
    round1,
    seconds_between,
)
from roadflow.operators.scans import carry_into_blocks

# Per-session scans run over blocks of this many frame numbers.
FRAME_BLOCK = 65_536
FRAME_KEY = ["session_id", "frame_no"]
_CLASS_BY_ID = (("person", 0), ("car", 2), ("motorcycle", 3), ("bus", 5), ("truck", 7))


def _frame_block():
    return F.floor(F.col("frame_no") / F.lit(FRAME_BLOCK))


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame; listed-twice rows are copies."""
    return frames.dropDuplicates(FRAME_KEY)


def is_vehicle(class_id: str = "class_id"):
    return F.col(class_id).isin(*VEHICLE_CLASS_IDS)


def class_filter(detections: DataFrame) -> DataFrame:
    """Keep boxes of the traffic classes (person, car, motorcycle, bus, truck)."""
    return detections.filter(F.col("class_id").isin(*TRAFFIC_CLASS_IDS))


def vehicle_boxes(detections: DataFrame) -> DataFrame:
    """Vehicle boxes with corners truncated toward zero to integers."""
    return detections.filter(is_vehicle()).select(
        "camera_id",
        "session_id",
        "frame_no",
        "det_no",
        "class_id",
        F.transform("bbox", lambda x: x.cast("int")).alias("bbox"),
    )


def track_labels(detections: DataFrame) -> DataFrame:
    """A display label such as ``car #12`` per traffic-class box (``#None`` when untracked)."""
    label = F.concat(
        class_label("class_id"), F.lit(" #"), F.coalesce(F.col("track_id").cast("string"), F.lit("None"))
    )
    return class_filter(detections).select(
        "camera_id", "session_id", "frame_no", "det_no", "class_id", "track_id", label.alias("label")
    )


def frame_class_counts(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Boxes per class in every frame, before filtering and tracking; empty frames count 0."""
    counts = detections.groupBy(*FRAME_KEY).agg(
        *[F.count_if(F.col("class_id") == k).alias(n) for n, k in _CLASS_BY_ID],
        F.count_if(~F.col("class_id").isin(*TRAFFIC_CLASS_IDS)).alias("others"),
    )
    f = distinct_frames(frames).select("camera_id", *FRAME_KEY)
    names = [n for n, _ in _CLASS_BY_ID] + ["others"]
    return f.join(counts, FRAME_KEY, "left").select(
        "camera_id", *FRAME_KEY, *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in names]
    )


def active_objects(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Tracked traffic-class boxes per frame, persons included; empty frames count 0."""
    tracked = class_filter(detections).filter(F.col("track_id").isNotNull())
    counts = tracked.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("active"))
    f = distinct_frames(frames).select("camera_id", *FRAME_KEY)
    return f.join(counts, FRAME_KEY, "left").select(
        "camera_id", *FRAME_KEY, F.coalesce("active", F.lit(0)).cast("int").alias("active")
    )


def unique_vehicles(detections: DataFrame) -> DataFrame:
    """Distinct non-null track ids ever seen with a vehicle class, per camera session."""
    return detections.groupBy("camera_id", "session_id").agg(
        F.count_distinct(F.when(is_vehicle(), F.col("track_id"))).alias("vehicles")
    )


def first_vehicle_frames(detections: DataFrame) -> DataFrame:
    """Per session and frame, the number of tracks first seen there with a vehicle class."""
    firsts = (
        detections.filter(is_vehicle() & F.col("track_id").isNotNull())
        .groupBy("session_id", "track_id")
        .agg(F.min("frame_no").alias("frame_no"))
    )
    return firsts.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("counted"))


def _scan_frames(frames: DataFrame, events: DataFrame | None) -> DataFrame:
    """One ordered pass per session over frame rows (and vehicle-count events):
    ``prev_ts``, the time of the previous distinct frame, and ``running``, the
    tracks counted at or before the frame. Listed-twice frames are dropped inside
    the pass. Rows are partitioned by (session, frame block); what flows across
    block boundaries comes from small per-block aggregates of the inputs."""
    blk = _frame_block()
    f = frames.select("camera_id", *FRAME_KEY, "ts", F.lit(0).cast("bigint").alias("counted"), F.lit(1).alias("_kind"))
    f = f.withColumn("_blk", blk)
    tails = frames.groupBy("session_id", blk.alias("_blk")).agg(F.max_by("ts", "frame_no").alias("ts"))
    rows = f
    sum_cols = []
    if events is not None:
        ev = events.select(
            F.lit(None).cast("string").alias("camera_id"), *FRAME_KEY, F.lit(None).cast("timestamp_ntz").alias("ts"),
            "counted", F.lit(0).alias("_kind"),
        ).withColumn("_blk", blk)
        rows = f.unionByName(ev)
        ev_tails = ev.groupBy("session_id", "_blk").agg(F.sum("counted").alias("counted"))
        tails = tails.join(ev_tails, ["session_id", "_blk"], "full")
        sum_cols = ["counted"]
    carry = carry_into_blocks(tails, ["session_id"], ["ts"], sum_cols)
    order = Window.partitionBy("session_id", "_blk").orderBy("frame_no")
    earlier = order.rangeBetween(Window.unboundedPreceding, -1)
    upto = order.rangeBetween(Window.unboundedPreceding, 0)
    j = rows.join(carry, ["session_id", "_blk"], "left")
    cols = [F.coalesce(F.last("ts", ignorenulls=True).over(earlier), F.col("_carry_ts")).alias("prev_ts")]
    if events is not None:
        cols.append((F.sum("counted").over(upto) + F.coalesce("_carry_counted", F.lit(0))).alias("running"))
    scanned = j.select("camera_id", *FRAME_KEY, "ts", "_kind", "_blk", *cols).filter(F.col("_kind") == 1)
    # Copies share (session, block, frame), so this needs no further shuffle.
    return scanned.dropDuplicates(["session_id", "_blk", "frame_no"]).drop("_kind", "_blk")


def running_vehicle_count(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """For every frame, the distinct vehicle tracks counted so far in its session."""
    s = _scan_frames(frames, first_vehicle_frames(detections))
    return s.select("camera_id", *FRAME_KEY, F.col("running").cast("bigint"))


def frame_gaps(frames: DataFrame) -> DataFrame:
    """Distinct frames with ``gap_s``: seconds since the previous frame of the session
    in frame-number order (null on the first)."""
    s = _scan_frames(frames, None)
    return s.select("camera_id", *FRAME_KEY, "ts", seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_s"))


def frame_rate(frames: DataFrame) -> DataFrame:
    """Frames per second per session over aligned one-second windows of frame time.

    Only frames with a positive gap count: fps = their number / the sum of their gaps.
    """
    g = frame_gaps(frames).filter(F.col("gap_s") > 0)
    return g.groupBy("camera_id", "session_id", floor_time("ts", 1).alias("second_start")).agg(
        (F.count(F.lit(1)) / F.sum("gap_s")).alias("fps")
    )


def track_summary(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Per tracked object: first and last frame, boxes, dominant class (smaller id on
    ties), whether it was ever a vehicle, and seconds on screen."""
    per_class = (
        detections.filter(F.col("track_id").isNotNull())
        .groupBy("camera_id", "session_id", "track_id", "class_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("frame_no").alias("_f"), F.max("frame_no").alias("_l"))
    )
    tracks = per_class.groupBy("camera_id", "session_id", "track_id").agg(
        F.min("_f").alias("first_frame"),
        F.max("_l").alias("last_frame"),
        F.sum("_n").alias("boxes"),
        F.max(F.struct("_n", (-F.col("class_id")).alias("_neg"))).alias("_mode"),
        F.max(is_vehicle()).alias("vehicle"),
    )
    # Both ends of every track are looked up in one join of the frame table.
    ends = tracks.select(
        "session_id", "track_id", F.explode(F.array("first_frame", "last_frame")).alias("frame_no")
    ).distinct()
    times = distinct_frames(frames).select("session_id", "frame_no", "ts")
    spans = ends.join(times, FRAME_KEY).groupBy("session_id", "track_id").agg(
        F.min_by("ts", "frame_no").alias("_t0"), F.max_by("ts", "frame_no").alias("_t1"),
        F.min("frame_no").alias("_f0"), F.max("frame_no").alias("_f1"),
    )
    j = tracks.join(spans, ["session_id", "track_id"], "left")
    t0 = F.when(F.col("_f0") == F.col("first_frame"), F.col("_t0"))
    t1 = F.when(F.col("_f1") == F.col("last_frame"), F.col("_t1"))
    return j.select(
        "camera_id",
        "session_id",
        "track_id",
        "first_frame",
        "last_frame",
        F.col("boxes").cast("bigint"),
        (-F.col("_mode._neg")).cast("int").alias("class_id"),
        "vehicle",
        seconds_between(t0, t1).alias("seconds"),
    )


def approx_unique_vehicles(detections: DataFrame, frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vehicle tracks per camera and date (HyperLogLog++, relative standard
    deviation ``rsd``). A vehicle track has a vehicle box somewhere in its session; it
    counts on each date where it has any box."""
    dated = distinct_frames(frames).select(*FRAME_KEY, F.to_date("ts").alias("date"))
    boxes = detections.join(dated, FRAME_KEY)
    per = boxes.groupBy("camera_id", "session_id", "track_id", "date").agg(F.max(is_vehicle()).alias("_v"))
    ever = F.max("_v").over(Window.partitionBy("session_id", "track_id"))
    per = per.withColumn("_vehicle_track", F.col("track_id").isNotNull() & ever)
    return per.groupBy("camera_id", "date").agg(
        F.approx_count_distinct(F.when(F.col("_vehicle_track"), F.xxhash64("session_id", "track_id")), rsd).alias(
            "vehicles"
        )
    )


def frame_timeline(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Every distinct frame with its time, gap to the previous frame, per-class box
    counts and the running vehicle count of its session."""
    s = _scan_frames(frames, first_vehicle_frames(detections))
    counts = detections.groupBy(*FRAME_KEY).agg(*[F.count_if(F.col("class_id") == k).alias(n) for n, k in _CLASS_BY_ID])
    j = s.join(counts, FRAME_KEY, "left")
    return j.select(
        "camera_id",
        *FRAME_KEY,
        "ts",
        seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_s"),
        *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n, _ in _CLASS_BY_ID],
        "running",
    )


def snapshots(timeline: DataFrame, window_seconds: int = 10) -> DataFrame:
    """One log row per session and aligned window: the last frame's time, its class
    counts and running total, and the frame rate over the window's frames."""
    w = timeline.withColumn("window_start", floor_time("ts", window_seconds))
    last = F.struct(
        "camera_id", "ts", "car", "motorcycle", "bus", "truck", "person", F.col("running").alias("total")
    )
    positive = F.col("gap_s") > 0
    agg = w.groupBy("session_id", "window_start").agg(
        F.max_by(last, F.col("frame_no")).alias("_f"),
        F.count_if(positive).alias("_n"),
        F.sum(F.when(positive, F.col("gap_s"))).alias("_s"),
    )
    fps = F.coalesce(round1(F.try_divide(F.col("_n").cast("double"), F.col("_s"))), F.lit(0.0))
    return agg.select(
        "session_id",
        "window_start",
        F.col("_f.ts").alias("timestamp"),
        F.col("_f.camera_id").alias("camera_id"),
        *[F.col(f"_f.{c}").alias(c) for c in ("car", "motorcycle", "bus", "truck", "person")],
        F.col("_f.total").cast("int").alias("total"),
        fps.alias("fps"),
    )


def _elapsed_rows(batches, window_seconds: int):
    cols = ["session_id", "window_start", "timestamp", "camera_id", "car", "motorcycle", "bus", "truck", "person", "total", "fps"]
    session = start = None
    n, s = 0, 0.0
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.session_id != session:
                session, start, n, s = row.session_id, row.ts, 0, 0.0
            if row.gap_s is not None and not pd.isna(row.gap_s) and row.gap_s > 0:
                n, s = n + 1, s + float(row.gap_s)
            if (row.ts - start).total_seconds() >= window_seconds:
                fps = float(np.rint(n / s * 10.0) / 10.0) if s > 0 else 0.0
                out.append((row.session_id, start, row.ts, row.camera_id, row.car, row.motorcycle, row.bus, row.truck,
                            row.person, int(row.running), fps))
                start, n, s = row.ts, 0, 0.0
        if out:
            yield pd.DataFrame(out, columns=cols)


def snapshots_elapsed(timeline: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Snapshot rows on an elapsed-time cadence: a session's timer starts at its first
    frame, and the current frame is written whenever ``window_seconds`` have passed
    since the last write; the last partial interval is not written. Each session is
    one sequential pass (every write depends on the one before)."""
    schema = (
        "session_id bigint, window_start timestamp_ntz, timestamp timestamp_ntz, camera_id string, car int, "
        "motorcycle int, bus int, truck int, person int, total int, fps double"
    )
    n = int(timeline.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = timeline.repartition(n, "session_id").sortWithinPartitions("session_id", "frame_no")
    return ordered.mapInPandas(lambda it: _elapsed_rows(it, window_seconds), schema)
