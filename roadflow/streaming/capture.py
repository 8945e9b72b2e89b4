"""Streaming capture: track, count and emit snapshot rows per camera session.

Input is a stream of frames, one row per frame with its boxes in an array, so a
frame never spans micro-batches. Each session keeps, in the state store, its
tracker (live tracks only), which live tracks were already counted, the running
total, and the snapshot of the window in progress. A window's row is emitted
once a frame of a later window arrives, or when the session times out in event
time. Frames at or before the last processed frame of a session are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadflow.functions.columns import TRAFFIC_CLASS_IDS, VEHICLE_CLASS_IDS
from roadflow.operators.tracking import SessionTracker, TrackerSettings
from roadflow.sources.events import event_time

SNAPSHOT_SCHEMA = (
    "session_id bigint, window_start timestamp_ntz, timestamp timestamp_ntz, camera_id string, car int, "
    "motorcycle int, bus int, truck int, person int, total int, fps double"
)
STATE_SCHEMA = "state string"
_CLASS_COLUMNS = (("car", 2), ("motorcycle", 3), ("bus", 5), ("truck", 7), ("person", 0))


def frames_with_boxes(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """One row per distinct frame with an array of its boxes (empty for none)."""
    boxes = detections.groupBy("session_id", "frame_no").agg(
        F.sort_array(F.collect_list(F.struct("det_no", "class_id", "confidence", "bbox", "track_id"))).alias("boxes")
    )
    f = frames.dropDuplicates(["session_id", "frame_no"]).select("camera_id", "session_id", "frame_no", "ts")
    return f.join(boxes, ["session_id", "frame_no"], "left").withColumn("boxes", F.coalesce("boxes", F.array()))


#: How long a session without frames keeps its total and tracks: a day.
SESSION_MS = 24 * 3600 * 1000


def _window_start(ts: pd.Timestamp, seconds: int) -> pd.Timestamp:
    day = ts.normalize()
    return day + pd.Timedelta(seconds=((ts - day).total_seconds() // seconds) * seconds)


def _epoch_ms(ts: pd.Timestamp) -> int:
    return int((ts - pd.Timestamp("1970-01-01")).total_seconds() * 1000)


def _row(session_id, snap: dict) -> dict:
    fps = float(np.rint(snap["n"] / snap["s"] * 10.0) / 10.0) if snap["s"] > 0 else 0.0
    return {
        "session_id": session_id,
        "window_start": pd.Timestamp(snap["window_start"]),
        "timestamp": pd.Timestamp(snap["ts"]),
        "camera_id": snap["camera_id"],
        **{c: snap[c] for c, _ in _CLASS_COLUMNS},
        "total": snap["total"],
        "fps": float(fps),
    }


def snapshot_state_fn(settings: TrackerSettings, window_seconds: int, timeout_ms: int, cadence: str = "aligned", session_ms: int = SESSION_MS):
    """The per-session function for ``applyInPandasWithState``.

    ``cadence="aligned"`` emits one row per window aligned to whole multiples of
    ``window_seconds`` since midnight. ``cadence="elapsed"`` emits the current frame
    whenever ``window_seconds`` have passed since the last emission (the first timer
    starts at the session's first frame); the last partial interval is not written.

    After ``timeout_ms`` without frames the open window is written; the session's total
    and tracks stay for ``session_ms``, so counting goes on after a pause.
    """
    if cadence not in ("aligned", "elapsed"):
        raise ValueError(f"unknown cadence {cadence!r}")

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        camera_id, session_id = key
        if state.hasTimedOut:
            saved = json.loads(state.get[0])
            pending = saved["pending"]
            if cadence == "aligned":
                saved["pending"] = None
            expiry = _epoch_ms(pd.Timestamp(saved["prev_ts"])) + session_ms
            if expiry > state.getCurrentWatermarkMs():
                state.update((json.dumps(saved),))
                state.setTimeoutTimestamp(expiry)
            else:
                state.remove()
            if pending and cadence == "aligned":
                yield pd.DataFrame([_row(session_id, pending)])
            return
        saved = json.loads(state.get[0]) if state.exists else None
        tracker = SessionTracker.from_state(settings, saved["tracker"]) if saved else SessionTracker(settings)
        counted = set(saved["counted"]) if saved else set()
        total = saved["total"] if saved else 0
        last_frame = saved["last_frame"] if saved else 0
        prev_ts = pd.Timestamp(saved["prev_ts"]) if saved and saved["prev_ts"] else None
        pending = saved["pending"] if saved else None
        frames = pd.concat(list(batches), ignore_index=True).sort_values("frame_no")
        frames = frames[frames["frame_no"] > last_frame].drop_duplicates("frame_no")
        out = []
        for fno, ts, boxes in zip(frames["frame_no"], frames["ts"], frames["boxes"]):
            ts = pd.Timestamp(ts)
            classes = np.array([int(b["class_id"]) for b in boxes], dtype=int)
            counts = {c: int((classes == k).sum()) for c, k in _CLASS_COLUMNS}
            keep = [b for b in boxes if int(b["class_id"]) in TRAFFIC_CLASS_IDS]
            if keep:
                bx = np.array([np.asarray(b["bbox"], dtype=float)[:4] for b in keep])
                ids = tracker.step(bx, np.array([float(b["confidence"]) for b in keep]))
                for tid, b in zip(ids, keep):
                    if tid and int(b["class_id"]) in VEHICLE_CLASS_IDS and int(tid) not in counted:
                        counted.add(int(tid))
                        total += 1
            live = tracker.live_ids()
            counted &= live
            gap = (ts - prev_ts).total_seconds() if prev_ts is not None else None
            if cadence == "aligned":
                start = _window_start(ts, window_seconds)
                if pending and pd.Timestamp(pending["window_start"]) != start:
                    out.append(_row(session_id, pending))
                    pending = None
            else:
                start = pd.Timestamp(pending["window_start"]) if pending else ts
            if pending is None:
                pending = {"window_start": start.isoformat(), "n": 0, "s": 0.0}
            if gap is not None and gap > 0:
                pending["n"] += 1
                pending["s"] += gap
            pending.update({"ts": ts.isoformat(), "camera_id": camera_id, "total": total, **counts})
            if cadence == "elapsed" and (ts - start).total_seconds() >= window_seconds:
                out.append(_row(session_id, pending))
                pending = {"window_start": ts.isoformat(), "n": 0, "s": 0.0, "ts": ts.isoformat(),
                           "camera_id": camera_id, "total": total, **counts}
            prev_ts, last_frame = ts, int(fno)
        state.update((json.dumps({
            "tracker": tracker.to_state(), "counted": sorted(counted), "total": total, "last_frame": last_frame,
            "prev_ts": prev_ts.isoformat() if prev_ts is not None else None, "pending": pending,
        }),))
        if prev_ts is not None:
            # Once a whole window has passed, no later frame can belong to the open one.
            state.setTimeoutTimestamp(_epoch_ms(prev_ts) + max(timeout_ms, 1000 * window_seconds))
        if out:
            yield pd.DataFrame(out)

    return step


def live_snapshots(
    frame_stream: DataFrame,
    settings: TrackerSettings = TrackerSettings(),
    window_seconds: int = 10,
    lateness: str = "1 minute",
    idle_timeout_ms: int = 60_000,
    cadence: str = "aligned",
) -> DataFrame:
    """Snapshot rows from a stream of frames with boxes (see ``frames_with_boxes``).
    See ``snapshot_state_fn`` for the two cadences."""
    timed = frame_stream.withColumn("event_time", event_time("ts")).withWatermark("event_time", lateness)
    return timed.groupBy("camera_id", "session_id").applyInPandasWithState(
        snapshot_state_fn(settings, window_seconds, idle_timeout_ms, cadence),
        SNAPSHOT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )



_PENDING = T.StructType(
    [
        T.StructField(
            "pending",
            T.StructType(
                [
                    T.StructField("window_start", T.StringType()),
                    T.StructField("ts", T.StringType()),
                    T.StructField("camera_id", T.StringType()),
                    T.StructField("n", T.LongType()),
                    T.StructField("s", T.DoubleType()),
                    T.StructField("total", T.IntegerType()),
                ]
                + [T.StructField(c, T.IntegerType()) for c, _ in _CLASS_COLUMNS]
            ),
        )
    ]
)


def close_open_windows(spark, checkpoint: str, cadence: str = "aligned") -> DataFrame:
    """At the end of a bounded replay, the snapshot rows of the windows still open in
    the stream's state (read from its checkpoint). With ``cadence="elapsed"`` the
    last partial interval is not written, so there are none."""
    state = spark.read.format("statestore").load(checkpoint)
    p = F.from_json(F.col("value.groupState.state"), _PENDING).getField("pending")
    open_rows = state.select(F.col("key.session_id").alias("session_id"), p.alias("p")).filter(F.col("p").isNotNull())
    if cadence == "elapsed":
        open_rows = open_rows.filter(F.lit(False))
    fps = F.when(F.col("p.s") > 0, F.rint(F.col("p.n") / F.col("p.s") * 10.0) / 10.0).otherwise(F.lit(0.0))
    return open_rows.select(
        "session_id",
        F.col("p.window_start").try_cast("timestamp_ntz").alias("window_start"),
        F.col("p.ts").try_cast("timestamp_ntz").alias("timestamp"),
        F.col("p.camera_id").alias("camera_id"),
        *[F.col(f"p.{c}").alias(c) for c in ("car", "motorcycle", "bus", "truck", "person")],
        F.col("p.total").alias("total"),
        fps.alias("fps"),
    )
