"""Multi-object tracking of detection boxes, every camera session in parallel.

A tracking-by-detection pass after ByteTrack (Zhang et al., ECCV 2022): each
track's box is predicted with constant velocity; high-score boxes are matched to
tracks by IoU first, then the tracks left over are matched to low-score boxes,
and unmatched high-score boxes start new tracks. Tracks age only on frames that
have boxes, and are dropped after ``max_lost`` such frames without a match.

Tracking is sequential within a session, so sessions are the unit of
parallelism: rows are hash-partitioned by session, sorted by frame, and streamed
through ``mapInPandas`` batch by batch; memory holds only the live tracks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.detections import class_filter
from roadflow.schemas import DETECTIONS

TRACKED_SCHEMA = DETECTIONS


@dataclass(frozen=True)
class TrackerSettings:
    high_score: float = 0.6
    low_score: float = 0.1
    min_iou: float = 0.2
    max_lost: int = 30


def iou_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """IoU of every box in ``a`` (n x 4) with every box in ``b`` (m x 4)."""
    if len(a) == 0 or len(b) == 0:
        return np.zeros((len(a), len(b)))
    x1 = np.maximum(a[:, None, 0], b[None, :, 0])
    y1 = np.maximum(a[:, None, 1], b[None, :, 1])
    x2 = np.minimum(a[:, None, 2], b[None, :, 2])
    y2 = np.minimum(a[:, None, 3], b[None, :, 3])
    inter = np.maximum(x2 - x1, 0.0) * np.maximum(y2 - y1, 0.0)
    area_a = (a[:, 2] - a[:, 0]) * (a[:, 3] - a[:, 1])
    area_b = (b[:, 2] - b[:, 0]) * (b[:, 3] - b[:, 1])
    union = area_a[:, None] + area_b[None, :] - inter
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(union > 0, inter / union, 0.0)


def greedy_match(iou: np.ndarray, min_iou: float) -> list[tuple[int, int]]:
    """Pairs (row, col) taken in order of falling IoU (ties by row, then column),
    each row and column at most once, IoU at least ``min_iou``."""
    pairs: list[tuple[int, int]] = []
    if iou.size == 0:
        return pairs
    work = iou.copy()
    cols = work.shape[1]
    for _ in range(min(work.shape)):
        r, c = divmod(int(work.argmax()), cols)
        if work[r, c] < min_iou:
            break
        pairs.append((r, c))
        work[r, :] = -1.0
        work[:, c] = -1.0
    return pairs


class SessionTracker:
    """Tracker state of one camera session (live tracks only, as arrays);
    ``step`` takes one frame's boxes."""

    def __init__(self, settings: TrackerSettings):
        self.s = settings
        self.ids = np.zeros(0, dtype=np.int64)
        self.boxes = np.zeros((0, 4))
        self.velocity = np.zeros((0, 4))
        self.lost = np.zeros(0, dtype=np.int64)
        self.next_id = 1

    def step(self, boxes: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Track ids for the boxes of one frame (0 where a box stays untracked)."""
        out = np.zeros(len(boxes), dtype=np.int64)
        high = np.flatnonzero(scores >= self.s.high_score)
        low = np.flatnonzero((scores >= self.s.low_score) & (scores < self.s.high_score))
        preds = self.boxes + self.velocity * (self.lost + 1)[:, None]
        iou = iou_matrix(preds, boxes)
        track_of = np.full(len(boxes), -1)
        matched = np.zeros(len(self.ids), dtype=bool)
        for r, c in greedy_match(iou[:, high], self.s.min_iou):
            track_of[high[c]] = r
            matched[r] = True
        rest = np.flatnonzero(~matched)
        if len(rest) and len(low):
            for r, c in greedy_match(iou[np.ix_(rest, low)], self.s.min_iou):
                track_of[low[c]] = rest[r]
                matched[rest[r]] = True
        dets = np.flatnonzero(track_of >= 0)
        rows = track_of[dets]
        if len(rows):
            self.velocity[rows] = (boxes[dets] - self.boxes[rows]) / (self.lost[rows] + 1)[:, None]
            self.boxes[rows] = boxes[dets]
            out[dets] = self.ids[rows]
        self.lost = np.where(matched, 0, self.lost + 1)
        new = high[track_of[high] < 0]
        if len(new):
            new_ids = np.arange(self.next_id, self.next_id + len(new), dtype=np.int64)
            self.next_id += len(new)
            out[new] = new_ids
            self.ids = np.concatenate([self.ids, new_ids])
            self.boxes = np.vstack([self.boxes, boxes[new].astype(float)])
            self.velocity = np.vstack([self.velocity, np.zeros((len(new), 4))])
            self.lost = np.concatenate([self.lost, np.zeros(len(new), dtype=np.int64)])
        keep = self.lost <= self.s.max_lost
        if not keep.all():
            self.ids, self.boxes = self.ids[keep], self.boxes[keep]
            self.velocity, self.lost = self.velocity[keep], self.lost[keep]
        return out

    def live_ids(self) -> set[int]:
        return set(self.ids.tolist())

    def to_state(self) -> dict:
        """Plain values for a state store: live tracks and the next id."""
        tracks = [[int(i), b.tolist(), v.tolist(), int(n)] for i, b, v, n in zip(self.ids, self.boxes, self.velocity, self.lost)]
        return {"next_id": self.next_id, "tracks": tracks}

    @classmethod
    def from_state(cls, settings: TrackerSettings, state: dict) -> "SessionTracker":
        tracker = cls(settings)
        tracker.next_id = int(state["next_id"])
        tracks = state["tracks"]
        if tracks:
            tracker.ids = np.array([t[0] for t in tracks], dtype=np.int64)
            tracker.boxes = np.array([t[1] for t in tracks], dtype=float)
            tracker.velocity = np.array([t[2] for t in tracks], dtype=float)
            tracker.lost = np.array([t[3] for t in tracks], dtype=np.int64)
        return tracker


def _track_batches(batches: Iterator[pd.DataFrame], settings: TrackerSettings) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by (session_id, _chunk, frame_no, det_no); each
    (session, chunk) is tracked from a fresh state. A frame may be split across
    Arrow batches, so the last frame of a batch waits for the next one."""
    tracker: SessionTracker | None = None
    session = None
    pending = None

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        nonlocal tracker, session
        out_ids = np.zeros(len(rows), dtype=np.int64)
        sess = rows["session_id"].to_numpy() * (1 << 24) + rows["_chunk"].to_numpy()
        frames = rows["frame_no"].to_numpy()
        boxes = np.array([np.asarray(b, dtype=float)[:4] for b in rows["bbox"]]).reshape(-1, 4)
        scores = rows["confidence"].to_numpy(dtype=float)
        starts = np.flatnonzero(np.r_[True, (sess[1:] != sess[:-1]) | (frames[1:] != frames[:-1])])
        ends = np.r_[starts[1:], len(rows)]
        for a, b in zip(starts, ends):
            if sess[a] != session:
                session, tracker = sess[a], SessionTracker(settings)
            out_ids[a:b] = tracker.step(boxes[a:b], scores[a:b])
        result = rows.copy()
        result["track_id"] = pd.array(np.where(out_ids > 0, out_ids, 0), dtype="Int64")
        result.loc[out_ids == 0, "track_id"] = pd.NA
        return result

    for batch in batches:
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        if batch.empty:
            continue
        last_s, last_c, last_f = batch["session_id"].iloc[-1], batch["_chunk"].iloc[-1], batch["frame_no"].iloc[-1]
        tail = (batch["session_id"] == last_s) & (batch["_chunk"] == last_c) & (batch["frame_no"] == last_f)
        pending = batch[tail]
        done = batch[~tail]
        if len(done):
            yield run(done.reset_index(drop=True))
    if pending is not None and len(pending):
        yield run(pending.reset_index(drop=True))


# Long sessions are tracked in chunks of this many frame numbers, in parallel; each
# chunk first re-tracks the last OVERLAP_FRAMES frames of the chunk before it, and
# tracks are linked across the boundary through the boxes both passes saw.
CHUNK_FRAMES = 100_000
OVERLAP_FRAMES = 300
_LOCAL_BITS = 24


def _local_tracks(boxes: DataFrame, settings: TrackerSettings, chunk_frames: int, overlap: int, n: int) -> DataFrame:
    chunk = F.floor(F.col("frame_no") / F.lit(chunk_frames))
    natural = boxes.withColumn("_chunk", chunk).withColumn("_copy", F.lit(False))
    chunk_end = (chunk + 1) * chunk_frames
    lead = (
        boxes.filter(F.col("frame_no") >= chunk_end - overlap)
        .withColumn("_chunk", chunk + 1)
        .withColumn("_copy", F.lit(True))
    )
    ordered = (
        natural.unionByName(lead)
        .repartition(n, "session_id", "_chunk")
        .sortWithinPartitions("session_id", "_chunk", "frame_no", "det_no")
    )
    schema = T.StructType(TRACKED_SCHEMA.fields + [T.StructField("_chunk", T.LongType()), T.StructField("_copy", T.BooleanType())])
    return ordered.mapInPandas(lambda it: _track_batches(it, settings), schema)


def _links(local: DataFrame, chunk_frames: int, overlap: int) -> DataFrame:
    """Mutual best matches between a chunk's tracks and the previous chunk's, over the
    warmed-up second half of the overlap: (session_id, key, parent) as track keys."""
    warm = F.col("frame_no") >= F.col("_chunk") * chunk_frames - overlap // 2
    copies = local.filter(F.col("_copy") & F.col("track_id").isNotNull() & warm).select(
        "session_id", "frame_no", "det_no", "_chunk", F.col("track_id").alias("b")
    )
    own = local.filter(~F.col("_copy") & F.col("track_id").isNotNull()).select(
        "session_id", "frame_no", "det_no", F.col("track_id").alias("a")
    )
    counts = copies.join(own, ["session_id", "frame_no", "det_no"]).groupBy("session_id", "_chunk", "b", "a").count()
    best_a = counts.groupBy("session_id", "_chunk", "b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a"))
    best_b = counts.groupBy("session_id", "_chunk", "a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    mutual = best_a.join(best_b, ["session_id", "_chunk", "a", "b"])
    return mutual.select(
        "session_id",
        (F.col("_chunk") * (1 << _LOCAL_BITS) + F.col("b")).alias("key"),
        ((F.col("_chunk") - 1) * (1 << _LOCAL_BITS) + F.col("a")).alias("parent"),
    )


def _chain_heads(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve every track key to the first key of its chain of links by pointer
    jumping; each round halves the remaining distance and is checkpointed."""
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from roadflow.plans.workspace import shared_dir

        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/roadflow/rdd-checkpoints")
    anc = nodes.join(links, ["session_id", "key"], "left").select(
        "session_id", "key", F.coalesce("parent", "key").alias("anc")
    ).checkpoint()
    while True:
        up = anc.select("session_id", F.col("key").alias("anc"), F.col("anc").alias("_up"))
        step = anc.join(up, ["session_id", "anc"], "left").select(
            "session_id", "key", "anc", F.coalesce("_up", "anc").alias("_next")
        )
        step = step.checkpoint()
        if step.filter(F.col("_next") != F.col("anc")).limit(1).count() == 0:
            return step.select("session_id", "key", F.col("_next").alias("head"))
        anc = step.select("session_id", "key", F.col("_next").alias("anc"))


def track_objects(
    detections: DataFrame,
    settings: TrackerSettings = TrackerSettings(),
    partitions: int | None = None,
    chunk_frames: int = CHUNK_FRAMES,
    overlap_frames: int = OVERLAP_FRAMES,
) -> DataFrame:
    """Traffic-class boxes with ``track_id`` assigned by the tracker (null for boxes
    left unmatched). Sessions, and chunks of long sessions, are tracked in parallel;
    a session that fits in one chunk gets ids 1, 2, ... in order of appearance, and
    ids of later chunks continue the chains they link to."""
    cols = [c for c in TRACKED_SCHEMA.fieldNames() if c != "track_id"]
    boxes = class_filter(detections).select(*cols, F.lit(None).cast("bigint").alias("track_id"))
    n = partitions or int(detections.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = _local_tracks(boxes, settings, chunk_frames, overlap_frames, n).persist()
    natural = local.filter(~F.col("_copy"))
    key = F.col("_chunk") * (1 << _LOCAL_BITS) + F.col("track_id")
    if local.filter(F.col("_copy")).limit(1).count() == 0:
        return natural.select(*cols, key.alias("track_id")).select(*TRACKED_SCHEMA.fieldNames())
    nodes = natural.filter(F.col("track_id").isNotNull()).select("session_id", key.alias("key")).distinct()
    heads = _chain_heads(nodes, _links(local, chunk_frames, overlap_frames))
    out = natural.withColumn("key", key).join(heads, ["session_id", "key"], "left")
    return out.select(*cols, F.col("head").alias("track_id")).select(*TRACKED_SCHEMA.fieldNames())
