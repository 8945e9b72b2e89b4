"""How vehicles move through the picture: where they stop and which way they go."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import VEHICLE_CLASS_IDS, epoch_micros, hour_start

_STOPS = "camera_id string, session_id bigint, track_id bigint, stop_start timestamp_ntz, stop_end timestamp_ntz, seconds double, class_id int, x double, y double"


def _vehicle_boxes(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Boxes of tracked vehicles with the time and height of their frame."""
    known = frames.dropDuplicates(["session_id", "frame_no"]).select("session_id", "frame_no", "ts", "height")
    boxes = detections.where(F.col("class_id").isin(*VEHICLE_CLASS_IDS) & F.col("track_id").isNotNull())
    x, y = ((F.col("bbox")[i] + F.col("bbox")[i + 2]) / 2 for i in (0, 1))
    return boxes.withColumns({"x": x, "y": y}).join(known, ["session_id", "frame_no"])


def stopped_vehicles(detections: DataFrame, frames: DataFrame, min_seconds: float = 30.0) -> DataFrame:
    """Stops of at least ``min_seconds``: a vehicle stands still while the centres of its
    boxes stay within the box that began the stop. Place and class are those of that box.

    Only vehicles in view for ``min_seconds`` are looked at box by box, each in order, with
    nothing held but the current stop."""
    boxes = _vehicle_boxes(detections, frames)
    key = ["session_id", "track_id"]
    long = boxes.groupBy(*key).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    long = long.where(F.timestamp_diff("MICROSECOND", "first", "last") >= min_seconds * 1e6).select(*key)
    columns = ["camera_id", *key, "ts", "class_id", "x", "y", "bbox"]
    ordered = boxes.join(long, key, "left_semi").repartition(*key).sortWithinPartitions(*key, "frame_no", "det_no").select(*columns, epoch_micros("ts").alias("at"))

    def stops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None

        def ended() -> Iterator[tuple]:
            if first and last["at"] - first["at"] >= min_seconds * 1e6:
                yield (*(first[c] for c in ("camera_id", *key, "ts")), last["ts"], (last["at"] - first["at"]) / 1e6, *(first[c] for c in ("class_id", "x", "y")))

        for batch in batches:
            found = []
            for box in batch.to_pylist():
                same = first and (box["session_id"], box["track_id"]) == (first["session_id"], first["track_id"])
                x1, y1, x2, y2 = first["bbox"][:4] if same else (0, 0, 0, 0)
                if not (same and x1 <= box["x"] <= x2 and y1 <= box["y"] <= y2):
                    found += ended()
                    first = box
                last = box
            if found:
                yield _batch(found)
        if found := list(ended()):
            yield _batch(found)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.float64(), pa.int32(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [c.split()[0] for c in _STOPS.split(", ")])

    return ordered.mapInArrow(stops, _STOPS)


def directional_flow(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Vehicles per camera and hour (of their last box) that went from the upper half of the
    picture to the lower one (``down``), the other way (``up``), or neither (``other``)."""
    boxes = _vehicle_boxes(detections, frames)
    box = F.struct("camera_id", "ts", (F.col("y") < F.col("height") / 2).alias("upper"))
    order = F.struct("frame_no", "det_no")
    ends = boxes.groupBy("session_id", "track_id").agg(F.min_by(box, order).alias("a"), F.max_by(box, order).alias("b"))
    down, up = F.col("a.upper") & ~F.col("b.upper"), ~F.col("a.upper") & F.col("b.upper")
    return ends.groupBy(F.col("b.camera_id").alias("camera_id"), hour_start(F.col("b.ts")).alias("hour_start")).agg(
        F.count_if(down).alias("down"), F.count_if(up).alias("up"), F.count_if(~down & ~up).alias("other")
    )
