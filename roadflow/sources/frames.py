"""Stored frame images as a frame table, from image files or from a table of pictures.

Nothing is left out silently: ``problem`` says why a frame can't be used (``missing`` or
``damaged`` picture, or a file ``name`` that tells no frame), and is null for all others.

Files live under a clip folder as ``<camera>/<session>/<frame_no>_<epoch_ms>.<ext>``.
Spark's image source decodes PNG and JPEG on the executors; the path gives the
camera, session, frame number and capture time (epoch milliseconds of the naive
wall-clock time).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.columns import ntz
from roadflow.sources.pictures import png_pixels

PATH_PATTERN = r"([^/]+)/(\d+)/(\d+)_(\d+)\.[A-Za-z0-9]+$"


def frame_keys(path):
    """camera_id, session_id, frame_no and ts parsed from a frame file path."""
    return [
        F.regexp_extract(path, PATH_PATTERN, 1).alias("camera_id"),
        F.regexp_extract(path, PATH_PATTERN, 2).try_cast("bigint").alias("session_id"),
        F.regexp_extract(path, PATH_PATTERN, 3).try_cast("bigint").alias("frame_no"),
        F.timestamp_add("MILLISECOND", F.regexp_extract(path, PATH_PATTERN, 4).try_cast("bigint"), ntz("1970-01-01 00:00:00")).alias("ts"),
    ]


def scan_frames(spark: SparkSession, clip_dir: str, glob: str = "*.{png,jpg,jpeg}") -> DataFrame:
    """Image files: the frame table columns, ``problem``, and the decoded ``image`` struct
    (height, width, nChannels, mode, data)."""
    images = spark.read.format("image").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(clip_dir)
    origin = F.col("image.origin")
    keyed = images.select(*frame_keys(origin), origin.alias("path"), F.col("image.width").alias("width"), F.col("image.height").alias("height"), "image")
    numbered = F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    return keyed.withColumn("problem", F.when(~numbered, "name").when(F.col("height") < 0, "damaged"))


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for image in batch.column("image"):
            try:
                height, width, _ = png_pixels(image.as_py()).shape if image.is_valid else (None, None, None)
                found.append((width, height, None if image.is_valid else "missing"))
            except ValueError:
                found.append((None, None, "damaged"))
        added = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.string()), strict=True)] if found else []
        if added:
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *added], [*batch.schema.names[:4], "width", "height", "problem"])


def scan_pictures(images: DataFrame) -> DataFrame:
    """Each frame of a table of pictures once, with its size and ``problem``. Every picture is
    decoded where it is read; only its size goes on. Of repeated frames a readable one counts."""
    keys = "camera_id string, session_id bigint, frame_no bigint, ts timestamp_ntz"
    sized = images.select("camera_id", "session_id", "frame_no", "ts", "image").mapInArrow(_sizes, f"{keys}, width int, height int, problem string")
    best = F.min_by(F.struct("camera_id", "ts", "width", "height", "problem"), F.struct(F.col("problem").isNotNull(), "ts", "problem")).alias("f")
    return sized.groupBy("session_id", "frame_no").agg(best).select("f.camera_id", "session_id", "frame_no", "f.ts", "f.width", "f.height", "f.problem")


def frame_table(images: DataFrame) -> DataFrame:
    """The frames without pixels, from ``scan_frames`` or from a table of pictures."""
    if "problem" not in images.columns:
        return scan_pictures(images)
    return images.select("camera_id", "session_id", "frame_no", "ts", "path", "width", "height", "problem")
