"""Loggers that share a camera id: their interleaved ``total`` counters told apart.

Several loggers may write under one camera id, each with its own cumulative counter. A row
is taken for the next one of the run that fits best: the run whose last total is the
largest not above the row's own, if its last row is recent enough. A silence longer than
that ends all runs, so a camera's history is cut at silences and its parts are worked on
in parallel; within a part only the open runs are held.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import day_type, epoch_micros

MAX_GAP_SECONDS = 600
_RUNS = "camera_id string, timestamp timestamp_ntz, total int, part bigint, run bigint, new_vehicles bigint, seconds double"


class OpenRuns:
    """The runs of one camera that may go on, sorted by last total, then last time."""

    def __init__(self, max_gap: int):
        self._max_gap, self._runs, self._started, self._check = max_gap, [], 0, 64

    def add(self, at: int, total: int) -> tuple[int, int, int | None]:
        """The row's run, what it adds to the count, and the time since the run's last row
        (None if it starts the run). Rows come in order of time, then total."""
        place = bisect_right(self._runs, (total, at, self._started)) - 1
        while place >= 0 and at - self._runs[place][1] > self._max_gap:
            del self._runs[place]
            place -= 1
        if place >= 0:
            last_total, last_at, run = self._runs.pop(place)
            found = run, total - last_total, at - last_at
        else:
            self._started += 1
            found = self._started, total, None
        insort(self._runs, (total, at, found[0]))
        if len(self._runs) > self._check:  # runs that ended above all later totals
            self._runs = [r for r in self._runs if at - r[1] <= self._max_gap]
            self._check = 2 * len(self._runs) + 64
        return found


def _parts(rows: DataFrame, max_gap: int) -> DataFrame:
    """Adds ``part``, which changes where a camera is silent for longer than ``max_gap``
    seconds. An empty slot of that length between two others proves such a silence; slots
    are far fewer than rows."""
    slot = F.floor(epoch_micros("timestamp") / F.lit(max_gap * 1_000_000))
    rows = rows.withColumn("slot", slot)
    camera = Window.partitionBy("camera_id").orderBy("slot")
    start = F.when(F.coalesce(F.col("slot") - F.lag("slot").over(camera) > 1, F.lit(True)), F.col("slot"))
    slots = rows.select("camera_id", "slot").distinct().withColumn("start", start)
    parts = slots.select("camera_id", "slot", F.last("start", ignorenulls=True).over(camera).alias("part"))
    return rows.join(parts, ["camera_id", "slot"]).drop("slot")


def counter_runs(logs: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Rows with a time, camera and total, each once, with the run they belong to (``part``
    and ``run`` name it within the camera), ``new_vehicles``, by which they raise its
    counter, and ``seconds`` since its last row (null for its first one)."""
    known = logs.select("camera_id", "timestamp", "total").where("camera_id is not null and timestamp is not null and total is not null").distinct()
    ordered = _parts(known, max_gap).select("camera_id", "timestamp", "total", "part", epoch_micros("timestamp").alias("at"))
    ordered = ordered.repartition("camera_id", "part").sortWithinPartitions("camera_id", "part", "at", "total")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, runs = None, OpenRuns(0)
        for batch in batches:
            found = []
            for camera, part, at, total in zip(*(batch.column(c).to_pylist() for c in ("camera_id", "part", "at", "total")), strict=True):
                if (camera, part) != own:
                    own, runs = (camera, part), OpenRuns(max_gap * 1_000_000)
                run, new, gap = runs.add(at, total)
                found.append((run, new, None if gap is None else gap / 1e6))
            added = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *added], [*batch.schema.names[:4], "run", "new_vehicles", "seconds"])

    return ordered.mapInArrow(split, _RUNS)


def shared_camera_flow(logs: DataFrame) -> DataFrame:
    """Vehicles that passed each camera on each date, however many loggers wrote under its
    id, and the number of runs with rows on that date."""
    runs = counter_runs(logs).withColumn("date", F.to_date("timestamp"))
    by_run = runs.groupBy("camera_id", "date", "part", "run").agg(F.sum("new_vehicles").alias("flow"))
    return by_run.groupBy("camera_id", "date").agg(F.sum("flow").cast("bigint").alias("flow"), F.count(F.lit(1)).alias("runs"))


def average_daily_traffic(logs: DataFrame) -> DataFrame:
    """Vehicles expected at each camera on a whole weekday and weekend day: the sum of the
    rates of all hours of day that were observed, ``hours`` of 24."""
    going_on = counter_runs(logs).where("seconds is not null")
    hourly = going_on.groupBy("camera_id", day_type("timestamp").alias("day_type"), F.hour("timestamp").alias("hour")).agg(
        F.sum("new_vehicles").alias("vehicles"), F.sum("seconds").alias("seconds")
    )
    return hourly.where("seconds > 0").groupBy("camera_id", "day_type").agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.sum(F.col("vehicles") * 3600 / F.col("seconds")).alias("vehicles_per_day")
    )
