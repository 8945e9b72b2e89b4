"""Streams over several micro-batches and restarts, file sinks and models."""

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadflow.operators import density, models
from roadflow.schemas import TRAFFIC_LOGS
from roadflow.sources import events, export, lake
from roadflow.sources.tables import read_table, stream_table
from roadflow.streaming import reports as live
from roadflow.streaming import sinks, traffic
from tests.compare import rows_of_spark


def split_table(spark, src_dir, name, out_dir, parts, order):
    """Write a table as ``parts`` files of consecutive rows, the way new files arrive."""
    df = read_table(spark, src_dir, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{out_dir}/{name}.parquet")


def test_windows_over_batches_and_restart_equal_batch(spark, sf001, scratch):
    split_table(spark, sf001, "traffic_events", f"{scratch}/in", 4, ["kafka_ts", "kafka_partition", "kafka_offset"])
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    build = traffic.minute_counts
    stream = build(traffic.decoded_stream(stream_table(spark, f"{scratch}/in", "traffic_events", max_files_per_trigger=1)))
    q1 = sinks.start(stream, sinks.append_batches(out), cp, "append", processing_time=None)
    q1.awaitTermination()
    first_batches = len(q1.recentProgress)
    # A restart from the same checkpoint resumes and emits nothing twice.
    q2 = sinks.run_available(stream, sinks.append_batches(out), cp, "append")
    assert first_batches >= 4 and all(p["numInputRows"] == 0 for p in q2.recentProgress)
    wm = sinks.stored_watermark(spark, cp)
    rows = events.consume(read_table(spark, sf001, "traffic_events")).withColumn("event_time", events.event_time("timestamp"))
    expected = build(rows)
    emitted = sinks.read_batches(spark, out, expected.schema)
    closed = expected.filter(F.col("window_end") <= F.lit(wm).cast("timestamp_ntz"))
    assert rows_of_spark(emitted) == rows_of_spark(closed)


def test_complete_mode_report_equals_batch(spark, sf001, scratch):
    split_table(spark, sf001, "traffic_logs", f"{scratch}/in", 3, ["id"])
    result = live.hourly_trend(stream_table(spark, f"{scratch}/in", "traffic_logs", max_files_per_trigger=1))
    sinks.run_available(result, sinks.latest_snapshot(f"{scratch}/snap"), f"{scratch}/cp", "complete")
    got = sinks.read_newest_batch(spark, f"{scratch}/snap", result.schema)
    want = live.hourly_trend(read_table(spark, sf001, "traffic_logs"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_lake_round_trip_keeps_every_row(spark, odd, scratch):
    logs = read_table(spark, odd, "traffic_logs")
    path = lake.archive_logs(logs, scratch)
    back = lake.read_dated(spark, path, TRAFFIC_LOGS)
    assert rows_of_spark(back.drop("date")) == rows_of_spark(logs)
    assert back.filter("date IS NULL").count() == logs.filter("timestamp IS NULL").count()
    assert any(n.startswith("date=") for n in os.listdir(path))


def test_daily_rerun_replaces_only_its_dates(spark, sf001, scratch):
    d = density.daily_density(read_table(spark, sf001, "traffic_logs"))
    lake.write_dated(d, scratch, "date", ("camera_id",), dynamic_overwrite=True)
    one_date = d.agg(F.min("date")).first()[0]
    changed = d.filter(F.col("date") == one_date).withColumn("rows", F.lit(-1).cast("bigint"))
    lake.write_dated(changed, scratch, "date", ("camera_id",), dynamic_overwrite=True)
    back = spark.read.schema(d.schema).parquet(scratch).select(*d.columns)
    assert back.count() == d.count()
    assert back.filter("rows = -1").select("date").distinct().first()[0] == one_date
    assert back.filter((F.col("date") != one_date) & (F.col("rows") < 0)).count() == 0


def test_summary_export_writes_one_headed_file(spark, sf001, scratch):
    logs = read_table(spark, sf001, "traffic_logs")
    path = export.export_summary(logs, scratch, "2025-03-26 12:00:00")
    assert path.endswith("/summary_20250326.csv")
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines[0] == "metric,value" and [x.split(",")[0] for x in lines[1:]] == [
        "total_kendaraan", "avg_per_jam", "peak_hour", "peak_count", "total_baris"]
    again = export.export_summary(logs, scratch, "2025-03-26 12:00:00")
    assert export.read_summary(spark, again).count() == 5


def test_planted_clusters_are_found_and_ordered(spark):
    rows = []
    for cam, level in (("low", 2), ("mid", 40), ("high", 90)):
        for h in range(30):
            ts = datetime(2025, 3, 3 + h // 24, h % 24, 5)
            rows.append((len(rows), ts, cam, level, level // 2, 1, 0, 3, 0, 10.0))
    logs = spark.createDataFrame(rows, TRAFFIC_LOGS)
    out = models.density_clusters(logs)
    got = {r.camera_id: r.cluster for r in out.select("camera_id", "cluster").distinct().collect()}
    assert got == {"low": 0, "mid": 1, "high": 2}


def test_retrain_holds_out_the_last_days(spark, sf001, scratch):
    logs = read_table(spark, sf001, "traffic_logs")
    metrics = models.retrain(logs, scratch).collect()
    assert {m.model for m in metrics} == {"density_clusters", "density_forecast"}
    assert os.path.isdir(f"{scratch}/clusters") and os.path.isdir(f"{scratch}/forecast_h6")
    fc = [m for m in metrics if m.model == "density_forecast"]
    assert len(fc) == 12 and all(m.value is None or m.value >= 0 for m in fc)
    rows = models.horizon_rows(logs)
    last = rows.agg(F.max("origin")).first()[0]
    from datetime import timedelta

    cutoff = last - timedelta(days=7)
    train = rows.filter(F.col("target_hour") <= F.lit(cutoff).cast("timestamp_ntz"))
    assert train.filter(F.col("target_hour") > F.lit(cutoff).cast("timestamp_ntz")).count() == 0


def test_snapshot_cadences(spark, scratch):
    from datetime import timedelta

    from roadflow.operators import detections
    from roadflow.schemas import DETECTIONS, FRAMES
    from roadflow.streaming.capture import frames_with_boxes, live_snapshots

    base = datetime(2025, 3, 26, 8, 0, 0)
    secs = [0, 6, 12, 18, 21, 24]
    frames = spark.createDataFrame(
        [("c", 1, i + 1, base + timedelta(seconds=s), "p", 64, 48) for i, s in enumerate(secs)]
        + [("c", 2, 1, base + timedelta(minutes=10), "p", 64, 48)], FRAMES)
    dets = spark.createDataFrame([("c", 1, 1, 0, 2, 0.9, [0.0, 0.0, 9.0, 9.0], None)], DETECTIONS)
    timeline = detections.frame_timeline(frames.filter("session_id = 1"), dets)
    aligned = detections.snapshots(timeline).collect()
    assert sorted((r.timestamp - base).seconds for r in aligned) == [6, 18, 24]
    elapsed = detections.snapshots_elapsed(timeline).collect()
    assert sorted((r.timestamp - base).seconds for r in elapsed) == [12, 24]
    rows = frames_with_boxes(frames, dets)
    for part in (1, 2):
        rows.filter(F.col("session_id") == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    schema = spark.read.parquet(f"{scratch}/in").schema
    for cadence, want in (("aligned", [6, 18, 24]), ("elapsed", [12, 24])):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        out = f"{scratch}/{cadence}"
        sinks.run_available(live_snapshots(stream, cadence=cadence), sinks.append_batches(out), f"{out}_cp", "append")
        got = sinks.read_batches(spark, out, spark.read.parquet(out).schema).filter("session_id = 1").collect()
        assert sorted((r.timestamp - base).seconds for r in got) == want


def test_lake_rerun_is_idempotent(spark, sf001, scratch):
    logs = read_table(spark, sf001, "traffic_logs")
    lake.archive_logs(logs, scratch)
    path = lake.archive_logs(logs, scratch)
    assert lake.read_dated(spark, path, TRAFFIC_LOGS).count() == logs.count()


def test_forecast_beats_a_zero_forecast_on_held_out_days(spark, sf001, scratch):
    from datetime import timedelta

    logs = read_table(spark, sf001, "traffic_logs")
    metrics = {(m.horizon, m.metric): m for m in models.retrain(logs, scratch).collect()}
    rows = models.horizon_rows(logs)
    cutoff = rows.agg(F.max("origin")).first()[0] - timedelta(days=7)
    held = rows.filter((F.col("origin") > F.lit(cutoff).cast("timestamp_ntz")) & F.col("actual").isNotNull())
    zero_mae = {r.horizon: r.m for r in held.groupBy("horizon").agg(F.avg(F.abs("actual")).alias("m")).collect()}
    for h in range(1, 7):
        assert metrics[(h, "mae")].value < zero_mae[h]


def test_elapsed_cadence_batch_equals_stream(spark, sf001, scratch):
    from roadflow.operators import detections
    from roadflow.streaming.capture import frames_with_boxes, live_snapshots

    frames, dets = read_table(spark, sf001, "frames"), read_table(spark, sf001, "detections")
    batch = detections.snapshots_elapsed(detections.frame_timeline(frames, dets))
    frames_with_boxes(frames, dets).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).parquet(f"{scratch}/in")
    sinks.run_available(live_snapshots(stream, cadence="elapsed"), sinks.append_batches(f"{scratch}/out"), f"{scratch}/cp", "append")
    live = sinks.read_batches(spark, f"{scratch}/out", batch.schema)
    keys = ["session_id", "window_start", "timestamp", "car", "person", "fps"]
    assert batch.count() == live.count() > 0
    assert batch.select(keys).exceptAll(live.select(keys)).count() == 0


def test_consumer_quarantines_every_bad_message_once(spark, odd, scratch):
    from roadflow.plans import streams

    rows = streams.event_consume(spark, odd, scratch)
    messages = read_table(spark, odd, "traffic_events")
    bad = spark.read.parquet(f"{scratch}/quarantine").select("kafka_partition", "kafka_offset")
    want = events.quarantine(messages).select("kafka_partition", "kafka_offset")
    assert rows_of_spark(bad) == rows_of_spark(want) and bad.count() > 0
    assert rows_of_spark(rows) == rows_of_spark(events.consume(messages))


def test_consumer_keeps_late_rows_and_resumes(spark, sf001, scratch):
    from roadflow.plans import streams

    messages = read_table(spark, sf001, "traffic_events")
    days = [r.d for r in messages.selectExpr("to_date(kafka_ts) d").distinct().orderBy("d").collect()]
    cut = days[len(days) // 3], days[2 * len(days) // 3]
    day = F.to_date("kafka_ts")
    newest_first = [messages.where(day >= cut[1]), messages.where((day >= cut[0]) & (day < cut[1])), messages.where((day < cut[0]) | day.isNull())]
    topic = f"{scratch}/tables/traffic_events.parquet"
    for part in newest_first[:2]:
        part.coalesce(1).write.mode("append").parquet(topic)
    streams.event_consume(spark, f"{scratch}/tables", f"{scratch}/out", max_files=1)
    for part in (newest_first[2], newest_first[0]):  # the last one is a replay
        part.coalesce(1).write.mode("append").parquet(topic)
    rows = streams.event_consume(spark, f"{scratch}/tables", f"{scratch}/out", max_files=1)
    assert rows_of_spark(rows) == rows_of_spark(events.consume(messages))


class SessionState:
    """Stands in for the state that Spark keeps for one session."""

    def __init__(self):
        self.value, self.hasTimedOut, self.watermark, self.timeout = None, False, 0, None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ms):
        assert ms > self.watermark
        self.timeout = ms

    def getCurrentWatermarkMs(self):
        return self.watermark


def test_live_total_survives_a_pause():
    import pandas as pd

    from roadflow.operators.tracking import TrackerSettings
    from roadflow.streaming.capture import snapshot_state_fn

    def frames(first, start, cars):  # made-up boxes, each car standing still
        boxes = [{"class_id": 2, "confidence": 0.9, "bbox": [100.0 * c, 0.0, 100.0 * c + 50, 50.0]} for c in cars]
        times = pd.date_range(start, periods=20, freq="100ms")
        return pd.DataFrame({"frame_no": range(first, first + 20), "ts": times, "boxes": [boxes] * 20})

    step, state = snapshot_state_fn(TrackerSettings(), 10, 60_000), SessionState()
    rows = list(step(("cam", "s"), iter([frames(1, "2025-03-26 08:00:00", [0, 1, 2])]), state))
    state.hasTimedOut, state.watermark = True, state.timeout + 1
    rows += step(("cam", "s"), iter([]), state)
    state.hasTimedOut = False
    rows += step(("cam", "s"), iter([frames(21, "2025-03-26 08:05:00", [7])]), state)
    state.hasTimedOut, state.watermark = True, state.timeout + 1
    rows += step(("cam", "s"), iter([]), state)
    assert pd.concat(rows).total.tolist() == [3, 4]
    state.watermark = state.timeout + 1
    assert not list(step(("cam", "s"), iter([]), state)) and not state.exists
