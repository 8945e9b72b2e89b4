"""Streaming jobs over a table folder.

Each job streams its input table (new files are new rows), keeps its own checkpoint, writes
micro-batches idempotently and returns the result read back from its output. All take the
same settings:

- ``out_dir``: where results and checkpoint are kept. Another run with the same folder goes
  on where the last one stopped; by default each run gets a new one.
- ``processing_time``, such as ``"5 seconds"``: keep running, with a micro-batch that often,
  until interrupted. By default a job processes what is there and ends.
- ``max_files``: most files in a micro-batch.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.columns import ntz, parse_instant
from roadflow.operators import reports
from roadflow.plans.reports import REPORT_AS_OF
from roadflow.plans.workspace import run_dir
from roadflow.schemas import LOG_FIELDS
from roadflow.sources import events as ev
from roadflow.sources.tables import read_table, stream_table
from roadflow.streaming import notices, relay, sinks, traffic
from roadflow.streaming import reports as live


def _run_options(spark, job, out_dir=None, processing_time=None, max_files=None):
    """Where the job keeps its results and checkpoint, and how it is triggered."""
    return run_dir(spark, job, out_dir), {"processing_time": processing_time}


def _stream(spark, tables_dir, name, run):
    return stream_table(spark, tables_dir, name, run.get("max_files"))


def _replay_windows(spark, tables_dir, job, build, window_seconds, finish=None, topic=None, lateness=traffic.LATENESS, **run):
    """Run ``build`` (decoded rows to windowed results, ``window_seconds`` long at
    most) over the topic in append mode; ``finish`` post-processes each batch and
    ``topic`` names where its rows are also published. Windows that are still open when
    the input ends are kept apart, as they stand: a later run may change them."""
    out, options = _run_options(spark, job, **run)
    finish = finish or (lambda df: df)

    def emit(df: DataFrame, batch_id) -> None:
        final = finish(df).persist()
        try:
            sinks.write_batch(final, f"{out}/windows", batch_id)
            if topic:
                ev.publish(ev.encode_json(final, "camera_id"), topic, folder=f"{out}/topics", batch_id=batch_id)
        finally:
            final.unpersist()

    stream = build(traffic.decoded_stream(_stream(spark, tables_dir, "traffic_events", run), lateness))
    sinks.run(stream, emit, f"{out}/checkpoint", "append", **options)
    # Only rows newer than the watermark minus the window length can fall in open windows;
    # copies of a row share its time, so deduplicating after the cut stays exact.
    watermark = sinks.stored_watermark(spark, f"{out}/checkpoint")
    rows = ev.good_rows(read_table(spark, tables_dir, "traffic_events"))
    if watermark is not None:
        rows = rows.filter(F.col("timestamp") >= ntz(watermark - timedelta(seconds=window_seconds)))
    still_open = build(ev.distinct_rows(rows).withColumn("event_time", ev.event_time("timestamp")))
    if watermark is not None:
        still_open = still_open.filter(F.col("window_end") > ntz(watermark))
    still_open = finish(still_open)
    sinks.write_batch(still_open, f"{out}/open", time.time_ns())
    closed = sinks.read_batches(spark, f"{out}/windows", still_open.schema)
    return closed.unionByName(sinks.read_newest_batch(spark, f"{out}/open", still_open.schema))


def stream_counts(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Class sums and samples per camera and minute, each window emitted once when closed."""
    return _replay_windows(spark, tables_dir, "stream_counts", traffic.minute_counts, 60, **run)


def stream_density(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Density and level per camera over 5-minute windows sliding by 1 minute."""
    return _replay_windows(spark, tables_dir, "stream_density", traffic.sliding_density, 300, **run)


def stream_alerts(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Congestion alerts for every high-density sliding window, published to traffic-alerts."""
    cameras = read_table(spark, tables_dir, "cameras")

    def high(rows):
        return traffic.sliding_density(rows).filter(F.col("level") == "high")

    return _replay_windows(
        spark, tables_dir, "stream_alerts", high, 300, lambda df: traffic.congestion_alerts(df, cameras), ev.ALERTS_TOPIC, **run
    )


def stream_aggregates(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Hourly per-camera aggregates, each closed hour published to traffic-aggregated."""
    return _replay_windows(
        spark, tables_dir, "stream_aggregates", traffic.hourly_aggregates, 3600, topic=ev.AGGREGATES_TOPIC, **run
    )


def stream_dedupe(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Each distinct decoded log row of the topic once, with bounded deduplication state."""
    out, options = _run_options(spark, "stream_dedupe", **run)
    rows = traffic.decoded_stream(_stream(spark, tables_dir, "traffic_events", run)).drop("event_time")
    sinks.run(rows, sinks.append_batches(f"{out}/rows"), f"{out}/checkpoint", "append", **options)
    return sinks.read_batches(spark, f"{out}/rows", rows.schema)


def event_consume(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = 100) -> DataFrame:
    """Decode the topic from the earliest offset in one pass: bad messages go to
    ``quarantine`` and replayed rows are dropped; returns the stored ``rows``.

    No row is too late, and files may come in any order, ``max_files`` to a micro-batch.
    Another run with the same ``out_dir`` goes on where the last one stopped.
    """
    out = run_dir(spark, "event_consume", out_dir)
    decoded = ev.decode_messages(stream_table(spark, tables_dir, "traffic_events", max_files))
    offset = ["kafka_partition", "kafka_offset"]

    def emit(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            good, bad = df.filter(~F.col("bad")), df.filter(F.col("bad"))
            sinks.write_new_rows(good.select(*LOG_FIELDS), f"{out}/rows", batch_id, list(LOG_FIELDS), "timestamp")
            sinks.write_new_rows(bad.select(*offset, "kafka_ts", "payload"), f"{out}/quarantine", batch_id, offset, "kafka_ts")
        finally:
            df.unpersist()

    sinks.run_available(decoded, emit, f"{out}/checkpoint", "append")
    return sinks.read_batches(spark, f"{out}/rows", decoded.select(*LOG_FIELDS).schema)


def event_publish(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Relay each camera's newest log row to traffic-events as keyed JSON whenever new
    rows arrive; returns the last message published per key."""
    out, options = _run_options(spark, "event_publish", **run)
    newest = relay.newest_per_camera(_stream(spark, tables_dir, "traffic_logs", run))

    def emit(df: DataFrame, batch_id) -> None:
        df = df.persist()
        try:
            sinks.write_batch(df.withColumn("batch_no", F.lit(batch_id).cast("bigint")), f"{out}/published", batch_id)
            ev.publish(ev.encode_rows(df, "msg_key"), ev.TOPIC, folder=f"{out}/topics", batch_id=batch_id)
        finally:
            df.unpersist()

    sinks.run(newest, emit, f"{out}/checkpoint", "update", **options)
    schema = T.StructType(newest.schema.fields + [T.StructField("batch_no", T.LongType())])
    published = sinks.read_batches(spark, f"{out}/published", schema)
    last = published.groupBy("msg_key").agg(F.max_by(F.struct(*newest.columns), F.col("batch_no")).alias("_m"))
    return last.select(*[F.col(f"_m.{c}").alias(c) for c in newest.columns])


def _live_report(spark, tables_dir, job, build, **run):
    out, options = _run_options(spark, job, **run)
    result = build(_stream(spark, tables_dir, "traffic_logs", run))
    sinks.run(result, sinks.latest_snapshot(f"{out}/snapshots"), f"{out}/checkpoint", "complete", **options)
    return sinks.read_newest_batch(spark, f"{out}/snapshots", result.schema)


def stream_hourly_trend(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Class sums by hour of day, kept current over the log stream."""
    return _live_report(spark, tables_dir, "stream_hourly_trend", live.hourly_trend, **run)


def stream_minute_trend(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Class sums by minute of day, kept current over the log stream."""
    return _live_report(spark, tables_dir, "stream_minute_trend", live.minute_trend, **run)


def stream_day_type_summary(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Weekday against weekend totals, kept current over the log stream."""
    return _live_report(spark, tables_dir, "stream_day_type_summary", live.day_type_summary, **run)


def _live_dashboard(spark, tables_dir, job, finish, **run):
    """Keep the date-hour partials current over the log stream and finish one report
    from them in every micro-batch."""
    out, options = _run_options(spark, job, **run)
    partials = live.dashboard_partials(_stream(spark, tables_dir, "traffic_logs", run))

    def emit(df: DataFrame, batch_id) -> None:
        sinks.write_batch(finish(df), f"{out}/reports", batch_id)

    sinks.run(partials, emit, f"{out}/checkpoint", "complete", **options)
    schema = finish(spark.createDataFrame([], partials.schema)).schema
    return sinks.read_newest_batch(spark, f"{out}/reports", schema)


def stream_period_summary(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF, **run) -> DataFrame:
    """The as_of day's period summary, kept current over the log stream."""
    day = parse_instant(as_of).date()
    return _live_dashboard(spark, tables_dir, "stream_period_summary", lambda p: reports.summary_from_partials(p, day), **run)


def stream_weekend_uplift(spark: SparkSession, tables_dir: str, **run) -> DataFrame:
    """Weekend against weekday uplift, kept current over the log stream."""
    return _live_dashboard(spark, tables_dir, "stream_weekend_uplift", reports.uplift_from_partials, **run)


def stream_class_distribution(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF, **run) -> DataFrame:
    """The as_of day's class distribution, kept current over the log stream."""
    day = parse_instant(as_of).date()
    return _live_dashboard(spark, tables_dir, "stream_class_distribution", lambda p: reports.distribution_from_partials(p, day), **run)


def congestion_notices(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    threshold: float = 30.0,
    max_files: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """One notice per camera and congested spell, kept current over the log stream and
    published to traffic-alerts whenever it changes; returns those that hold.

    Another run with the same ``out_dir`` goes on where the last one stopped. With a
    ``processing_time`` such as ``"5 seconds"`` the job goes on until it is interrupted."""
    out = run_dir(spark, "congestion_notices", out_dir)
    cameras = read_table(spark, tables_dir, "cameras")
    sums = notices.window_sums(stream_table(spark, tables_dir, "traffic_logs", max_files))
    sinks.start(sums, notices.notice_writer(cameras, out, float(threshold)), f"{out}/checkpoint", "update", processing_time).awaitTermination()
    return notices.with_camera(notices.current_notices(spark, out), cameras)
