"""Laws the operators must keep, checked on the test tables and on random inputs."""

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadflow.operators import counters, density, detections, per_camera, reports
from roadflow.operators.scans import previous_non_null, running_sum
from roadflow.sources.tables import read_table


def rows_of(df):
    from tests.compare import rows_of_spark

    return rows_of_spark(df)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=40))
def test_blocked_scans_equal_plain_windows(spark, items):
    data = [(k, i, t, v) for i, (k, t, v) in enumerate(items)]
    df = spark.createDataFrame(data, "k int, id int, t int, v int")
    order = [F.col("t"), F.col("id")]
    block = F.floor(F.col("t") / 7)
    got_prev = previous_non_null(df, ["k"], order, "v", block, "p").select("id", "p")
    w = Window.partitionBy("k").orderBy("t", "id")
    want_prev = df.select("id", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
    assert rows_of(got_prev) == rows_of(want_prev)
    got_sum = running_sum(df.fillna(0, ["v"]), ["k"], order, "v", block, "s").select("id", "s")
    want_sum = df.fillna(0, ["v"]).select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    assert rows_of(got_sum) == rows_of(want_sum)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    logs = read_table(spark, sf001, "traffic_logs")
    shuffled = logs.repartition(13, F.rand(3))
    for op in (counters.counter_deltas, counters.session_segments, density.hourly_density, density.feed_health):
        assert rows_of(op(logs)) == rows_of(op(shuffled))


def test_running_count_never_falls_and_ends_at_unique_vehicles(spark, sf001):
    frames, dets = read_table(spark, sf001, "frames"), read_table(spark, sf001, "detections")
    run = detections.running_vehicle_count(frames, dets)
    w = Window.partitionBy("session_id").orderBy("frame_no")
    assert run.withColumn("d", F.col("running") - F.lag("running").over(w)).filter("d < 0").count() == 0
    last = run.groupBy("session_id").agg(F.max("running").alias("running"))
    uniq = detections.unique_vehicles(dets).select("session_id", F.col("vehicles").alias("running"))
    assert rows_of(last) == rows_of(uniq.join(last.select("session_id"), "session_id"))


def test_increments_add_up_within_runs(spark):
    base = datetime(2025, 3, 26, 8)
    totals = [3, 5, 9, 9, 2, 4, 10]
    data = [(i, base + timedelta(minutes=i), "a", 0, 0, 0, 0, 0, v, 1.0) for i, v in enumerate(totals)]
    df = spark.createDataFrame(data, "id bigint, timestamp timestamp_ntz, camera_id string, car int, motorcycle int, bus int, truck int, person int, total int, fps double")
    d = [r.new_vehicles for r in counters.counter_deltas(df).orderBy("id").collect()]
    assert sum(d[:4]) == 9 and sum(d[4:]) == 10


def test_trends_sum_to_class_distribution(spark, sf001):
    logs = read_table(spark, sf001, "traffic_logs").filter(F.col("timestamp").isNotNull())
    dist = {r.class_name: r["count"] for r in reports.class_distribution(logs).collect()}
    for trend in (reports.hourly_trend(logs), reports.minute_trend(logs)):
        sums = trend.agg(*[F.sum(c).alias(c) for c in dist]).first().asDict()
        assert sums == dist
    shares = reports.class_distribution(logs).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_dedupe_is_idempotent(spark, sf001):
    once = counters.dedupe_log_rows(read_table(spark, sf001, "traffic_logs"))
    assert rows_of(once) == rows_of(counters.dedupe_log_rows(once))


def test_approx_unique_vehicles_within_bounds(spark, sf001):
    frames, dets = read_table(spark, sf001, "frames"), read_table(spark, sf001, "detections")
    approx = {(r.camera_id, r.date): r.vehicles for r in detections.approx_unique_vehicles(dets, frames).collect()}
    dated = frames.dropDuplicates(["session_id", "frame_no"]).select("session_id", "frame_no", F.to_date("ts").alias("date"))
    boxes = dets.join(dated, ["session_id", "frame_no"])
    vehicle_tracks = dets.filter(F.col("class_id").isin(2, 3, 5, 7) & F.col("track_id").isNotNull()).select("session_id", "track_id").distinct()
    exact_rows = boxes.join(vehicle_tracks, ["session_id", "track_id"]).groupBy("camera_id", "date").agg(
        F.count_distinct("session_id", "track_id").alias("n")).collect()
    exact = {(r.camera_id, r.date): r.n for r in exact_rows}
    assert set(exact) <= set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_density_quantiles_within_rank_error(spark, sf001):
    logs = read_table(spark, sf001, "traffic_logs")
    q = {(r.camera_id, r.hour): r for r in density.density_quantiles(logs).collect()}
    located = logs.filter("timestamp IS NOT NULL AND camera_id IS NOT NULL")
    v = F.coalesce("car", F.lit(0)) + F.coalesce("motorcycle", F.lit(0)) + F.coalesce("bus", F.lit(0)) + F.coalesce("truck", F.lit(0))
    groups = located.groupBy("camera_id", F.hour("timestamp").alias("hour")).agg(F.sort_array(F.collect_list(v)).alias("vs")).collect()
    import math
    for g in groups:
        vs, n = g.vs, len(g.vs)
        r = q[(g.camera_id, g.hour)]
        assert r.rows == n
        tol = max(1, 0.01 * n)
        for p, val in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_per_camera_apply_equals_aggregation(spark, sf001):
    logs = read_table(spark, sf001, "traffic_logs")
    got = per_camera.per_camera_apply(logs, per_camera.camera_profile, per_camera.PROFILE_SCHEMA)
    v = F.coalesce("car", F.lit(0)) + F.coalesce("motorcycle", F.lit(0)) + F.coalesce("bus", F.lit(0)) + F.coalesce("truck", F.lit(0))
    want = logs.filter("camera_id IS NOT NULL").groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.avg(v).alias("mean_vehicles"))
    g = {r.camera_id: r for r in got.collect()}
    for r in want.collect():
        assert (g[r.camera_id].rows, g[r.camera_id].first_ts, g[r.camera_id].last_ts) == (r.rows, r.first_ts, r.last_ts)
        assert abs(g[r.camera_id].mean_vehicles - r.mean_vehicles) < 1e-9


def test_tracker_recovers_given_tracks(spark, sf001):
    from roadflow.operators.tracking import track_objects

    dets = read_table(spark, sf001, "detections")
    mine = track_objects(dets).filter("track_id IS NOT NULL").select("session_id", "frame_no", "det_no", F.col("track_id").alias("mine"))
    pairs = mine.join(dets.filter("track_id IS NOT NULL"), ["session_id", "frame_no", "det_no"])
    counts = pairs.groupBy("session_id", "mine", "track_id").count()
    w = Window.partitionBy("session_id", "mine")
    pure = counts.withColumn("m", F.max("count").over(w)).groupBy().agg(
        (F.sum(F.when(F.col("count") == F.col("m"), F.col("count"))) / F.sum("count")).alias("p")).first().p
    assert pure > 0.98


def test_tracker_keeps_crossing_objects_apart(spark):
    from roadflow.operators.tracking import track_objects
    from roadflow.schemas import DETECTIONS

    rows = []
    for f in range(1, 21):
        a = [10.0 + 10 * f, 100.0, 50.0 + 10 * f, 140.0]
        b = [410.0 - 10 * f, 160.0, 450.0 - 10 * f, 200.0]
        rows += [("c", 1, f, 0, 2, 0.9, a, None), ("c", 1, f, 1, 3, 0.9, b, None)]
    out = track_objects(spark.createDataFrame(rows, DETECTIONS)).collect()
    by_class = {}
    for r in out:
        by_class.setdefault(r.class_id, set()).add(r.track_id)
    assert all(len(ids) == 1 for ids in by_class.values()) and by_class[2] != by_class[3]


def test_random_box_order_gives_same_tracks(spark, sf001):
    from roadflow.operators.tracking import track_objects

    dets = read_table(spark, sf001, "detections")
    a = track_objects(dets).select("session_id", "frame_no", "det_no", "track_id")
    b = track_objects(dets.repartition(5, F.rand(random.randint(0, 99)))).select("session_id", "frame_no", "det_no", "track_id")
    assert rows_of(a) == rows_of(b)


def test_chunked_tracking_equals_whole_sessions(spark, sf001):
    from roadflow.operators.tracking import track_objects

    dets = read_table(spark, sf001, "detections")
    whole = track_objects(dets).select("session_id", "frame_no", "det_no", F.col("track_id").alias("w"))
    chunked = track_objects(dets, chunk_frames=400, overlap_frames=120).select(
        "session_id", "frame_no", "det_no", F.col("track_id").alias("c"))
    j = whole.join(chunked, ["session_id", "frame_no", "det_no"])
    assert j.filter(F.col("w").isNull() != F.col("c").isNull()).count() == 0
    pairs = j.filter("w IS NOT NULL").select("session_id", "w", "c").distinct()
    assert pairs.count() == pairs.select("session_id", "w").distinct().count() == pairs.select("session_id", "c").distinct().count()
