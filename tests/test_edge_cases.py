"""Small hand-worked cases for the semantics the reports keep or change."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from roadflow.operators import counters, detections, periods, reports
from roadflow.schemas import DETECTIONS, FRAMES, TRAFFIC_LOGS
from roadflow.sources import events


def logs(spark, rows):
    """rows: (id, timestamp, camera_id, total) with other measures 1 and fps 10.0."""
    full = [(i, ts, cam, 1, 1, 1, 1, 1, total, 10.0) for i, ts, cam, total in rows]
    return spark.createDataFrame(full, TRAFFIC_LOGS)


def t(s):
    return datetime.fromisoformat(s)


def test_summary_sums_the_counter_and_true_flow_uses_increments(spark):
    df = logs(spark, [(1, t("2025-03-26 08:00:00"), "a", 10), (2, t("2025-03-26 08:10:00"), "a", 20),
                      (3, t("2025-03-26 08:20:00"), "a", 30)])
    s = reports.period_summary(df).first()
    assert (s.total_vehicles, s.avg_per_row, s.peak_hour, s.peak_count, s.row_count) == (60, 20.0, 8, 60, 3)
    flow = reports.period_summary(counters.with_counter_deltas(df), measure="new_vehicles").first()
    assert flow.total_vehicles == 30


def test_counter_deltas_treat_drops_as_restarts(spark):
    df = logs(spark, [(i, t(f"2025-03-26 08:0{i}:00"), "a", v) for i, v in enumerate([10, 25, 4, 9], 1)])
    got = [r.new_vehicles for r in counters.counter_deltas(df).orderBy("id").collect()]
    assert got == [10, 15, 4, 5]


def test_counter_deltas_skip_null_totals_and_cross_blocks(spark):
    rows = [(1, t("2025-03-26 08:59:00"), "a", 10), (2, t("2025-03-26 09:30:00"), "a", None),
            (3, t("2025-03-26 11:05:00"), "a", 12), (4, t("2025-03-26 11:06:00"), "b", 3)]
    got = {r.id: r.new_vehicles for r in counters.counter_deltas(logs(spark, rows)).collect()}
    assert got == {1: 10, 2: None, 3: 2, 4: 3}


def test_snapshot_counts_describe_the_last_frame(spark):
    frames = spark.createDataFrame(
        [("c", 1, n, t(f"2025-03-26 08:00:0{n}"), f"c/1/{n}.jpg", 64, 48) for n in (1, 2, 3)], FRAMES)
    boxes = [("c", 1, 1, i, 2, 0.9, [0.0, 0.0, 1.0, 1.0], None) for i in range(5)]
    boxes += [("c", 1, 2, i, 2, 0.9, [0.0, 0.0, 1.0, 1.0], None) for i in range(5)]
    boxes += [("c", 1, 3, 0, 2, 0.9, [0.0, 0.0, 1.0, 1.0], None)]
    dets = spark.createDataFrame(boxes, DETECTIONS)
    snap = detections.snapshots(detections.frame_timeline(frames, dets)).collect()
    assert len(snap) == 1 and snap[0].car == 1 and snap[0].fps == 1.0


def test_track_counts_from_first_vehicle_box(spark):
    frames = spark.createDataFrame(
        [("c", 1, n, t(f"2025-03-26 08:00:0{n}"), "p", 64, 48) for n in (1, 2, 3)], FRAMES)
    dets = spark.createDataFrame(
        [("c", 1, 1, 0, 0, 0.9, [0.0, 0.0, 1.0, 1.0], 7), ("c", 1, 2, 0, 3, 0.9, [0.0, 0.0, 1.0, 1.0], 7),
         ("c", 1, 3, 0, 2, 0.9, [0.0, 0.0, 1.0, 1.0], 7), ("c", 1, 3, 1, 2, 0.9, [5.0, 5.0, 6.0, 6.0], None)],
        DETECTIONS)
    got = [r.running for r in detections.running_vehicle_count(frames, dets).orderBy("frame_no").collect()]
    assert got == [0, 1, 1]
    assert detections.unique_vehicles(dets).first().vehicles == 1


def test_hour_and_minute_buckets_merge_dates(spark):
    df = logs(spark, [(1, t("2025-03-25 08:15:00"), "a", 1), (2, t("2025-03-26 08:15:30"), "b", 1)])
    assert [(r.hour, r.car) for r in reports.hourly_trend(df).collect()] == [(8, 2)]
    assert [(r.minute, r.car) for r in reports.minute_trend(df).collect()] == [("08:15", 2)]


def test_row_count_versus_non_null_count(spark):
    df = logs(spark, [(1, t("2025-03-26 08:00:00"), "a", 4), (2, t("2025-03-26 09:00:00"), "a", None)])
    s = reports.period_summary(df).first()
    d = reports.day_type_summary(df).first()
    assert (s.row_count, s.avg_per_row) == (2, 4.0)
    assert (d.row_count, d.avg_per_row) == (1, 4.0)


def test_null_time_counts_in_totals_but_not_as_peak(spark):
    df = logs(spark, [(1, None, "a", 50), (2, t("2025-03-26 09:00:00"), "a", 5)])
    s = reports.weekday_camera_summary(df).first()
    assert (s.total_vehicles, s.peak_hour, s.peak_count, s.row_count) == (55, 9, 5, 2)


def test_weekend_uplift_edge_cases(spark):
    weekday_only = logs(spark, [(1, t("2025-03-26 08:00:00"), "a", 4)])
    assert reports.weekend_uplift(weekday_only).first().uplift_label == "-100%"
    weekend_only = logs(spark, [(1, t("2025-03-29 08:00:00"), "a", 5)])
    assert reports.weekend_uplift(weekend_only).first().uplift_label == "+400%"
    equal = logs(spark, [(1, t("2025-03-26 08:00:00"), "a", 5), (2, t("2025-03-29 08:00:00"), "a", 5)])
    assert reports.weekend_uplift(equal).first().direction == "↓"


def test_mean_rounds_half_to_even(spark):
    df = logs(spark, [(i, t("2025-03-26 08:00:00"), "a", v) for i, v in enumerate([0, 0, 0, 1])])
    assert reports.period_summary(df).first().avg_per_row == 0.2


def test_replayed_message_kept_once(spark):
    payload = '{"timestamp": "2025-03-26 08:00:00", "camera_id": "a", "car": 1, "motorcycle": 2, "bus": 0, "truck": 0, "person": 1, "total": 5, "fps": 9.5}'
    msgs = spark.createDataFrame(
        [("traffic-events", 0, 1, t("2025-03-26 08:00:01"), None, payload),
         ("traffic-events", 1, 7, t("2025-03-26 08:00:06"), "a", payload)],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, msg_key string, payload string")
    assert events.consume(msgs).count() == 1


def test_decoding_rules(spark):
    # Made-up payloads covering each decoding rule.
    payloads = [
        '{"timestamp": "2025-03-26 08:00:00", "camera_id": "a", "car": "3", "bus": 2, "fps": 7, "extra": 1}',
        '{"timestamp": "2025-03-26 08:00:00", "camera_id": "a", "car": 1, "mo',
        '[1, 2]',
        None,
        '{"timestamp": "2025-13-26 08:00:00"}',
        '{"timestamp": "2025-03-26T08:00:00", "car": 1}',
    ]
    msgs = spark.createDataFrame(
        [("traffic-events", 0, i, t("2025-03-26 08:00:01"), None, p) for i, p in enumerate(payloads)],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, msg_key string, payload string")
    good = events.good_rows(msgs).collect()
    assert len(good) == 1
    assert (good[0].car, good[0].bus, good[0].fps, good[0].motorcycle) == (None, 2, 7.0, None)
    assert events.quarantine(msgs).count() == 5


def test_peak_hour_tie_goes_to_earlier_hour(spark):
    df = logs(spark, [(1, t("2025-03-26 09:00:00"), "a", 5), (2, t("2025-03-26 07:00:00"), "a", 5)])
    assert reports.period_summary(df).first().peak_hour == 7
    assert reports.peak_hour(df).first().peak_hour == 7


def test_friday_night_bounds(spark):
    df = logs(spark, [(1, t("2025-03-28 17:59:59"), "a", 1), (2, t("2025-03-28 18:00:00"), "a", 1),
                      (3, t("2025-03-29 00:00:00"), "a", 1), (4, None, "a", 1)])
    got = {r.id: (r.is_friday_night, r.is_saturday_night) for r in periods.night_flags(df).collect()}
    assert got == {1: (False, False), 2: (True, False), 3: (False, False), 4: (False, False)}


def test_this_week_has_no_upper_bound(spark):
    df = logs(spark, [(1, t("2024-01-21 23:59:59"), "a", 1), (2, t("2024-01-22 00:00:00"), "a", 1),
                      (3, t("2024-01-29 00:00:00"), "a", 1)])
    kept = sorted(r.id for r in periods.period_this_week(df, "2024-01-24 12:00:00").collect())
    assert kept == [2, 3]


def test_vehicle_corners_truncate_toward_zero(spark):
    dets = spark.createDataFrame([("c", 1, 1, 0, 2, 0.9, [-1.7, 1.7, 10.5, 20.9], None)], DETECTIONS)
    assert detections.vehicle_boxes(dets).first().bbox == [-1, 1, 10, 20]


@pytest.mark.parametrize("gap", [100])
def test_tracks_age_only_on_frames_with_boxes(spark, gap):
    from roadflow.operators.tracking import track_objects

    box = [10.0, 10.0, 50.0, 50.0]
    rows = [("c", 1, 1, 0, 2, 0.9, box, None), ("c", 1, 2 + gap, 0, 2, 0.9, box, None),
            ("d", 2, 1, 0, 2, 0.9, box, None)]
    out = track_objects(spark.createDataFrame(rows, DETECTIONS)).collect()
    ids = {(r.session_id, r.frame_no): r.track_id for r in out}
    assert ids[(1, 1)] == ids[(1, 2 + gap)]
    assert len({(r.session_id, r.track_id) for r in out}) == 2


def test_unknown_period_returns_input(spark):
    df = logs(spark, [(1, t("2025-03-26 08:00:00"), "a", 1)])
    assert periods.filter_by_period(df, "someday").count() == 1
