"""Anomalies and alerts on made-up rows that must raise them."""

import datetime as dt
import json

from roadflow.operators.density import density_anomalies
from roadflow.plans.streams import stream_alerts
from roadflow.schemas import CAMERAS, TRAFFIC_EVENTS, TRAFFIC_LOGS

DAY = dt.datetime(2025, 3, 3)


def test_an_unusual_hour_is_found(spark):
    rows = []
    for day in [d for d in range(12) if d % 7 < 5]:
        for hour in (8, 9):
            cars = 90 if (day, hour) == (11, 8) else 10 + day % 3
            rows.append((None, DAY + dt.timedelta(days=day, hours=hour), "cam", cars, 0, 0, 0, 0, 0, 1.0))
    found = density_anomalies(spark.createDataFrame(rows, TRAFFIC_LOGS)).collect()
    assert [(r.camera_id, r.hour_start) for r in found] == [("cam", DAY + dt.timedelta(days=11, hours=8))]


def test_dense_windows_raise_alerts(spark, scratch):
    def message(no: int, minute: int, cars: int):
        at = DAY + dt.timedelta(minutes=minute)
        text = {"timestamp": f"{at:%Y-%m-%d %H:%M:%S}", "camera_id": "cam", "car": cars, "fps": 1.0}
        return "traffic-events", 0, no, at, "cam", json.dumps(text)

    events = [message(no, no, 100 if 20 <= no < 30 else 5) for no in range(60)]
    spark.createDataFrame(events, TRAFFIC_EVENTS).write.parquet(f"{scratch}/traffic_events.parquet")
    spark.createDataFrame([("cam", "Bridge", None, 1.0, 2.0)], CAMERAS).write.parquet(f"{scratch}/cameras.parquet")
    found = stream_alerts(spark, scratch).orderBy("window_start").collect()
    # Five minutes with at least three dense ones have a mean of 60 or more.
    assert [(r.window_start - DAY).total_seconds() // 60 for r in found] == list(range(18, 28))
    assert {(r.name, r.lat, r.density >= 60) for r in found} == {("Bridge", 1.0, True)}
