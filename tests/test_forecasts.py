"""Forecasts know nothing of the future, and are worth more than yesterday's density."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadflow.operators import models
from roadflow.sources.tables import read_table


def test_a_day_is_forecast_from_earlier_days_only(spark, sf001):
    logs = read_table(spark, sf001, "traffic_logs")
    last = logs.agg(F.max("timestamp")).first()[0]
    cut = (last - timedelta(days=2)).replace(hour=0, minute=0, second=0, microsecond=0)
    changed = logs.withColumn("car", F.when(F.col("timestamp") >= F.lit(cut).cast(logs.schema["timestamp"].dataType), F.col("car") * 9 + 5).otherwise(F.col("car")))
    order = ["camera_id", "origin", "horizon"]
    one, two = (models.density_forecast(x).toPandas().sort_values(order, ignore_index=True) for x in (logs, changed))
    before = one.origin < cut
    assert before.any() and np.allclose(one.forecast[before], two.forecast[before])
    assert not np.allclose(one.forecast[~before], two.forecast[~before])
    assert one.forecast.notna().all() and not one.duplicated(order).any()


def test_forecasts_of_a_daily_pattern_beat_the_same_hour_of_yesterday(spark, sf001):
    # A made-up log: busy afternoons, quiet nights, and chance.
    rng = np.random.default_rng(2)
    hours = pd.date_range("2025-03-03", periods=24 * 12, freq="h")
    cars = [rng.poisson(12 + 8 * np.sin((hours.hour - 9) * np.pi / 12)) for _ in range(6)]
    rows = [(f"c{c}", t.to_pydatetime(), int(n)) for c, own in enumerate(cars) for t, n in zip(hours, own, strict=True)]
    schema = read_table(spark, sf001, "traffic_logs").schema
    given = spark.createDataFrame(rows, "camera_id string, timestamp timestamp_ntz, car int")
    logs = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    found = models.density_forecast(logs).toPandas()
    known = found[found.baseline.notna() & found.actual.notna() & (found.origin >= "2025-03-06")]
    assert len(known) > 6 * 6 * 24 * 8
    assert (known.forecast - known.actual).abs().mean() < 0.9 * (known.baseline - known.actual).abs().mean()


def test_daily_regressions_equal_a_plain_fit(spark):
    rng = np.random.default_rng(1)
    x, day = rng.normal(size=(300, 3)), np.arange(300) % 5
    y = x @ [1.0, -2.0, 0.5] + rng.normal(size=300) * 0.1
    days = pd.to_datetime("2025-01-01") + pd.to_timedelta(day, "D")
    rows = pd.DataFrame({"horizon": 1, "day": days.date, "target_day": days.date, "x": x.tolist(), "y": y})
    frame = spark.createDataFrame(rows, "horizon int, day date, target_day date, x array<double>, y double").repartition(4)
    found = models.daily_regressions(frame).orderBy("day").toPandas().weights
    assert len(found) == 5 and found[0] is None
    for d in range(1, 5):
        a, b = x[day < d], y[day < d]
        assert np.allclose(found[d], np.linalg.solve(a.T @ a + np.eye(3), a.T @ b))


def test_no_log_gives_no_forecasts(spark, sf001):
    assert models.density_forecast(read_table(spark, sf001, "traffic_logs").limit(0)).count() == 0
