"""Interleaved counters told apart, against a plain loop over the same rules."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from roadflow.operators.shared_counters import average_daily_traffic, counter_runs, shared_camera_flow
from roadflow.sources.tables import read_table

START = dt.datetime(2025, 3, 8, 22, 0)


def plain_runs(rows):
    """Camera, time, total, run, what the row adds and seconds since the run's last row."""
    runs = defaultdict(list)
    for camera, at, total in sorted({(c, t, n) for t, c, n in rows if None not in (t, c, n)}):
        fit = [r for r in runs[camera] if (at - r[1]).total_seconds() <= 600 and r[0] <= total]
        if fit:
            best = max(fit, key=lambda r: (r[0], r[1]))
            yield camera, at, total, id(best), total - best[0], (at - best[1]).total_seconds()
            best[:] = total, at
        else:
            runs[camera].append(new := [total, at])
            yield camera, at, total, id(new), total, None


def plain_flow(rows):
    flow, runs = defaultdict(int), defaultdict(set)
    for camera, at, _, run, added, _ in plain_runs(rows):
        flow[camera, at.date()] += added
        runs[camera, at.date()].add(run)
    return {k: (v, len(runs[k])) for k, v in flow.items()}


@pytest.fixture(scope="module")
def planted():
    """Made-up loggers: three that share a camera for two days, with breaks and restarts."""
    rng, rows = random.Random(4), []
    for camera, loggers in (("shared", 3), ("own", 1), (" odd é", 2)):
        for logger in range(loggers):
            at, total = START + dt.timedelta(seconds=rng.randint(0, 50)), 500 * logger
            for _ in range(400):
                at += dt.timedelta(seconds=rng.choice([10, 10, 10, 30, 599, 600, 601] + [4000] * (rng.random() < 0.05)), microseconds=rng.choice([0, 1]))
                total = 0 if rng.random() < 0.01 else total + rng.randint(0, 4)
                rows += [(at, camera, total)] * rng.choice([1, 1, 1, 2])
    return rows + [(None, "own", 5), (START, None, 5), (START, "own", None)]


def test_planted_loggers(spark, planted):
    random.Random(1).shuffle(planted)
    logs = spark.createDataFrame(planted, "timestamp timestamp_ntz, camera_id string, total int").repartition(6)
    assert {(r.camera_id, r.date): (r.flow, r.runs) for r in shared_camera_flow(logs).collect()} == plain_flow(planted)
    assert shared_camera_flow(logs.limit(0)).count() == 0
    # Silent cameras are cut into parts, which different tasks can take.
    assert counter_runs(logs).select("camera_id", "part").distinct().count() > 3


def test_tables_and_daily_averages(spark, odd):
    logs = read_table(spark, odd, "traffic_logs")
    rows = [tuple(r) for r in logs.select("timestamp", "camera_id", "total").collect()]
    assert {(r.camera_id, r.date): (r.flow, r.runs) for r in shared_camera_flow(logs).collect()} == plain_flow(rows)
    hours = defaultdict(lambda: [0, 0.0])
    for camera, at, _, _, added, seconds in plain_runs(rows):
        if seconds is not None:
            own = hours[camera, "weekend" if at.weekday() >= 5 else "weekday", at.hour]
            own[0] += added
            own[1] += seconds
    days = defaultdict(list)
    for (camera, kind, _), (vehicles, seconds) in hours.items():
        if seconds:
            days[camera, kind].append(vehicles * 3600 / seconds)
    found = {(r.camera_id, r.day_type): r for r in average_daily_traffic(logs).collect()}
    assert set(found) == set(days)
    for key, rates in days.items():
        assert found[key].hours == len(rates) and found[key].vehicles_per_day == pytest.approx(sum(rates))
