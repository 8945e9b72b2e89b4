"""Inserting missing rows once, and refreshing the dashboard until stopped."""

from dataclasses import replace
from threading import Event, Timer

import pytest

from roadflow.plans.reports import dashboard_refresh, keep_dashboard


def test_dashboard_is_refreshed_until_stopped(spark, odd, scratch):
    stop = Event()
    Timer(4, stop.set).start()
    done = keep_dashboard(spark, odd, scratch, as_of="2025-03-09 08:00:00", every_seconds=0.1, stop=stop)
    assert done >= 1
    last = spark.read.parquet(f"{scratch}/refresh={done - 1}")
    assert sorted(map(tuple, last.collect()), key=str) == sorted(map(tuple, dashboard_refresh(spark, odd, "2025-03-09").collect()), key=str)
