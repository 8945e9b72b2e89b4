"""Batch jobs over the traffic-events topic dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.sources import events as ev
from roadflow.sources.tables import read_table


def event_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late messages reach the topic and how often they are replayed."""
    return ev.delivery_lag(read_table(spark, tables_dir, "traffic_events"))
