"""Reports kept current over the traffic log stream, in complete mode.

Their keys are bounded (24 hours, 1,440 minutes, 2 day types), so the state stays
small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators import reports


def _timed(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("timestamp").isNotNull())


def hourly_trend(logs: DataFrame) -> DataFrame:
    return reports.hourly_trend(_timed(logs))


def minute_trend(logs: DataFrame) -> DataFrame:
    return reports.minute_trend(_timed(logs))


def day_type_summary(logs: DataFrame) -> DataFrame:
    return reports.day_type_summary(_timed(logs))


def dashboard_partials(logs: DataFrame) -> DataFrame:
    """Per date and hour sums over the log stream (see ``reports.dashboard_partials``)."""
    return reports.dashboard_partials(logs)
