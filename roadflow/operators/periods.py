"""Calendar attributes and report periods over the traffic log.

Period filters are half-open ranges on the bare timestamp column, so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import day_floor, day_name, day_type, ntz, parse_instant, week_floor

PERIODS = ("today", "yesterday", "this_week", "weekend", "weekday")


def classify_day(logs: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``day_name`` (Monday ... Sunday) and ``day_type`` (weekday / weekend)."""
    return logs.withColumn("day_name", day_name(ts)).withColumn("day_type", day_type(ts))


def night_flags(logs: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``is_friday_night`` and ``is_saturday_night``: that day from 18:00 to midnight."""
    t = F.col(ts)
    evening = F.hour(t) >= 18
    return logs.withColumn(
        "is_friday_night", F.coalesce((F.weekday(t) == 4) & evening, F.lit(False))
    ).withColumn("is_saturday_night", F.coalesce((F.weekday(t) == 5) & evening, F.lit(False)))


def time_range(logs: DataFrame, start: datetime | None, end: datetime | None, ts: str = "timestamp") -> DataFrame:
    """Rows with ``start <= ts < end``; a missing bound is open. Null times are dropped."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= ntz(start))
    if end is not None:
        cond = cond & (F.col(ts) < ntz(end))
    return logs.filter(cond)


def period_range(period: str, as_of: str | datetime | None = None) -> tuple[datetime | None, datetime | None]:
    """The [start, end) range of a clock-based period relative to ``as_of``."""
    now = parse_instant(as_of)
    day = day_floor(now)
    if period == "today":
        return day, day + timedelta(days=1)
    if period == "yesterday":
        return day - timedelta(days=1), day
    if period == "this_week":
        return week_floor(now), None
    raise ValueError(f"{period!r} is not a clock-based period")


def period_today(logs: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    return time_range(logs, *period_range("today", as_of))


def period_yesterday(logs: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    return time_range(logs, *period_range("yesterday", as_of))


def period_this_week(logs: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """From Monday 00:00 of ``as_of``'s week onward, with no upper bound."""
    return time_range(logs, *period_range("this_week", as_of))


def _day_type_period(logs: DataFrame, kind: str) -> DataFrame:
    return night_flags(classify_day(logs)).filter(F.col("day_type") == kind)


def period_weekend(logs: DataFrame) -> DataFrame:
    """All weekend rows in history, with the day and night-flag columns added."""
    return _day_type_period(logs, "weekend")


def period_weekday(logs: DataFrame) -> DataFrame:
    """All weekday rows in history (a null time counts as weekday), with day and night flags."""
    return _day_type_period(logs, "weekday")


def filter_by_period(logs: DataFrame, period: str, as_of: str | datetime | None = None) -> DataFrame:
    """Dispatch on a period name; an unknown name returns the input unchanged."""
    if period == "today":
        return period_today(logs, as_of)
    if period == "yesterday":
        return period_yesterday(logs, as_of)
    if period == "this_week":
        return period_this_week(logs, as_of)
    if period == "weekend":
        return period_weekend(logs)
    if period == "weekday":
        return period_weekday(logs)
    return logs
