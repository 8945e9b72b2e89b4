"""Measures, calendar attributes and labels as native column expressions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schemas import CLASS_COLUMNS, VEHICLE_COLUMNS

# Detector class ids used by the traffic jobs and their names.
CLASS_NAMES = {0: "person", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}
TRAFFIC_CLASS_IDS = (0, 2, 3, 5, 7)
VEHICLE_CLASS_IDS = (2, 3, 5, 7)

# Congestion levels: density below 30 is low, below 60 medium, otherwise high.
LEVEL_MEDIUM_FROM = 30.0
LEVEL_HIGH_FROM = 60.0

_EPOCH = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def vehicles(prefix: str = "") -> Column:
    """car + motorcycle + bus + truck, a missing class counting as 0."""
    total = zero_if_null(prefix + VEHICLE_COLUMNS[0])
    for c in VEHICLE_COLUMNS[1:]:
        total = total + zero_if_null(prefix + c)
    return total


def class_sums(cast: str = "bigint") -> list[Column]:
    """Sum of each class column with nulls as 0, named after the class."""
    return [F.sum(zero_if_null(c)).cast(cast).alias(c) for c in CLASS_COLUMNS]


def day_name(ts: str | Column = "timestamp") -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(col(ts), "EEEE")


def day_type(ts: str | Column = "timestamp") -> Column:
    """weekend on Saturday and Sunday, otherwise weekday (also for a null time)."""
    return F.when(F.weekday(col(ts)) >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))


def congestion_level(density: str | Column) -> Column:
    d = col(density)
    return (
        F.when(d < LEVEL_MEDIUM_FROM, F.lit("low"))
        .when(d < LEVEL_HIGH_FROM, F.lit("medium"))
        .when(d.isNotNull(), F.lit("high"))
    )


def round1(x: str | Column) -> Column:
    """Round half to even at one decimal, as NumPy does for a float mean."""
    return F.rint(col(x) * 10.0) / 10.0


def class_label(class_id: str | Column) -> Column:
    names = F.create_map(*[v for k, n in CLASS_NAMES.items() for v in (F.lit(k), F.lit(n))])
    return F.coalesce(F.try_element_at(names, col(class_id)), F.lit("unknown"))


# ---- time helpers on TIMESTAMP_NTZ, independent of the session time zone ----


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def parse_instant(value: str | datetime | None) -> datetime:
    """A wall-clock instant from text or datetime; None means now."""
    if value is None:
        return datetime.now()
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def day_floor(value: datetime) -> datetime:
    return value.replace(hour=0, minute=0, second=0, microsecond=0)


def week_floor(value: datetime) -> datetime:
    return day_floor(value) - timedelta(days=value.weekday())


def day_start(ts: str | Column = "timestamp") -> Column:
    return F.to_date(col(ts)).cast("timestamp_ntz")


def seconds_of_day(ts: str | Column = "timestamp") -> Column:
    t = col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the aligned bucket of ``seconds`` (a divisor of a day) holding ``ts``."""
    if seconds >= 86400:
        return day_start(ts)
    bucket = (F.floor(seconds_of_day(ts) / F.lit(seconds)) * seconds).cast("int")
    return F.timestamp_add("SECOND", bucket, day_start(ts))


def hour_start(ts: str | Column = "timestamp") -> Column:
    return floor_time(ts, 3600)


def week_start(ts: str | Column = "timestamp") -> Column:
    """Monday 00:00 on or before ``ts``."""
    d = F.to_date(col(ts))
    return F.date_sub(d, F.weekday(d)).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / 1e6


def parse_log_time(text: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ; anything else is null."""
    t = col(text)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(well_formed, t.try_cast("timestamp_ntz"))
