"""Reports over the traffic log: period summary, trends, day-type comparison.

Each report is one scan and one partial/final aggregation. ``by`` adds grouping
columns (for example ``["camera_id"]``); the empty default merges all cameras.
``measure`` selects the summed column: ``total`` sums the cumulative counter as the
dashboard does, ``new_vehicles`` (see ``counters.counter_deltas``) gives true flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    class_sums,
    day_floor,
    day_type,
    parse_instant,
    round1,
    week_floor,
    zero_if_null,
)
from roadflow.operators.joins import lookup_join
from roadflow.schemas import CLASS_COLUMNS


def _hour_partials(logs: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    m = F.col(measure)
    return logs.groupBy(*by, F.hour("timestamp").alias("hour")).agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias("hour_sum"),
        F.sum(m).cast("bigint").alias("m_sum"),
        F.count(m).alias("m_n"),
        F.count(F.lit(1)).alias("n"),
    )


def summarize_hour_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Final step of the period summary from per-hour partial sums.

    ``partials`` carries ``hour`` (null for rows without a time), ``hour_sum``,
    ``m_sum``, ``m_n`` and ``n``. Rows without a time count in the totals but
    cannot be the peak; the earliest hour wins a tie.
    """
    peak = F.max(F.when(F.col("hour").isNotNull(), F.struct(F.col("hour_sum"), (-F.col("hour")).alias("neg_hour"))))
    out = partials.groupBy(*by).agg(
        F.coalesce(F.sum("hour_sum"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        round1(F.try_divide(F.sum("m_sum").cast("double"), F.sum("m_n"))).alias("avg_per_row"),
        peak.alias("peak"),
        F.sum("n").cast("bigint").alias("row_count"),
    )
    return out.filter(F.col("row_count") > 0).select(
        *by,
        "total_vehicles",
        "avg_per_row",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.hour_sum").cast("bigint").alias("peak_count"),
        "row_count",
    )


def period_summary(logs: DataFrame, by: Sequence[str] = (), measure: str = "total") -> DataFrame:
    """Sum and mean of ``measure``, peak hour and its sum, and row count.

    The mean is over non-null values, rounded half to even at one decimal. With no
    input rows the result has no rows.
    """
    return summarize_hour_partials(_hour_partials(logs, by, measure), by)


def hourly_trend(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of each class by hour of day; hours without rows are absent."""
    return (
        logs.filter(F.col("timestamp").isNotNull())
        .groupBy(*by, F.hour("timestamp").cast("int").alias("hour"))
        .agg(*class_sums())
    )


def minute_trend(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of each class by minute of day, ``HH:mm``."""
    return (
        logs.filter(F.col("timestamp").isNotNull())
        .groupBy(*by, F.date_format("timestamp", "HH:mm").alias("minute"))
        .agg(*class_sums())
    )


def day_type_summary(logs: DataFrame, by: Sequence[str] = (), measure: str = "total") -> DataFrame:
    """Per day type: sum of ``measure`` (nulls as 0), its unrounded mean and non-null count."""
    m = F.col(measure)
    return logs.groupBy(*by, day_type("timestamp").alias("day_type")).agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias("total_vehicles"),
        F.avg(m).alias("avg_per_row"),
        F.count(m).alias("row_count"),
    )


def day_type_hourly_trend(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Class sums by day type and hour of day over the whole input."""
    return (
        logs.filter(F.col("timestamp").isNotNull())
        .groupBy(*by, day_type("timestamp").alias("day_type"), F.hour("timestamp").cast("int").alias("hour"))
        .agg(*class_sums())
    )


def _uplift_columns(agg: DataFrame) -> DataFrame:
    """From weekday/weekend totals and means, the difference, direction and uplift."""
    delta = F.col("weekend_total") - F.col("weekday_total")
    wd = F.coalesce(F.nullif(F.col("wd_mean"), F.lit(0.0)), F.lit(1.0))
    we = F.coalesce(F.col("we_mean"), F.lit(0.0))
    pct = (we / wd - 1.0) * 100.0
    return agg.select(
        "weekday_total",
        "weekend_total",
        F.abs(delta).cast("bigint").alias("difference"),
        F.when(delta > 0, F.lit("↑")).otherwise(F.lit("↓")).alias("direction"),
        pct.alias("uplift_pct"),
        F.format_string("%+.0f%%", F.rint(pct)).alias("uplift_label"),
    )


def weekend_uplift(logs: DataFrame, measure: str = "total") -> DataFrame:
    """Weekend against weekday: difference of sums, its direction and the mean uplift.

    A missing or zero weekday mean is replaced by 1 and a missing weekend mean by
    0; equal sums point down.
    """
    m = F.col(measure)
    dt = day_type("timestamp")
    agg = logs.agg(
        F.coalesce(F.sum(F.when(dt == "weekday", m)), F.lit(0)).cast("bigint").alias("weekday_total"),
        F.coalesce(F.sum(F.when(dt == "weekend", m)), F.lit(0)).cast("bigint").alias("weekend_total"),
        F.avg(F.when(dt == "weekday", m)).alias("wd_mean"),
        F.avg(F.when(dt == "weekend", m)).alias("we_mean"),
    )
    return _uplift_columns(agg)


def dashboard_partials(logs: DataFrame, measure: str = "total") -> DataFrame:
    """Per date and hour (null for rows without a time): sums and counts from which
    the period summary, weekend uplift and class distribution can be finished. At
    most 24 keys per day, so it suits a complete-mode stream."""
    m = F.col(measure)
    return logs.groupBy(F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias("hour_sum"),
        F.sum(m).cast("bigint").alias("m_sum"),
        F.count(m).alias("m_n"),
        F.count(F.lit(1)).alias("n"),
        *class_sums(),
    )


def summary_from_partials(partials: DataFrame, day) -> DataFrame:
    """The period summary of one date from ``dashboard_partials``."""
    return summarize_hour_partials(partials.filter(F.col("date") == F.lit(day)))


def uplift_from_partials(partials: DataFrame) -> DataFrame:
    """The weekend uplift from ``dashboard_partials`` (a null date counts as weekday)."""
    weekend = F.weekday("date") >= 5
    wd = ~F.coalesce(weekend, F.lit(False))
    we = F.coalesce(weekend, F.lit(False))
    agg = partials.agg(
        F.coalesce(F.sum(F.when(wd, F.col("hour_sum"))), F.lit(0)).cast("bigint").alias("weekday_total"),
        F.coalesce(F.sum(F.when(we, F.col("hour_sum"))), F.lit(0)).cast("bigint").alias("weekend_total"),
        F.try_divide(F.sum(F.when(wd, F.col("m_sum"))).cast("double"), F.sum(F.when(wd, F.col("m_n")))).alias("wd_mean"),
        F.try_divide(F.sum(F.when(we, F.col("m_sum"))).cast("double"), F.sum(F.when(we, F.col("m_n")))).alias("we_mean"),
    )
    return _uplift_columns(agg)


def distribution_from_partials(partials: DataFrame, day) -> DataFrame:
    """The class distribution of one date from ``dashboard_partials``."""
    sums = partials.filter(F.col("date") == F.lit(day)).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in CLASS_COLUMNS], F.sum("n").alias("_n")
    )
    return _class_shares(sums.filter(F.col("_n") > 0), ())


def _class_shares(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of per-class sums stacked into class_name, count and share."""
    grand = sum((F.col(c) for c in CLASS_COLUMNS[1:]), F.col(CLASS_COLUMNS[0]))
    stacked = sums.withColumn("_grand", grand).select(
        *by,
        "_grand",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("class_name"), F.col(c).alias("count")) for c in CLASS_COLUMNS])
        ).alias("_c"),
    )
    return stacked.select(
        *by,
        "_c.class_name",
        "_c.count",
        F.when(F.col("_grand") != 0, F.col("_c.count") / F.col("_grand")).alias("share"),
    )


def class_distribution(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total and share of each class, persons included; no rows for empty input."""
    sums = logs.groupBy(*by).agg(*class_sums(), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0)
    return _class_shares(sums, by)


def dataset_info(logs: DataFrame) -> DataFrame:
    """Row count (nulls included) and the first and last non-null snapshot time."""
    return logs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def peak_hour(logs: DataFrame, by: Sequence[str] = ("camera_id",), measure: str = "total") -> DataFrame:
    """Hour of day with the largest sum of ``measure`` over all dates; earliest on ties."""
    hourly = (
        logs.filter(F.col("timestamp").isNotNull())
        .groupBy(*by, F.hour("timestamp").alias("hour"))
        .agg(F.sum(zero_if_null(measure)).cast("bigint").alias("hour_sum"))
    )
    best = hourly.groupBy(*by).agg(F.max(F.struct("hour_sum", (-F.col("hour")).alias("neg_hour"))).alias("p"))
    return best.select(
        *by, (-F.col("p.neg_hour")).cast("int").alias("peak_hour"), F.col("p.hour_sum").alias("peak_count")
    )


def latest_row(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The newest row: largest timestamp, then larger id, larger total, larger camera_id.

    Nulls rank lowest in every tie-break. One aggregation; no sort of the table.
    """
    cols = logs.columns
    order = F.struct(
        F.col("timestamp"),
        *[F.col(c) for c in ("id", "total", "camera_id") if c in cols],
    )
    best = (
        logs.filter(F.col("timestamp").isNotNull())
        .groupBy(*by)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    )
    return best.filter(F.col("_r").isNotNull()).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def weekend_night_trend(logs: DataFrame) -> DataFrame:
    """Class sums and row counts by camera, night (friday / saturday) and hour 18-23."""
    t = F.col("timestamp")
    nights = logs.filter(
        t.isNotNull() & F.col("camera_id").isNotNull() & F.weekday(t).isin(4, 5) & (F.hour(t) >= 18)
    )
    night = F.when(F.weekday(t) == 4, F.lit("friday")).otherwise(F.lit("saturday"))
    return nights.groupBy("camera_id", night.alias("night"), F.hour(t).cast("int").alias("hour")).agg(
        *class_sums(), F.count(F.lit(1)).alias("rows")
    )


def weekday_camera_summary(logs: DataFrame, measure: str = "total") -> DataFrame:
    """Period summary over weekday rows (a null time counts as weekday), per camera."""
    weekday = logs.filter(F.col("camera_id").isNotNull() & (day_type("timestamp") == "weekday"))
    return period_summary(weekday, by=["camera_id"], measure=measure)


def camera_period_report(
    logs: DataFrame, cameras: DataFrame, as_of: str | datetime | None = None, measure: str = "total"
) -> DataFrame:
    """The period summary for every period and camera at once, with camera names.

    Periods depend only on a row's date, so the fact rows are reduced once to
    per-camera, date and hour partial sums; each partial is then tagged with the
    periods its date belongs to and summed again.
    """
    now = parse_instant(as_of)
    today = day_floor(now).date()
    yesterday = today - timedelta(days=1)
    monday = week_floor(now).date()
    located = logs.filter(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())
    partials = _hour_partials(located.withColumn("_date", F.to_date("timestamp")), ["camera_id", "_date"], measure)
    d = F.col("_date")
    tags = F.array(
        F.when(d == F.lit(today), F.lit("today")),
        F.when(d == F.lit(yesterday), F.lit("yesterday")),
        F.when(d >= F.lit(monday), F.lit("this_week")),
        F.when(F.weekday(d) >= 5, F.lit("weekend")).otherwise(F.lit("weekday")),
    )
    tagged = partials.withColumn("period", F.explode(F.filter(tags, lambda x: x.isNotNull())))
    by_hour = tagged.groupBy("period", "camera_id", "hour").agg(
        *[F.sum(c).alias(c) for c in ("hour_sum", "m_sum", "m_n", "n")]
    )
    summary = summarize_hour_partials(by_hour, ["period", "camera_id"])
    named = lookup_join(summary, cameras.select("camera_id", "name"), "camera_id", "left")
    return named.select(
        "period", "camera_id", "name", "total_vehicles", "avg_per_row", "peak_hour", "peak_count", "row_count"
    )
