"""All panels of the traffic dashboard for all its periods, from one scan of the log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import class_sums, day_floor, day_type, parse_instant, round1, week_floor
from roadflow.schemas import CLASS_COLUMNS


def _periods(date: str, as_of: datetime):
    """Names of the periods that a date belongs to; a missing date is a weekday's."""
    day, today = F.col(date), F.lit(day_floor(as_of).date())
    names = {
        "today": day == today,
        "yesterday": day == F.lit((day_floor(as_of) - timedelta(days=1)).date()),
        "this_week": day >= F.lit(week_floor(as_of).date()),
    }
    return F.array_compact(F.array(day_type(day), *[F.when(inside, name) for name, inside in names.items()]))


def dashboard_panels(logs: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """``period``, ``panel``, ``bucket``, ``series`` and ``value`` for everything the
    dashboard shows at ``as_of`` (now by default).

    The log is read once and summed by date and minute. Those far fewer sums are then added
    up for every period, by minute, by hour and as a whole."""
    total = F.sum("total").alias("total"), F.count("total").alias("known")
    minutes = logs.groupBy(F.to_date("timestamp").alias("date"), F.date_format("timestamp", "HH:mm").alias("minute")).agg(*class_sums(), *total)
    dealt = minutes.withColumns({"period": F.explode(_periods("date", parse_instant(as_of))), "hour": F.left("minute", F.lit(2))})
    sums = [F.sum(c).alias(c) for c in (*CLASS_COLUMNS, "total", "known")]
    level = F.when(F.col("gid") == 3, "classes").when(F.col("gid") == 1, "hour").otherwise("minute")
    summed = (
        dealt.groupingSets([["period"], ["period", "hour"], ["period", "hour", "minute"]], "period", "hour", "minute")
        .agg(F.grouping_id().alias("gid"), *sums)
        .withColumns({"panel": level, "bucket": F.coalesce("minute", "hour", F.lit(""))})
        .where("panel = 'classes' or hour is not null")
    )
    classes = F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in CLASS_COLUMNS]))
    shown = summed.select("period", "panel", "bucket", classes.alias("s")).select("period", "panel", "bucket", "s.series", "s.value")

    whole, hourly = F.col("panel") == "classes", F.col("panel") == "hour"
    hour_total = F.coalesce("total", F.lit(0))
    figures = summed.where("panel <> 'minute'").groupBy("period").agg(
        F.sum(F.when(whole, hour_total)).alias("total"),
        F.sum(F.when(whole, F.col("known"))).alias("known"),
        F.max(F.when(hourly, F.struct(hour_total.alias("sum"), (-F.col("hour").cast("int")).alias("hour")))).alias("peak"),
    )
    metrics = {
        "total_vehicles": F.col("total").cast("double"),
        "avg_per_row": round1(F.try_divide(F.col("total").cast("double"), F.col("known"))),
        "peak_hour": (-F.col("peak.hour")).cast("double"),
        "peak_count": F.col("peak.sum").cast("double"),
    }
    listed = F.explode(F.array(*[F.struct(F.lit(n).alias("series"), v.alias("value")) for n, v in metrics.items()])).alias("s")
    return figures.select("period", F.lit("metrics").alias("panel"), F.lit("").alias("bucket"), listed).select("period", "panel", "bucket", "s.series", "s.value").unionByName(shown)
