"""Report jobs over the traffic log and camera registry of a table folder."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import cameras as cam
from roadflow.operators import counters, dashboard, density, per_camera, periods, reports, shared_counters
from roadflow.sources.tables import read_table

# The reporting instant for the recorded dataset (five weeks from Monday 2025-03-03).
# Jobs take another one from their caller as ``as_of``; None means now.
REPORT_AS_OF = "2025-03-26 12:00:00"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_logs")


def _cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cameras")


def weekday_camera_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much traffic each camera saw on weekdays, and its peak hour."""
    return reports.weekday_camera_summary(_logs(spark, tables_dir))


def period_summary(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """The as_of day's sum and mean of total, peak hour with its sum, and row count."""
    return reports.period_summary(periods.period_today(_logs(spark, tables_dir), as_of))


def hourly_trend(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Class sums by hour of day for the as_of day, all cameras merged."""
    return reports.hourly_trend(periods.period_today(_logs(spark, tables_dir), as_of))


def minute_trend(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Class sums by minute of day (HH:mm) for the as_of day."""
    return reports.minute_trend(periods.period_today(_logs(spark, tables_dir), as_of))


def class_distribution(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Count and share of each class for the as_of day."""
    return reports.class_distribution(periods.period_today(_logs(spark, tables_dir), as_of))


def day_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday against weekend over all history: sum, mean and count of total."""
    return reports.day_type_summary(_logs(spark, tables_dir))


def day_type_hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sums by day type and hour of day over all history."""
    return reports.day_type_hourly_trend(_logs(spark, tables_dir))


def weekend_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday: difference of sums, direction and mean uplift."""
    return reports.weekend_uplift(_logs(spark, tables_dir))


def dataset_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and the first and last snapshot time."""
    return reports.dataset_info(_logs(spark, tables_dir))


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, the hour of day with the largest sum of total."""
    logs = _logs(spark, tables_dir)
    return reports.peak_hour(logs.filter(logs.camera_id.isNotNull()))


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest log row, whatever its camera."""
    return reports.latest_row(_logs(spark, tables_dir))


def weekend_night_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sums by camera and hour for Friday and Saturday nights."""
    return reports.weekend_night_trend(_logs(spark, tables_dir))


def camera_period_report(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """The period summary for every period and camera, with camera names."""
    return reports.camera_period_report(_logs(spark, tables_dir), _cameras(spark, tables_dir), as_of)


def classify_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its day name and day type."""
    return periods.classify_day(_logs(spark, tables_dir))


def night_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with Friday- and Saturday-night flags."""
    return periods.night_flags(_logs(spark, tables_dir))


def period_today(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Log rows of the as_of day."""
    return periods.period_today(_logs(spark, tables_dir), as_of)


def period_yesterday(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Log rows of the day before as_of."""
    return periods.period_yesterday(_logs(spark, tables_dir), as_of)


def period_this_week(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Log rows from Monday of the as_of week onward."""
    return periods.period_this_week(_logs(spark, tables_dir), as_of)


def period_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend log rows with day and night-flag columns."""
    return periods.period_weekend(_logs(spark, tables_dir))


def period_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday log rows with day and night-flag columns."""
    return periods.period_weekday(_logs(spark, tables_dir))


def camera_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera registry as stored."""
    return cam.camera_list(_cameras(spark, tables_dir))


def camera_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its camera's name, address and position."""
    return cam.camera_enrich(_logs(spark, tables_dir), _cameras(spark, tables_dir))


def active_cameras(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Registered cameras with a row in the 30 minutes before as_of."""
    return cam.active_cameras(_cameras(spark, tables_dir), _logs(spark, tables_dir), as_of)


def class_share_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each class per camera over all history."""
    return cam.class_share_by_camera(_logs(spark, tables_dir), _cameras(spark, tables_dir))


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles newly counted per log row, from the cumulative counter."""
    return counters.counter_deltas(_logs(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nine-column log records."""
    return counters.dedupe_log_rows(_logs(spark, tables_dir))


def session_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger runs rebuilt from counter restarts and silences."""
    return counters.session_segments(_logs(spark, tables_dir))


def true_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and date: true flow, busiest hour and restarts."""
    return counters.true_flow_summary(_logs(spark, tables_dir))


def hourly_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density, level, mean persons and flow per camera and hour."""
    return density.hourly_density(_logs(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three densest hours per camera and date."""
    return density.peak_hours(_logs(spark, tables_dir))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density and flow per camera and week, with change from the week before."""
    return density.weekly_trend(_logs(spark, tables_dir))


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly density per camera with lags and a trailing mean."""
    return density.forecast_features(_logs(spark, tables_dir))


def forecast_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-hour-yesterday density forecasts 1 to 6 hours ahead."""
    return density.forecast_baseline(_logs(spark, tables_dir))


def density_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera-hours far from comparable earlier hours."""
    return density.density_anomalies(_logs(spark, tables_dir))


def congestion_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest hourly density and level per camera with coordinates."""
    return density.congestion_map(_logs(spark, tables_dir), _cameras(spark, tables_dir))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received, longest silence and mean fps per camera and 30-minute slot."""
    return density.feed_health(_logs(spark, tables_dir))


def approx_density_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vehicles per camera and hour."""
    return density.density_quantiles(_logs(spark, tables_dir))


def per_camera_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-camera profile computed by a pandas function run once per camera."""
    return per_camera.per_camera_apply(_logs(spark, tables_dir), per_camera.camera_profile, per_camera.PROFILE_SCHEMA)


def density_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical density per camera, day type and hour of day."""
    return density.density_profile(_logs(spark, tables_dir))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day every camera was logging."""
    return density.daily_coverage(_logs(spark, tables_dir))


def counter_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter restart of every camera."""
    return counters.counter_restarts(_logs(spark, tables_dir))


def daily_camera_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest cameras of each day by true flow."""
    return counters.daily_camera_ranking(_logs(spark, tables_dir))


def shared_camera_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True daily flow per camera, also where several loggers write under one camera id."""
    return shared_counters.shared_camera_flow(_logs(spark, tables_dir))


def average_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles expected per camera on a whole weekday and weekend day, from partly logged days."""
    return shared_counters.average_daily_traffic(_logs(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """All panels of the dashboard for all its periods, as of a date the caller gives."""
    return dashboard.dashboard_panels(_logs(spark, tables_dir), as_of)


def keep_dashboard(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: str | None = None, every_seconds: float = 5.0, stop: Event | None = None
) -> int:
    """Refresh the dashboard again and again until ``stop`` is set, each time into a new
    folder ``refresh=<number>`` of ``out_dir``. Waits ``every_seconds`` between refreshes and
    returns how many there were."""
    stop, done = stop or Event(), 0
    while not stop.is_set():
        dashboard_refresh(spark, tables_dir, as_of).coalesce(1).write.parquet(f"{out_dir.rstrip('/')}/refresh={done}")
        done += 1
        stop.wait(every_seconds)
    return done
