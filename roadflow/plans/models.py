"""Model jobs: density clusters, forecasts and their retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import models
from roadflow.plans.workspace import run_dir
from roadflow.sources.tables import read_table


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera-hours in 3 clusters of hourly class means, by rising density."""
    return models.density_clusters(read_table(spark, tables_dir, "traffic_logs"))


def density_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression forecasts of density 1 to 6 hours ahead."""
    return models.density_forecast(read_table(spark, tables_dir, "traffic_logs"))


def model_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit, score on the last 7 days held out, save the models; returns the metrics."""
    return models.retrain(read_table(spark, tables_dir, "traffic_logs"), run_dir(spark, "model_retrain"))
