"""Density clusters and short-range forecasts with MLlib.

Both models work on the camera-hour table (``density.camera_hour_density``), far
smaller than the log; fitting runs as distributed MLlib jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import hour_start, ntz, vehicles, zero_if_null
from roadflow.operators.density import forecast_features
from roadflow.schemas import CLASS_COLUMNS

CLUSTER_FEATURES = tuple(f"mean_{c}" for c in CLASS_COLUMNS)
LAG_FEATURES = ("lag_1", "lag_2", "lag_3", "lag_24", "mean_24")


def hourly_class_means(logs: DataFrame) -> DataFrame:
    """Mean of each class and the density per camera-hour with rows."""
    located = logs.filter(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())
    return located.groupBy("camera_id", hour_start("timestamp").alias("hour_start")).agg(
        *[F.avg(zero_if_null(c)).alias(f"mean_{c}") for c in CLASS_COLUMNS],
        F.avg(vehicles()).alias("density"),
    )


def cluster_pipeline(k: int = 3, seed: int = 7) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
        ]
    )


def assign_clusters(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """Cluster each camera-hour; clusters are renumbered 0, 1, ... by rising mean density."""
    scored = model.transform(hours)
    order = scored.groupBy("_cluster").agg(F.avg("density").alias("_d"))
    ranked = order.select("_cluster", (F.row_number().over(Window.orderBy("_d", "_cluster")) - 1).alias("cluster"))
    return scored.join(F.broadcast(ranked), "_cluster").select(
        "camera_id", "hour_start", "density", *CLUSTER_FEATURES, F.col("cluster").cast("int"), "features"
    )


def density_clusters(logs: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Camera-hours grouped into ``k`` clusters of standardised hourly class means,
    numbered by rising density."""
    hours = hourly_class_means(logs)
    model = cluster_pipeline(k, seed).fit(hours)
    return assign_clusters(model, hours).drop("features")


def horizon_rows(logs: DataFrame, horizons: int = 6) -> DataFrame:
    """Hourly features with the target density ``horizon`` hours ahead, one row per
    origin hour and horizon, and the same-hour-yesterday baseline."""
    feats = forecast_features(logs)
    w = Window.partitionBy("camera_id").orderBy("hour_start")
    cols = [F.lead("density", h).over(w).alias(f"_y{h}") for h in range(1, horizons + 1)]
    cols += [F.lag("density", 24 - h).over(w).alias(f"_b{h}") for h in range(1, horizons + 1)]
    wide = feats.select("*", *cols)
    per_h = F.explode(
        F.array(
            *[
                F.struct(F.lit(h).alias("horizon"), F.col(f"_y{h}").alias("actual"), F.col(f"_b{h}").alias("baseline"))
                for h in range(1, horizons + 1)
            ]
        )
    )
    long = wide.select(
        "camera_id",
        F.col("hour_start").alias("origin"),
        "density",
        *LAG_FEATURES,
        "hour",
        (F.col("day_type") == "weekend").cast("double").alias("weekend"),
        per_h.alias("_h"),
    )
    return long.select(
        "*",
        F.col("_h.horizon").alias("horizon"),
        F.timestamp_add("HOUR", F.col("_h.horizon"), F.col("origin")).alias("target_hour"),
        F.col("_h.actual").alias("actual"),
        F.col("_h.baseline").alias("baseline"),
    ).drop("_h")


def _features(rows: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.col("mean_24"), F.col("density"), F.lit(0.0)).alias(c) for c in LAG_FEATURES]
    return rows.select(
        *[c for c in rows.columns if c not in LAG_FEATURES],
        *filled,
        F.coalesce(F.col("density"), F.col("mean_24"), F.lit(0.0)).alias("_now"),
    )


def forecast_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour"], outputCols=["_hour_vec"], dropLast=True, handleInvalid="keep"),
            VectorAssembler(inputCols=["_now", *LAG_FEATURES, "weekend", "_hour_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="actual", predictionCol="forecast", regParam=0.01),
        ]
    )


def fit_forecasters(rows: DataFrame, horizons: int = 6) -> dict[int, PipelineModel]:
    """One linear regression per horizon over the rows with a known target."""
    train = _features(rows.filter(F.col("actual").isNotNull()))
    return {h: forecast_pipeline().fit(train.filter(F.col("horizon") == h)) for h in range(1, horizons + 1)}


def apply_forecasters(models: dict[int, PipelineModel], rows: DataFrame) -> DataFrame:
    feats = _features(rows)
    parts = [m.transform(feats.filter(F.col("horizon") == h)) for h, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "camera_id", "origin", F.col("horizon").cast("int"), "target_hour", "forecast", "baseline", "actual"
    )


def daily_regressions(rows: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``weights`` of a ridge regression of ``y`` on the array ``x``, for each ``horizon`` and
    ``day``, from the rows whose ``target_day`` is earlier; null where there are none.

    A day's rows are summed up as the products of their columns, first within each task, so
    what is kept depends on the number of days only.
    """

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray | float] = {}
        for frame in frames:
            for key in frame[["horizon", "day"]].drop_duplicates().itertuples(index=False):
                sums.setdefault(tuple(key), 0.0)
            for key, own in frame[frame.y.notna()].groupby(["horizon", "target_day"]):
                table = np.column_stack([np.stack(own.x), own.y])
                sums[key] = sums.get(key, 0.0) + table.T @ table
        yield pd.DataFrame([(h, day, np.ravel(x)) for (h, day), x in sums.items()], columns=["horizon", "day", "products"])

    def add(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"horizon": key[0], "day": key[1], "products": [np.ravel(sum(found.products))]})

    def solve(found: pd.DataFrame) -> pd.DataFrame:
        total, weights = np.zeros(1), []
        found = found.sort_values("day")
        for products in found.products:
            side = int(total.size**0.5)
            table = total.reshape(side, side)
            weights.append(np.linalg.solve(table[:-1, :-1] + penalty * np.eye(side - 1), table[:-1, -1]) if side > 1 else None)
            total = total + products
        return found[["horizon", "day"]].assign(weights=weights)

    schema = "horizon int, day date, products array<double>"
    daily = rows.select("horizon", "day", "target_day", "x", "y").mapInPandas(products, schema).groupBy("horizon", "day").applyInPandas(add, schema)
    return daily.groupBy("horizon").applyInPandas(solve, "horizon int, day date, weights array<double>")


def density_forecast(logs: DataFrame, horizons: int = 6) -> DataFrame:
    """Density 1 to ``horizons`` hours ahead of every camera-hour, beside the
    same-hour-yesterday baseline and the actual value.

    Each day has one regression per horizon, fitted on what was known when the day began, so
    no forecast has seen its own target. Before there is anything to fit on, the forecast is
    the baseline, or else the density of the moment.
    """
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: (h == F.col("hour")).cast("double"))
    # Few cameras log every hour. Where yesterday's density is known, other weights hold.
    yesterday = F.array(*[F.when(F.col("baseline").isNotNull(), c).otherwise(0.0) for c in (F.lit(1.0), *map(F.col, ("baseline", "_now", *LAG_FEATURES)))])
    rows = _features(horizon_rows(logs, horizons)).select(
        "camera_id", "origin", F.col("horizon").cast("int").alias("horizon"), "target_hour", "baseline", "actual", "_now",
        F.to_date("origin").alias("day"), F.to_date("target_hour").alias("target_day"), F.col("actual").alias("y"),
        F.concat(F.array(F.lit(1.0), "_now", *LAG_FEATURES, "weekend"), hours, yesterday).alias("x"),
    )
    product = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return rows.join(daily_regressions(rows), ["horizon", "day"]).select(
        "camera_id", "origin", "horizon", "target_hour", F.coalesce(product, "baseline", "_now").alias("forecast"), "baseline", "actual"
    )


def forecast_errors(scored: DataFrame, train: DataFrame) -> DataFrame:
    """MAE and RMSE per horizon of the model and of the same-hour-yesterday baseline
    (over the rows where the baseline exists), in one aggregation."""
    err = F.col("forecast") - F.col("actual")
    base = F.col("baseline") - F.col("actual")
    test = scored.groupBy("horizon").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(base)).alias("base_mae"),
        F.sqrt(F.avg(base * base)).alias("base_rmse"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    fitted = train.filter(F.col("actual").isNotNull()).groupBy("horizon").agg(F.count(F.lit(1)).alias("train_rows"))
    j = test.join(fitted, "horizon", "left")
    metric = F.explode(
        F.array(
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value"), F.col("base_mae").alias("baseline")),
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value"), F.col("base_rmse").alias("baseline")),
        )
    )
    return j.select(
        F.lit("density_forecast").alias("model"),
        F.col("horizon").cast("int"),
        metric.alias("m"),
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        "test_rows",
    ).select("model", "horizon", "m.metric", "m.value", "m.baseline", "train_rows", "test_rows")


def retrain(logs: DataFrame, model_dir: str, holdout_days: int = 7, horizons: int = 6, k: int = 3) -> DataFrame:
    """Refit clusters and forecasters on all but the last ``holdout_days`` days, score
    them on the held-out days, save the models under ``model_dir`` and return the
    metrics: silhouette for the clusters; MAE and RMSE per forecast horizon beside
    the baseline's. No training target falls in the held-out days."""
    spark = logs.sparkSession
    hours = hourly_class_means(logs).persist()
    last = hours.agg(F.max("hour_start")).first()[0]
    if last is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    cutoff: datetime = last - timedelta(days=holdout_days)
    before = hours.filter(F.col("hour_start") <= ntz(cutoff))
    after = hours.filter(F.col("hour_start") > ntz(cutoff))
    clusters = cluster_pipeline(k).fit(before)
    clusters.write().overwrite().save(f"{model_dir}/clusters")
    held = assign_clusters(clusters, after).persist()
    sizes = held.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster").alias("k")).first()
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    silhouette = evaluator.evaluate(held) if sizes.k > 1 else None
    cluster_row = spark.createDataFrame(
        [("density_clusters", 0, "silhouette", silhouette, None, before.count(), sizes.n)], METRICS_SCHEMA
    )
    rows = horizon_rows(logs, horizons).persist()
    train = rows.filter(F.col("target_hour") <= ntz(cutoff))
    test = rows.filter((F.col("origin") > ntz(cutoff)) & F.col("actual").isNotNull())
    models = fit_forecasters(train, horizons)
    for h, m in models.items():
        m.write().overwrite().save(f"{model_dir}/forecast_h{h}")
    errors = forecast_errors(apply_forecasters(models, test), train)
    return cluster_row.unionByName(errors)


METRICS_SCHEMA = (
    "model string, horizon int, metric string, value double, baseline double, train_rows bigint, test_rows bigint"
)
