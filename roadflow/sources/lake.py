"""Date-partitioned Parquet archives of the traffic log and frame metadata.

Rows are range-partitioned on (date, camera, time) before writing, so one busy
date spreads over many tasks and every file holds a sorted, contiguous range.
A null time lands in the null-date partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.columns import ntz, parse_instant
from roadflow.schemas import FRAMES, TRAFFIC_LOGS


def write_dated(
    df: DataFrame,
    path: str,
    ts: str,
    sort_by: tuple[str, ...],
    partitions: int | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write ``df`` partitioned by ``date`` = to_date(``ts``), each file sorted by
    ``date`` then ``sort_by``. With ``dynamic_overwrite`` a rerun replaces only the
    dates it writes; otherwise rows are appended."""
    dated = df if "date" in df.columns else df.withColumn("date", F.to_date(ts))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["date", *sort_by]
    ordered = dated.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    w = ordered.write.partitionBy("date")
    if dynamic_overwrite:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode("append")
    w.parquet(path)


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(full).parquet(path)


def archive_logs(logs: DataFrame, lake_dir: str) -> str:
    """Write the log under ``lake_dir/traffic_logs``; the dates written are replaced."""
    path = f"{lake_dir.rstrip('/')}/traffic_logs"
    write_dated(logs.select(*TRAFFIC_LOGS.fieldNames()), path, "timestamp", ("camera_id", "timestamp"), dynamic_overwrite=True)
    return path


def archive_frames(frames: DataFrame, lake_dir: str) -> str:
    """Write frame metadata under ``lake_dir/frames``; the dates written are replaced."""
    path = f"{lake_dir.rstrip('/')}/frames"
    write_dated(frames.select(*FRAMES.fieldNames()), path, "ts", ("camera_id", "ts"), dynamic_overwrite=True)
    return path


def read_logs_between(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Archived log rows with ``start <= timestamp < end`` (either bound open). The
    range also constrains the ``date`` partition column, so only the folders of the
    dates involved are listed and read."""
    df = read_dated(spark, path, TRAFFIC_LOGS)
    if start is not None:
        s = parse_instant(start)
        df = df.filter((F.col("date") >= F.lit(s.date())) & (F.col("timestamp") >= ntz(s)))
    if end is not None:
        e = parse_instant(end)
        df = df.filter((F.col("date") <= F.lit(e.date())) & (F.col("timestamp") < ntz(e)))
    return df.drop("date")
