"""The day's summary as a small ``metric,value`` CSV file named by date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.columns import parse_instant
from roadflow.operators import periods, reports
from roadflow.sources.logstore import SUMMARY_SCHEMA


def summary_rows(logs: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """The as_of day's period summary as five text rows, with the file's metric
    names and hour label (``Jam 7:00``)."""
    s = reports.period_summary(periods.period_today(logs, as_of))
    pairs = [
        ("total_kendaraan", F.col("total_vehicles").cast("string")),
        ("avg_per_jam", F.format_string("%.1f", "avg_per_row")),
        ("peak_hour", F.format_string("Jam %d:00", F.col("peak_hour"))),
        ("peak_count", F.col("peak_count").cast("string")),
        ("total_baris", F.col("row_count").cast("string")),
    ]
    stacked = s.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in pairs])).alias("r"))
    return stacked.select("r.metric", "r.value")


def export_summary(logs: DataFrame, out_dir: str, as_of: str | datetime | None = None) -> str:
    """Write the summary's few rows as one headed CSV file, ``out_dir/summary_yyyyMMdd.csv``,
    in place of an earlier export of that date; returns its path."""
    instant = parse_instant(as_of)
    target = f"{out_dir.rstrip('/')}/summary_{instant:%Y%m%d}.csv"
    lines = ["metric,value", *(f"{r.metric},{r.value or ''}" for r in summary_rows(logs, instant).collect())]
    jvm = logs.sparkSession.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(logs.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray("\n".join(lines) + "\n", "utf-8"))
    finally:
        out.close()
    return target


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).option("header", True).csv(path)
