"""Idempotent micro-batch sinks and a runner for streaming queries.

Every micro-batch is written to its own ``batch=<id>`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt; the checkpoint
records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.sources.tables import path_exists


def batch_folder(out_dir: str, batch_id: int | str) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int | str) -> None:
    df.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))


def write_new_rows(df: DataFrame, out_dir: str, batch_id: int, keys: list[str], when: str) -> None:
    """Write the rows of a micro-batch whose ``keys`` (nulls equal) no earlier batch stored.

    The stored rows are the only state, so repeats are found however late they come. Rows
    are stored by the date of ``when``, a function of the keys, and only the batch's range
    of dates is read again. A repeated attempt ignores what the first one wrote.
    """
    spark = df.sparkSession
    new = df.dropDuplicates(keys).withColumn("date", F.to_date(when))
    if path_exists(spark, out_dir):
        first, last = new.agg(F.min("date"), F.max("date")).first()
        schema = T.StructType([*new.schema.fields, T.StructField("batch", T.LongType())])
        stored = spark.read.schema(schema).parquet(out_dir).where(F.col("batch") < batch_id)
        stored = stored.where(F.col("date").between(F.lit(first), F.lit(last)) | F.col("date").isNull())
        stored = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        new = new.join(stored, same, "left_anti")
    new.write.mode("overwrite").partitionBy("date").parquet(batch_folder(out_dir, batch_id))


def append_batches(out_dir: str, extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to its own folder, then calling
    ``extra(batch_df, batch_id)`` (for example to publish to a topic)."""

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_batch(df, out_dir, batch_id)
            if extra is not None:
                extra(df, batch_id)
        finally:
            df.unpersist()

    return handle


def latest_snapshot(out_dir: str, extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function for complete-mode results: each batch writes the
    whole result to its own folder; readers take the newest complete folder."""
    return append_batches(out_dir, extra)


def start(
    df: DataFrame,
    handler,
    checkpoint: str,
    output_mode: str,
    processing_time: str | None = "5 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler. ``processing_time=None`` processes
    what is available now and stops (a bounded replay)."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if processing_time is None else w.trigger(processingTime=processing_time)
    return w.start()


def run(df: DataFrame, handler, checkpoint: str, output_mode: str, processing_time: str | None = None) -> StreamingQuery:
    """Process all available input, then stop; with a ``processing_time``, go on until the
    query is stopped from outside. Returns the finished query."""
    q = start(df, handler, checkpoint, output_mode, processing_time)
    q.awaitTermination()
    return q


def run_available(df: DataFrame, handler, checkpoint: str, output_mode: str) -> StreamingQuery:
    return run(df, handler, checkpoint, output_mode)


def stored_watermark(spark: SparkSession, checkpoint: str) -> datetime | None:
    """The event-time watermark of the last micro-batch, as naive wall-clock time. It comes
    from the checkpoint, so it is known also if the last run found no new input."""
    if not path_exists(spark, f"{checkpoint}/offsets"):
        return None
    logged = spark.read.text(f"{checkpoint}/offsets").select(F.regexp_extract("value", r'"batchWatermarkMs":(\d+)', 1).try_cast("bigint").alias("ms"))
    ms = logged.agg(F.max("ms")).first()[0]  # it never falls
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms) if ms else None


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Union of all batch folders written by ``append_batches``."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())


def read_newest_batch(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The folder of the highest batch id written by ``latest_snapshot``."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(out_dir, max(ids)))
