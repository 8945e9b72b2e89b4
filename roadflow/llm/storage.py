"""Corpus tables, and intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.plans.workspace import run_dir
from roadflow.sources.tables import table_path


_RECORDS: list[list[str]] = []


@contextmanager
def recorded() -> Iterator[list[str]]:
    """Lists the tables that ``written`` makes inside the ``with`` block."""
    made: list[str] = []
    _RECORDS.append(made)
    try:
        yield made
    finally:
        _RECORDS.pop()


def discard(made: list[str], needed: DataFrame) -> list[str]:
    """Delete tables that ``recorded`` listed, and shuffle files that are no longer needed.
    Tables that ``needed`` reads stay and are returned."""
    spark = needed.sparkSession
    jvm, files = spark.sparkContext._jvm, needed.inputFiles()
    kept = [path for path in made if any(f"/{path.rsplit('/', 1)[1]}/" in file for file in files)]
    for path in set(made) - set(kept):
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _release(spark)
    return kept


def _release(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of steps that nothing refers to any more."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running, never the
    steps before, and the shuffle files of those steps can go. Only a session without ``spark.checkpoint.dir`` (a local one) gets a
    temporary folder instead.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadflow-"))
    path = run_dir(spark, f"llm/{label}")
    _release(spark)  # of the steps before: Spark still holds those of a step that has just ended
    df.write.parquet(path)
    for made in _RECORDS:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row_id``, ``text`` and, as one column ``others``, all other columns of ``docs``,
    written. Rows stay apart even where their ids repeat, and no column's name can clash
    with one that an operator adds."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    return written(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(text).alias("text"), others.alias("others")), "numbered")


def restored(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns that ``numbered`` put away, as they were."""
    return rows.select(*[F.col("text").alias(text) if c == text else F.col("others")[c].alias(c) for c in columns])
