"""Output folders for jobs, inside the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (set it to shared storage on a cluster)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this run of ``job``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/roadflow/{job}/{uuid.uuid4().hex}"
