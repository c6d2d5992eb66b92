"""Session-level settings the jobs rely on: the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs write their intermediate and
    published tables below it, so every executor can read them back after a
    failure.  A session without that setting is an error: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        sc.setCheckpointDir(configured)
    base = configured or sc.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this run of ``name``."""
    return f"{shared_dir(spark)}/casewise/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable from the configured shared folder."""
    shared_dir(spark)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back, for results that are used more than once.

    Unlike a cached frame, nothing stays in memory after the job, and a later
    query of the same plan reads its sources again instead of an old result.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
