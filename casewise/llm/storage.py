"""Intermediate tables and small caches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casewise.settings import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder, and read back.

    Cuts the lineage: what was computed once is not computed again for each use,
    and the loss of an executor costs only its unfinished tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Memo(dict):
    """A function's results by argument; emptied when it holds ``limit`` of them.

    Looking up a known key runs at the speed of a dict, which matters when each
    word of a corpus is looked up.
    """

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
