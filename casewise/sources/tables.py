"""Reading the Parquet tables of a data folder, and folders of headed CSV files."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_headed_csv(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """Headed CSV files below ``path`` as text, with ``_file`` and ``_order``, matched to columns by name.

    Spark takes the columns of a folder from one file and reads the others by
    position.  Files are therefore read together only with those whose header
    line is the same, which takes one pass over the lines.  Columns that a file
    lacks are null.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    parts = [spark.read.options(**options).csv([unquote(f) for f in g["files"]]) for g in groups]
    if not parts:
        parts = [spark.read.options(**options).csv(path)]
    parts = [p.select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_order")) for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
