"""Prediction files: headed CSV folders with the five prediction columns.

Files are read as text and matched to columns by header name, not position,
so ids such as ``007`` stay text and a reordered file reads correctly.  White
space is never trimmed on write or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from casewise.operators.predictions import (
    PREDICTION_COLUMNS,
    check_results,
    empty_as_null,
    typed_predictions,
    validate_predictions,
)
from casewise.sources.tables import read_headed_csv

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    # Quotes are doubled, and quoted fields may hold line breaks, as other programs write them.
    "escape": '"',
    "multiLine": "true",
}


def write_prediction_csv(table: DataFrame, path: str, by_file: str | None = None) -> None:
    """Overwrite a headed CSV folder (one sub-folder per value of ``by_file`` if given).

    Parent folders are created as needed.
    """
    writer = table.write.mode("overwrite").options(**CSV_OPTIONS)
    if by_file is not None:
        writer = writer.partitionBy(by_file)
    writer.csv(path)


def read_prediction_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of prediction CSV files as text: ``file_name``, ``line_no`` and the columns.

    ``line_no`` counts from 2 (line 1 is the header); lines keep file order
    because files are read in split order.  A missing path raises
    ``FileNotFoundError``.
    """
    try:
        raw = read_headed_csv(spark, path, CSV_OPTIONS).drop("file_name")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise
    with_file = raw.withColumnRenamed("_file", "file_name")
    line = F.row_number().over(Window.partitionBy("file_name").orderBy("_order")) + 1
    cols = [c for c in PREDICTION_COLUMNS if c in raw.columns]
    extra = [c for c in raw.columns if c not in (*PREDICTION_COLUMNS, "_file", "_order")]
    return with_file.select("file_name", line.cast("long").alias("line_no"), *cols, *extra)


def valid_prediction_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checks per file, and the typed rows of files that pass every check."""
    text = empty_as_null(rows)
    checks = check_results(text, ["file_name"])
    valid = checks.where(F.col("failed_check").isNull()).select("file_name")
    typed = typed_predictions(text.join(valid, "file_name", "left_semi"), keep=["file_name", "line_no"])
    return checks, typed


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the valid prediction files under ``path``; invalid files are left out."""
    _, typed = valid_prediction_rows(read_prediction_text(spark, path))
    return typed


def read_prediction_table(spark: SparkSession, path: str) -> DataFrame:
    """One prediction table from a CSV folder, validated as a whole (``ValueError`` on failure)."""
    text = empty_as_null(read_prediction_text(spark, path))
    validate_predictions(text)
    return typed_predictions(text)
