"""Jobs over semicolon-separated event exports read as text lines (``csv_event_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators.labels import duration_outcome_labels
from casewise.settings import new_run_dir
from casewise.sources.csv_log import ingest_csv_lines
from casewise.sources.tables import read_table

LINES_TABLE = "csv_event_rows"


def _ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ingest_csv_lines(read_table(spark, data_dir, LINES_TABLE))


def csv_event_log_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed events of the readable lines; unreadable lines are written to a quarantine table."""
    kept, quarantine = _ingest(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{output_dir or new_run_dir(spark, 'csv_quarantine')}/quarantine")
    return kept.select("source_file", "line_no", "case_id", "activity", "ts", "resource", "amount", "event_seq")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become events, with the first reason."""
    _, quarantine = _ingest(spark, data_dir)
    return quarantine


def csv_duration_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration outcome labels of the cases of the readable lines."""
    kept, _ = _ingest(spark, data_dir)
    return duration_outcome_labels(kept)
