"""Semicolon-separated event exports: typed events plus a quarantine of unreadable lines.

Lines arrive as text: ``source_file``, ``line_no`` and the export's fields.
A line becomes an event when its case and activity are non-empty after
trimming white space, it is not a repeated header, and its time reads in one
of the accepted forms:

* ``yyyy-MM-dd HH:mm:ss`` in UTC,
* ``yyyy-MM-ddTHH:mm:ss[.SSS]`` followed by ``Z`` or ``+HH:mm``/``-HH:mm``,
* ``dd/MM/yyyy HH:mm`` as local time of a named zone (Europe/Brussels by default);
  an hour that clocks skip there in spring does not exist, one that they repeat
  in autumn is the first.

Every other line goes to the quarantine with the first reason that applies:
``header``, ``no_case``, ``no_activity`` or ``bad_time``.  Kept and
quarantined lines together are exactly the input lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.columns import qcol
from casewise.functions.time import parse_iso_instant, parse_local_text, parse_utc_text
from casewise.functions.values import number_text, strip_space
from casewise.operators.ranking import global_row_index
from casewise.sources.tables import read_headed_csv


@dataclass(frozen=True)
class CsvColumns:
    """Which export fields carry the case, activity, time, resource and amount."""

    case: str = "case_ref"
    activity: str = "step"
    time: str = "stamp"
    resource: str = "actor"
    amount: str = "amount"
    local_zone: str = "Europe/Brussels"


def parse_stamp(text: Column, local_zone: str = "Europe/Brussels") -> Column:
    """Instant of a time text in any accepted form; null when unreadable or impossible."""
    s = strip_space(text)
    utc = parse_utc_text(s, "yyyy-MM-dd HH:mm:ss")
    local = parse_local_text(s, "dd/MM/yyyy HH:mm", local_zone)
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), utc)
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}T"), parse_iso_instant(s, fraction_digits="3"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), local)
    )


def parse_amount(text: Column) -> Column:
    """Amount with '.' or ',' as decimal separator; empty, '-' or unreadable text is null."""
    return number_text(F.regexp_replace(text, ",", "."))


def classify_lines(lines: DataFrame, columns: CsvColumns = CsvColumns()) -> DataFrame:
    """Input lines with the parsed time, amount and ``reason`` (null for a kept line)."""
    case, step = qcol(columns.case), qcol(columns.activity)
    ts = parse_stamp(qcol(columns.time), columns.local_zone)
    reason = (
        F.when(case == F.lit(columns.case), F.lit("header"))
        .when(F.coalesce(strip_space(case), F.lit("")) == "", F.lit("no_case"))
        .when(F.coalesce(strip_space(step), F.lit("")) == "", F.lit("no_activity"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return lines.withColumn("_ts", ts).withColumn("_reason", reason)


def ingest_csv_lines(lines: DataFrame, columns: CsvColumns = CsvColumns()) -> tuple[DataFrame, DataFrame]:
    """Kept lines as a typed event log, and quarantined lines with their reason.

    ``event_seq`` numbers the kept lines by ``source_file`` then ``line_no``,
    which orders a case's events that share a time.
    """
    classified = classify_lines(lines, columns)
    kept = classified.where(F.col("_reason").isNull()).select(
        "source_file",
        F.col("line_no").cast("long").alias("line_no"),
        qcol(columns.case).alias("case_id"),
        qcol(columns.activity).alias("activity"),
        F.col("_ts").alias("ts"),
        qcol(columns.resource).alias("resource"),
        parse_amount(qcol(columns.amount)).alias("amount"),
    )
    kept = global_row_index(kept, [F.col("source_file").asc(), F.col("line_no").asc()], "event_seq")
    quarantine = classified.where(F.col("_reason").isNotNull()).select(
        "source_file", F.col("line_no").cast("long").alias("line_no"),
        qcol(columns.time).alias("stamp"), F.col("_reason").alias("reason"),
    )
    return kept, quarantine


def read_csv_lines(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Lines of semicolon-separated exports as text with ``source_file`` and ``line_no``.

    Every field is read as text without trimming; ``line_no`` counts from 2
    (line 1 is the header) in file order.
    """
    with_file = read_headed_csv(spark, path, {
        "sep": sep, "header": "true", "inferSchema": "false", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    })
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_order")) + 1
    names = [c for c in with_file.columns if c not in ("_file", "_order")]
    return with_file.select(
        F.regexp_extract("_file", r"([^/]+)$", 1).alias("source_file"),
        line.cast("long").alias("line_no"),
        *[F.coalesce(qcol(c), F.lit("")).alias(c) for c in names],
    )
