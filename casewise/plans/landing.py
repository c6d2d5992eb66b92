"""Jobs that publish tables from the landed events: the deduplicated log and the labelled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.time import utc_month_text
from casewise.functions.values import strip_space
from casewise.operators.dedupe import latest_deliveries
from casewise.operators.labels import attach_labels, duration_outcome_labels
from casewise.plans.incident import incident_log
from casewise.settings import materialized, new_run_dir
from casewise.sources.event_log import ACTIVITY, CASE, FLAT_EXPORT, OUTCOME, SEQ, TS
from casewise.sources.tables import read_table

DEDUPED_COLUMNS = (
    "event_id", "case_concept_name", "concept_name", "time_timestamp", "org_resource", "cost_total", "ingested_at",
)


def deduplicate(events: DataFrame) -> DataFrame:
    """The latest delivery of each event id with the number of deliveries."""
    return latest_deliveries(events, DEDUPED_COLUMNS)


def dedupe_event_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated events as a Parquet table and return it as read back."""
    out = f"{output_dir or new_run_dir(spark, 'deduped_events')}/events"
    deduplicate(read_table(spark, data_dir, "incident_events")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def one_spelling(events: DataFrame, column: str) -> DataFrame:
    """``events`` with the texts of ``column`` trimmed, and each name written in its most frequent spelling.

    Texts that are equal in lower case are spellings of one name; of equally
    frequent ones the first in binary order counts.  Blank texts become null.
    Only spellings that change are joined to the events.
    """
    text = strip_space(F.col(column))
    events = events.withColumn(column, F.when(text != "", text))
    counts = events.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_spelling")).agg(F.count("*").alias("_n"))
    by_name = counts.groupBy(F.lower("_spelling").alias("_name")).agg(F.min_by("_spelling", F.struct(-F.col("_n"), F.col("_spelling").cast("binary"))).alias("_usual"))
    changed = counts.withColumn("_name", F.lower("_spelling")).join(by_name, "_name").where("_spelling <> _usual").select("_spelling", "_usual")
    joined = events.join(changed, F.col(column) == F.col("_spelling"), "left")
    return joined.withColumn(column, F.coalesce("_usual", column)).select(events.columns)


def clean_event_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each event once, with one spelling for each case id and activity; the whole log is written as a table."""
    out = f"{output_dir or new_run_dir(spark, 'clean_events')}/events"
    landed = read_table(spark, data_dir, "incident_events")
    events = materialized(latest_deliveries(landed, landed.columns, count_as=None), "latest_events")
    for column in (FLAT_EXPORT.case, FLAT_EXPORT.activity):
        events = one_spelling(events, column)
    events.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "event_id", F.col(FLAT_EXPORT.case).alias(CASE), F.col(FLAT_EXPORT.activity).alias(ACTIVITY), F.col(FLAT_EXPORT.time).alias(TS)
    )


def labelled_log(log: DataFrame) -> DataFrame:
    """Events with their case outcome and the UTC month of their time."""
    labelled = attach_labels(log, duration_outcome_labels(log))
    return labelled.select(CASE, SEQ, ACTIVITY, TS, OUTCOME, utc_month_text(F.col(TS)).alias("month"))


def write_labelled_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled log as Parquet partitioned by event month (overwritten on rerun)."""
    out = f"{output_dir or new_run_dir(spark, 'labelled_log')}/labelled"
    table = labelled_log(incident_log(spark, data_dir))
    table.repartition("month").write.mode("overwrite").partitionBy("month").parquet(out)
    back = spark.read.parquet(out)
    return back.select(CASE, SEQ, ACTIVITY, TS, OUTCOME, F.col("month").cast("string"))
