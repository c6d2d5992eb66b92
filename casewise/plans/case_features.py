"""Order-aware and trace-level case features over the incident event log.

Prefix encodings describe the first k events of each case, so a model can
predict the outcome while the case is still open.  Repeat counts and
directly-follows pairs add what the presence encoding ignores: repetition
and order.  Start-time features and ticket attributes describe the case
itself; durations and end times are never features, since the label depends
on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import encoding as enc
from casewise.operators import sequences as seq
from casewise.operators.durations import case_durations
from casewise.operators.labels import duration_outcome_labels
from casewise.plans.incident import incident_log
from casewise.settings import materialized
from casewise.sources.event_log import CASE, OUTCOME
from casewise.sources.tables import read_table

def case_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every case prefix up to 20 events long."""
    return seq.case_prefixes(incident_log(spark, data_dir), seq.DEFAULT_MAX_LEN)


def prefix_features(log: DataFrame, labels: DataFrame, max_len: int = seq.DEFAULT_MAX_LEN) -> DataFrame:
    """Long-form features of each ``(case_id, prefix_len)`` with the whole case's outcome."""
    return seq.prefix_features_long(log, max_len, cases=labels.select(CASE, OUTCOME))


def encode_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each case prefix (max 20 events) with the outcome of the whole case."""
    log = incident_log(spark, data_dir)
    return prefix_features(log, duration_outcome_labels(log))


def encode_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each activity occurs in each case."""
    return seq.repeat_counts(incident_log(spark, data_dir))


def encode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each directly-follows activity pair per case."""
    return seq.transitions(incident_log(spark, data_dir))


def encode_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday and month (UTC) of each case's first event."""
    return enc.start_time_features(case_durations(incident_log(spark, data_dir)))


CASE_CATEGORICAL = ("priority", "channel", "category")
CASE_NUMERIC = ("reopen_count",)


def encode_case_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence features of ticket priority, channel and category, and reopen-count statistics."""
    log = incident_log(spark, data_dir)
    cases = duration_outcome_labels(log).select(CASE)
    tickets = read_table(spark, data_dir, "incident_cases").withColumnRenamed("case_concept_name", CASE)
    joined = cases.join(tickets, CASE, "inner")
    return enc.trace_attribute_features(joined, CASE_CATEGORICAL, CASE_NUMERIC)


def outcome_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of slow cases with and without each attribute value, of events and of tickets."""
    log = incident_log(spark, data_dir)
    slow = F.when(F.col(OUTCOME) == 0, 1).otherwise(0).alias("slow")
    cases = materialized(duration_outcome_labels(log).where(F.col(CASE).isNotNull()).select(CASE, slow), "slow_cases")
    tickets = read_table(spark, data_dir, "incident_cases").select(F.col("case_concept_name").alias(CASE), F.explode(F.array(*(
        F.concat(F.lit(f"case:{a}="), F.col(a)) for a in CASE_CATEGORICAL
    ))).alias("feature")).where("feature is not null").distinct()
    shown = enc.encode_presence(log).select(CASE, "feature").unionByName(tickets).join(cases, CASE)
    counts = shown.groupBy("feature").agg(F.count("*").alias("n_with"), F.sum("slow").alias("slow_with"))
    total = cases.agg(F.count("*").alias("n"), F.coalesce(F.sum("slow"), F.lit(0)).alias("slow")).first()
    return counts.select(
        "feature", "n_with", (F.col("slow_with") / F.col("n_with")).alias("slow_share_with"),
        F.try_divide(F.lit(total["slow"]) - F.col("slow_with"), F.lit(total["n"]) - F.col("n_with")).alias("slow_share_without"),
    )
