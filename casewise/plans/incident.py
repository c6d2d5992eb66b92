"""Jobs over the incident-management tables of a data folder.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame.  ``incident_events`` is a flat export of an XES tracker:
one row per delivered event, repeated deliveries included.  The jobs load it
as an event log (keys renamed to ``case_id``, ``activity``, ``ts`` and
``event_seq``; ``impact`` and ``org_role`` dropped) and compute the
exploration figures and duration labels of the outcome-prediction workflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import durations as dur
from casewise.operators import labels as lab
from casewise.operators import profile as prof
from casewise.operators.ranking import exact_order_statistics
from casewise.sources.event_log import (
    CASE,
    DEFAULT_DROP,
    FLAT_EXPORT,
    OUTCOME,
    SEQ,
    TS,
    ACTIVITY,
    load_event_log,
    store_by_case,
    order_events as sort_events,
    preview as preview_events,
)
from casewise.sources.tables import read_table
from casewise.settings import materialized

EVENTS_TABLE = "incident_events"


def incident_log(spark: SparkSession, data_dir: str, drop=DEFAULT_DROP) -> DataFrame:
    """``incident_events`` as an event log, with the analysis' drop list applied."""
    return load_event_log(read_table(spark, data_dir, EVENTS_TABLE), FLAT_EXPORT, drop)


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded event log, one row per delivered event."""
    return incident_log(spark, data_dir)


def duration_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: start, end, duration, the exact median duration and the outcome (1 = at most the median)."""
    return lab.duration_outcome_labels(incident_log(spark, data_dir))


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, columns and distinct cases of the loaded log."""
    return prof.log_profile(incident_log(spark, data_dir))


def events_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per case."""
    return prof.events_per_case(incident_log(spark, data_dir))


def attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each attribute column, null included, with row counts."""
    return prof.attribute_values(incident_log(spark, data_dir))


def case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time of each case and the microseconds between them."""
    return dur.case_durations(incident_log(spark, data_dir))


def median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with a duration and the exact median duration."""
    durations = materialized(dur.case_durations(incident_log(spark, data_dir)), "durations")
    n, median = dur.median_duration(durations)
    return spark.createDataFrame([(n, median)], "n_cases bigint, median_us double")


def exact_median_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`median_duration`, which finds the exact median of a log of any size."""
    return median_duration(spark, data_dir)


def _labels(spark: SparkSession, data_dir: str, inclusive: bool = True) -> DataFrame:
    return lab.duration_outcome_labels(incident_log(spark, data_dir), inclusive)


def label_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome 1 for cases lasting at most the median duration (ties positive)."""
    return _labels(spark, data_dir).select(CASE, "duration_us", OUTCOME)


def label_by_duration_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome 1 only for cases strictly shorter than the median duration."""
    return _labels(spark, data_dir, inclusive=False).select(CASE, "duration_us", OUTCOME)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per duration outcome, largest first."""
    return lab.outcome_counts(_labels(spark, data_dir))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log sorted by case id (binary text), time and order key, nulls last."""
    return sort_events(incident_log(spark, data_dir)).select(CASE, ACTIVITY, TS, SEQ, "org_resource")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the ordered log: case id, activity and time."""
    return preview_events(incident_log(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its case's duration outcome (null when unmatched)."""
    log = store_by_case(incident_log(spark, data_dir).select(CASE, SEQ, ACTIVITY, TS))
    labelled = lab.attach_labels(log, lab.duration_outcome_labels(log))
    return labelled.select(CASE, SEQ, ACTIVITY, TS, OUTCOME)


def case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per case: the first non-null outcome of its labelled events."""
    log = incident_log(spark, data_dir)
    return lab.case_labels(lab.attach_labels(log, lab.duration_outcome_labels(log)))


def _cased_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_log(spark, data_dir).where(F.col(CASE).isNotNull())


def attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values and null rows of each log attribute."""
    return prof.attribute_cardinality(_cased_log(spark, data_dir))


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each attribute from sketches (within 2%), exact for small ones."""
    return prof.approx_attribute_cardinality(_cased_log(spark, data_dir))


def trace_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per case: mean, min, max and population standard deviation."""
    return prof.trace_length_stats(_cased_log(spark, data_dir))


def case_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case durations in seconds: count, mean, min and max."""
    return prof.case_duration_stats(dur.case_durations(_cased_log(spark, data_dir)))


def activities_per_case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct activities per case (mean, min, max, std) and in the whole log."""
    return prof.activities_per_case_stats(_cased_log(spark, data_dir))


def approx_daily_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cases active on each UTC day, from sketches, exact for small days."""
    return prof.daily_case_counts_approx(_cased_log(spark, data_dir))


def approx_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """A duration whose rank is within 0.1% of the middle, for logs too large for an exact median."""
    durations = dur.case_durations(_cased_log(spark, data_dir))
    n, values = dur.approx_duration_quantiles(durations, [0.5], rank_error=0.001)
    median = values[0] if values else None
    return spark.createDataFrame(
        [(n, median, median)], "n_cases bigint, median_us bigint, outcome_threshold_us bigint"
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of case duration, each within a rank error of 0.1%."""
    durations = dur.case_durations(_cased_log(spark, data_dir))
    _, values = dur.approx_duration_quantiles(durations, DECILES, rank_error=0.001)
    return spark.createDataFrame(list(zip(DECILES, values)), "q double, duration_us bigint")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log size, one-event cases, longest trace, median and positives under both tie rules."""
    log = _cased_log(spark, data_dir)
    lengths = prof.events_per_case(log)
    durations = materialized(dur.case_durations(log), "durations")
    _, median = dur.median_duration(durations)
    sizes = lengths.agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("n_events") == 1).alias("one_event_cases"),
        F.max("n_events").alias("max_events"),
    ).first()
    m = F.lit(median).cast("double")
    balance = durations.agg(
        F.count_if(F.col("duration_us") <= m).alias("le"),
        F.count_if(F.col("duration_us") < m).alias("lt"),
    ).first()
    row = (
        int(sizes["n_events"] or 0), int(sizes["n_cases"]), int(sizes["one_event_cases"]),
        median, int(balance["le"]), int(balance["lt"]), sizes["max_events"],
    )
    return spark.createDataFrame(
        [row],
        "n_events bigint, n_cases bigint, one_event_cases bigint, median_us double, "
        "positives_le bigint, positives_lt bigint, max_events bigint",
    )
