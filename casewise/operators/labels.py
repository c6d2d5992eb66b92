"""Case outcomes: duration labels, labels on events, and one label per case.

Outcome 1 means "fast": the case finished within the median case duration.
The median is a single number computed by its own job and applied as a
literal, so labelling is a projection over the case table with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.operators.durations import case_durations, median_duration
from casewise.sources.event_log import CASE, OUTCOME, SEQ, TS
from casewise.settings import materialized


def label_by_duration(durations: DataFrame, median_us: float | None, inclusive: bool = True) -> DataFrame:
    """Add ``outcome``: 1 when ``duration_us`` is at most (or, strictly, below) the median.

    A null duration, or no median at all, gives 0.
    """
    d = F.col("duration_us")
    if median_us is None:
        fast = F.lit(False)
    else:
        m = F.lit(float(median_us))
        fast = (d <= m) if inclusive else (d < m)
    return durations.withColumn(OUTCOME, F.when(F.coalesce(fast, F.lit(False)), 1).otherwise(0).cast("int"))


def duration_outcome_labels(log: DataFrame, inclusive: bool = True) -> DataFrame:
    """Cases of ``log`` with start, end, duration, the median and the outcome.

    The case table is written out because the median passes and the labelling
    read it again.
    """
    durations = materialized(case_durations(log), "durations")
    _, median_us = median_duration(durations)
    labelled = label_by_duration(durations, median_us, inclusive)
    return labelled.withColumn("median_us", F.lit(median_us).cast("double")).select(
        CASE, "case_start", "case_end", "duration_us", "median_us", OUTCOME
    )


def attach_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Put each case's ``outcome`` on its events; unmatched events get null.

    An existing ``outcome`` column is replaced.  Only the label column is
    joined, never the duration, since the label is a function of time.  The
    join is on the exact case id; Spark picks the strategy (a broadcast when
    the label table is small at run time, else a shuffle on ``case_id``).
    """
    base = log.drop(OUTCOME) if OUTCOME in log.columns else log
    return base.join(labels.select(CASE, OUTCOME), on=CASE, how="left")


def case_labels(labelled: DataFrame) -> DataFrame:
    """One label per non-null case: the outcome of its first event with a non-null outcome.

    Events are ordered by time then order key, nulls last.  ``min_by`` over a
    key that is null for unlabelled events aggregates partially, so no case is
    ever gathered whole.
    """
    big = F.lit(2**62)
    has = F.col(OUTCOME).isNotNull()
    order = F.when(has, F.struct(
        F.col(TS).isNull().alias("t_null"),
        F.coalesce(F.unix_micros(F.col(TS)), big).alias("t"),
        F.col(SEQ).isNull().alias("s_null"),
        F.coalesce(F.col(SEQ), big).alias("s"),
    ))
    return (
        labelled.where(F.col(CASE).isNotNull())
        .groupBy(CASE)
        .agg(F.min_by(F.col(OUTCOME), order).alias(OUTCOME))
    )


def outcome_counts(labels: DataFrame) -> DataFrame:
    """Cases per outcome, largest first (ties by outcome); null outcomes left out."""
    return (
        labels.where(F.col(OUTCOME).isNotNull())
        .groupBy(OUTCOME)
        .agg(F.count("*").alias("n_cases"))
        .orderBy(F.col("n_cases").desc(), F.col(OUTCOME).asc())
    )
