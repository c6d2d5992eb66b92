"""Case durations and their median.

A case's duration is the time from its first to its last timed event.  The
median is taken over cases, not events, and is exact: the mean of the two
middle durations for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.time import micros_between
from casewise.operators.ranking import exact_median, exact_order_statistics
from casewise.sources.event_log import CASE, TS


def case_durations(log: DataFrame) -> DataFrame:
    """One row per non-null case id: ``case_start``, ``case_end`` and ``duration_us``.

    Null times are skipped; a case with one timed event lasts 0 and a case
    with none has null start, end and duration.  ``min``/``max`` aggregate
    partially on each partition, so a very large case costs no more than its
    share of the scan.
    """
    return (
        log.where(F.col(CASE).isNotNull())
        .groupBy(CASE)
        .agg(F.min(TS).alias("case_start"), F.max(TS).alias("case_end"))
        .withColumn("duration_us", micros_between(F.col("case_start"), F.col("case_end")))
    )


def median_duration(durations: DataFrame) -> tuple[int, float | None]:
    """Number of cases with a duration and the exact median of those durations, never gathered in one task."""
    return exact_median(durations, "duration_us")


def approx_duration_quantiles(
    durations: DataFrame, quantiles: list[float], rank_error: float = 0.001
) -> tuple[int, list[int]]:
    """Observed durations whose ranks lie within ``rank_error * n`` of ``q * n``.

    ``percentile_approx`` with accuracy ``a`` has a rank error of at most
    ``n / a``, so ``1 / rank_error`` would do; ten times that keeps clear of the bound.
    """
    accuracy = int(-(-10 // rank_error))
    row = durations.where(F.col("duration_us").isNotNull()).agg(
        F.count("duration_us").alias("n"),
        F.percentile_approx("duration_us", quantiles, accuracy).alias("q"),
    ).first()
    return int(row["n"]), [int(v) for v in (row["q"] or [])]


def order_statistics(durations: DataFrame, ranks: list[int]) -> dict[int, int]:
    """Exact durations at the given 1-based ranks."""
    return exact_order_statistics(durations, "duration_us", ranks)
