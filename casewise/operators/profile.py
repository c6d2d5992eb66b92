"""Exploration figures of an event log: sizes, trace lengths, values and cardinalities.

Every figure is one aggregation (or two, when an exact answer needs a
follow-up over a small remainder).  Multi-column figures unpivot the log into
``(attribute, value)`` rows first, so a single shuffle with map-side partial
aggregation serves every attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.columns import qcol
from casewise.functions.time import utc_date
from casewise.functions.values import value_text
from casewise.sources.event_log import ACTIVITY, CASE, SEQ, TS

# Approximate distinct counts at or below this estimate are recounted exactly.
EXACT_BELOW = 1000


def log_profile(log: DataFrame) -> DataFrame:
    """Events (all rows), columns (without the order key) and distinct non-null cases."""
    n_columns = len([c for c in log.columns if c != SEQ])
    return log.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.count_distinct(CASE).alias("n_cases"),
    )


def events_per_case(log: DataFrame) -> DataFrame:
    """Trace length: event rows per non-null case id."""
    return log.where(F.col(CASE).isNotNull()).groupBy(CASE).agg(F.count(F.lit(1)).alias("n_events"))


def attribute_columns(log: DataFrame, exclude: Sequence[str]) -> list[tuple[str, str]]:
    """``(name, type)`` of the log's columns other than ``exclude``, in column order."""
    return [(name, dtype) for name, dtype in log.dtypes if name not in exclude]


def unpivot_text(log: DataFrame, attributes: Sequence[tuple[str, str]]) -> DataFrame:
    """One ``(attribute, value)`` row per event and attribute, values as text."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("attribute"), value_text(qcol(name), dtype).alias("value"))
        for name, dtype in attributes
    ])
    return log.select(F.inline(pairs))


def attribute_values(log: DataFrame, exclude: Sequence[str] = (CASE, TS, SEQ, "ingested_at")) -> DataFrame:
    """Distinct values of each attribute with their row counts, null included."""
    return (
        unpivot_text(log, attribute_columns(log, exclude))
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def attribute_cardinality(log: DataFrame, exclude: Sequence[str] = (TS, SEQ, "ingested_at")) -> DataFrame:
    """Exact distinct non-null values and null rows of each attribute."""
    return (
        attribute_values(log, exclude)
        .groupBy("attribute")
        .agg(
            F.count("value").alias("n_distinct"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n_rows"))), F.lit(0)).alias("n_null"),
        )
    )


def approx_attribute_cardinality(
    log: DataFrame, exclude: Sequence[str] = (TS, SEQ, "ingested_at"), rsd: float = 0.005
) -> DataFrame:
    """Distinct values per attribute from HyperLogLog sketches, exact for small counts.

    The log is unpivoted to ``(attribute, value)`` rows and sketched per
    attribute, so there is one fixed-size sketch per attribute, merged
    partially on every partition.  Attributes whose estimate is small are
    recounted exactly in a second pass restricted to them.
    """
    attrs = attribute_columns(log, exclude)
    cells = unpivot_text(log, attrs).where(F.col("value").isNotNull())
    est = {
        r["attribute"]: int(r["n"])
        for r in cells.groupBy("attribute").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()
    }
    small = [name for name, _ in attrs if est.get(name, 0) <= EXACT_BELOW]
    exact: dict[str, int] = {}
    if small:
        exact = {
            r["attribute"]: int(r["n"])
            for r in cells.where(F.col("attribute").isin(*small))
            .distinct()
            .groupBy("attribute")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
    rows = [(name, exact.get(name, est.get(name, 0)) if name in small else est[name]) for name, _ in attrs]
    return log.sparkSession.createDataFrame(rows, "attribute string, n_distinct bigint")


def trace_length_stats(log: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and population deviation of events per case."""
    lengths = events_per_case(log)
    return lengths.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum("n_events").cast("long").alias("n_events"),
        (F.sum("n_events") / F.count(F.lit(1))).alias("mean"),
        F.min("n_events").alias("min"),
        F.max("n_events").alias("max"),
        F.stddev_pop("n_events").alias("std"),
    )


def case_duration_stats(durations: DataFrame) -> DataFrame:
    """Mean, minimum and maximum duration in seconds over cases with a duration."""
    seconds = F.col("duration_us") / F.lit(1e6)
    return durations.where(F.col("duration_us").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg(seconds).alias("mean_s"),
        F.min(seconds).alias("min_s"),
        F.max(seconds).alias("max_s"),
    )


def activities_per_case_stats(log: DataFrame) -> DataFrame:
    """Distinct activity texts per case: mean, min, max, population deviation; and log-wide."""
    cased = log.where(F.col(CASE).isNotNull())
    pairs = cased.select(CASE, ACTIVITY).distinct()
    per_case = pairs.groupBy(CASE).agg(F.count(ACTIVITY).alias("k"))
    stats = per_case.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg("k").alias("mean"),
        F.min("k").alias("min"),
        F.max("k").alias("max"),
        F.stddev_pop("k").alias("std"),
    )
    n_activities = pairs.agg(F.count_distinct(ACTIVITY).alias("n")).first()["n"]
    return stats.withColumn("n_activities", F.lit(n_activities).cast("long"))


def daily_case_counts_approx(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct cases with an event on each UTC day, from sketches; exact for small days.

    Days are bounded by the calendar, so the follow-up restricted to days with
    small estimates joins a table of known size.
    """
    dated = log.where(F.col(CASE).isNotNull() & F.col(TS).isNotNull()).select(
        CASE, utc_date(F.col(TS)).alias("day")
    )
    est = dated.groupBy("day").agg(F.approx_count_distinct(CASE, rsd).alias("est"))
    small_days = est.where(F.col("est") <= EXACT_BELOW).select("day")
    exact = (
        dated.join(F.broadcast(small_days), "day", "left_semi")
        .groupBy("day")
        .agg(F.count_distinct(CASE).alias("exact"))
    )
    return est.join(exact, "day", "left").select(
        "day", F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("n_cases")
    )
