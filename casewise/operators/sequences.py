"""Order-aware views of a case: event positions, prefixes and directly-follows pairs.

Events of a case are ordered by time, then order key, nulls last.  Prefixes
need only the first events of each case.  Pairs need all, so they come from a
distributed row index over ``(case_id, ts, event_seq)``: rows are range
partitioned on that key, so even a case holding a large share of all events is
spread over several tasks instead of being sorted by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.time import micros_between
from casewise.operators.ranking import global_row_index
from casewise.sources.event_log import ACTIVITY, CASE, SEQ, TS

DEFAULT_MAX_LEN = 20


def _order():
    return [F.col(CASE).asc(), F.col(TS).asc_nulls_last(), F.col(SEQ).asc_nulls_last()]


def indexed_events(log: DataFrame) -> DataFrame:
    """Events of non-null cases with ``_g``, their index in the global event order."""
    return global_row_index(log.where(F.col(CASE).isNotNull()), _order(), "_g")


def first_events(log: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """The first ``max_len`` events of each non-null case with ``pos``, their position from 1, and ``n_events``, how many they are.

    Spark keeps only the first rows of each case before it exchanges them, so a
    case of any size costs a task no more than ``max_len`` rows a partition.
    """
    case = Window.partitionBy(CASE)
    numbered = log.where(F.col(CASE).isNotNull()).withColumn("pos", F.row_number().over(case.orderBy(*_order()[1:])))
    return numbered.where(F.col("pos") <= max_len).withColumn("n_events", F.count("*").over(case))


def prefix_events(log: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Every event of every prefix: one row per ``(case_id, prefix_len, pos)``.

    The event at position ``pos`` belongs to prefixes ``pos..n_events``,
    so rows grow at most ``max_len`` times per event.
    """
    return first_events(log, max_len).withColumn("prefix_len", F.explode(F.sequence(F.col("pos"), F.col("n_events").cast("int"))))


def case_prefixes(log: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """``(case_id, prefix_len, pos, event_seq, activity, ts)`` of every prefix event."""
    return prefix_events(log, max_len).select(CASE, "prefix_len", "pos", SEQ, ACTIVITY, TS)


def transitions(log: DataFrame) -> DataFrame:
    """Directly-follows pair counts per case: feature ``'<a>-><b>'``, null written as 'null'.

    Consecutive events are rows ``i`` and ``i + 1`` of the global order within
    the same case, matched by an equi-join on the index.
    """
    indexed = indexed_events(log).select(CASE, ACTIVITY, "_g")
    nxt = indexed.select(
        F.col(CASE).alias("_case_b"), F.col(ACTIVITY).alias("_act_b"), (F.col("_g") - 1).alias("_g")
    )
    pairs = indexed.join(nxt, "_g").where(F.col(CASE) == F.col("_case_b"))
    name = F.concat(
        F.coalesce(F.col(ACTIVITY), F.lit("null")), F.lit("->"), F.coalesce(F.col("_act_b"), F.lit("null"))
    )
    return pairs.groupBy(CASE, name.alias("feature")).agg(F.count(F.lit(1)).alias("n"))


def waits(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each event that another one of its case follows: the case, ``columns``, and ``wait_us`` until the next.

    Events without a case or a time are left out.
    """
    indexed = global_row_index(log.where(F.col(CASE).isNotNull() & F.col(TS).isNotNull()), _order(), "_g")
    following = indexed.select(F.col(CASE).alias("_next_case"), F.col(TS).alias("_next_ts"), (F.col("_g") - 1).alias("_g"))
    pairs = indexed.join(following, "_g").where(F.col(CASE) == F.col("_next_case"))
    return pairs.select(CASE, *columns, micros_between(F.col(TS), F.col("_next_ts")).alias("wait_us"))


def repeat_counts(log: DataFrame) -> DataFrame:
    """How often each activity occurs in each case: feature ``'activity#<value>'``."""
    return (
        log.where(F.col(CASE).isNotNull() & F.col(ACTIVITY).isNotNull())
        .groupBy(CASE, F.concat(F.lit("activity#"), F.col(ACTIVITY)).alias("feature"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def first_positions(positioned: DataFrame, categorical: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """``(case_id, carried..., feature, first_pos, n_events)``: where each categorical value first occurs in its case.

    ``positioned`` has the rows of :func:`first_events`; ``carried`` are columns
    that are equal on all events of a case.  A value is present in the prefixes
    from its first position on.
    """
    from casewise.functions.columns import qcol
    from casewise.operators import encoding as enc

    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), qcol(a).alias("value")) for a in categorical])
    return (
        positioned.select(CASE, *carried, "pos", "n_events", F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy(CASE, *carried, "attribute", "value")
        .agg(F.min("pos").alias("first_pos"), F.max("n_events").cast("int").alias("n_events"))
        .select(CASE, *carried, enc.feature_name(F.col("attribute"), F.col("value")).alias("feature"), "first_pos", "n_events")
    )


def running_statistics(positioned: DataFrame, numeric: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """``(case_id, carried..., prefix_len)`` and the numeric features of each prefix, missing results as 0."""
    from casewise.operators import encoding as enc

    w = Window.partitionBy(CASE).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggs = []
    for a in numeric:
        x = enc.numeric_value(a, positioned)
        aggs += [
            F.coalesce(F.sum(x).over(w), F.lit(0.0)).alias(f"{a}_sum"),
            F.coalesce(F.avg(x).over(w), F.lit(0.0)).alias(f"{a}_mean"),
            F.coalesce(F.min(x).over(w), F.lit(0.0)).alias(f"{a}_min"),
            F.coalesce(F.max(x).over(w), F.lit(0.0)).alias(f"{a}_max"),
            F.coalesce(F.stddev_samp(x).over(w), F.lit(0.0)).alias(f"{a}_std"),
            F.count(x).over(w).alias(f"{a}_count"),
        ]
    return positioned.select(CASE, *carried, F.col("pos").cast("int").alias("prefix_len"), *aggs)


def prefix_features_long(log: DataFrame, max_len: int = DEFAULT_MAX_LEN, exclude=(), cases: DataFrame | None = None) -> DataFrame:
    """Long-form features ``(case_id, prefix_len, feature, value)`` of every prefix, without
    copying events into each prefix that holds them.

    A categorical value is present in prefix ``k`` exactly when its first
    position in the case is at most ``k``, so one grouped minimum per
    ``(case, attribute, value)`` gives every prefix it belongs to.  Numeric
    statistics of prefix ``k`` are running aggregates over positions
    ``1..k``; only the first ``max_len`` events of a case take part, so each
    window partition holds at most ``max_len`` rows however large the case.

    The columns of ``cases``, one row a case, follow on each row.  They are joined
    to the events, so the many rows of the result are neither exchanged nor sorted.
    """
    from casewise.operators import encoding as enc

    positioned = first_events(log, max_len)
    carried = [c for c in cases.columns if c != CASE] if cases is not None else []
    skip = tuple(enc.NOT_FEATURES) + (CASE, "pos", "n_events") + tuple(exclude)
    categorical, numeric = enc.attribute_kinds(positioned, exclude=skip)
    if carried:
        positioned = positioned.join(cases, CASE, "left")
    parts = []
    if categorical:
        parts.append(first_positions(positioned, categorical, carried).select(
            CASE, *carried, F.explode(F.sequence("first_pos", "n_events")).alias("prefix_len"), "feature", F.lit(1.0).alias("value")
        ))
    if numeric:
        parts.append(enc.numeric_long(running_statistics(positioned, numeric, carried), numeric, keys=(CASE, *carried, "prefix_len")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(CASE, "prefix_len", "feature", "value", *carried)
