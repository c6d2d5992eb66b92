"""Reproducible splits of cases: stratified by outcome, or by start time.

Stratified splits give each class a quota of test (and validation) cases:
``floor(t * n_c / n)`` seats, with the seats left over going one each by
largest remainder, ties to the smaller label.  Within a class, cases are
ranked by the hex md5 of ``'<seed>:<case_id>'``, then by case id, and the
first quota cases are taken.

Ranking a whole class with one window would put half of all cases in one
task.  Instead the md5 prefix of ``k`` hex digits buckets each class; bucket
counts (at most ``classes * 16**k`` rows) give each bucket the rank of its
first case, a bucket lying wholly inside one side is assigned at once, and
only the few buckets that straddle a quota boundary are ranked row by row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.operators.ranking import global_row_index
from casewise.sources.event_log import CASE, OUTCOME

ROWS_PER_BUCKET = 50_000
MAX_DIGITS = 4


def _fraction(share: float) -> Fraction:
    return Fraction(str(share))


def seats(n: int, share: float) -> int:
    """``ceil(share * n)`` in exact arithmetic."""
    f = _fraction(share)
    return -(-f.numerator * n // f.denominator)


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` seats among classes in proportion to ``counts``."""
    n = sum(counts.values())
    quota = {c: total * k // n for c, k in counts.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(total * counts[c] % n), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def split_key(seed: int, case_col: str = CASE) -> Column:
    """Hex md5 of ``'<seed>:<case_id>'``: the within-class order of a split."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(case_col)))


def _digits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 1
    return max(1, min(MAX_DIGITS, math.ceil(math.log(n / ROWS_PER_BUCKET, 16))))


def _check(class_counts: dict, sizes: Sequence[int], n: int) -> None:
    small = sorted(c for c, k in class_counts.items() if k < 2)
    if small:
        raise ValueError(f"classes with fewer than 2 cases cannot be split: {small}")
    k = len(class_counts)
    for size in sizes:
        if size < k or n - size < k:
            raise ValueError(f"a split side of {size} of {n} cases cannot hold all {k} classes")


def assign_by_rank(
    cases: DataFrame,
    segments: dict,
    seed: int,
    label_col: str,
    case_col: str,
    class_counts: dict,
) -> DataFrame:
    """Give each case the side of its within-class rank.

    ``segments[c]`` lists ``(last_rank, side)`` pairs in rank order for class
    ``c``; ranks past the last pair are 'train'.
    """
    spark = cases.sparkSession
    n = sum(class_counts.values())
    digits = _digits(n)
    keyed = cases.withColumn("_h", split_key(seed, case_col)).withColumn("_b", F.substring("_h", 1, digits))
    counts = sorted(
        (r[label_col], r["_b"], r["count"]) for r in keyed.groupBy(label_col, "_b").count().collect()
    )

    def side_of(c, rank):
        for last, side in segments[c]:
            if rank <= last:
                return side
        return "train"

    plan, base = [], {}
    for c, b, k in counts:
        start = base.get(c, 0)
        first, last = side_of(c, start + 1), side_of(c, start + k)
        plan.append((c, b, start, first if first == last else None))
        base[c] = start + k
    label_type = dict(cases.dtypes)[label_col]
    plan_df = spark.createDataFrame(plan, f"{label_col} {label_type}, _b string, _base long, _side string")
    joined = keyed.join(F.broadcast(plan_df), [label_col, "_b"])
    fixed = joined.where(F.col("_side").isNotNull())
    rank = F.col("_base") + F.row_number().over(
        Window.partitionBy(label_col, "_b").orderBy("_h", case_col)
    )
    side = None
    for c, segs in segments.items():
        for last, name in segs:
            cond = (F.col(label_col) == F.lit(c)) & (F.col("_rank") <= F.lit(last))
            side = F.when(cond, F.lit(name)) if side is None else side.when(cond, F.lit(name))
    side = F.lit("train") if side is None else side.otherwise(F.lit("train"))
    ranked = (
        joined.where(F.col("_side").isNull())
        .withColumn("_rank", rank)
        .withColumn("_side", side)
        .drop("_rank")
    )
    return fixed.unionByName(ranked).withColumnRenamed("_side", "split").drop("_h", "_b", "_base")


def _class_counts(cases: DataFrame, label_col: str) -> dict:
    counts = {r[label_col]: r["count"] for r in cases.groupBy(label_col).count().collect()}
    if None in counts:
        raise ValueError("cases with a null label cannot be stratified")
    return counts


def stratified_split(
    cases: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    label_col: str = OUTCOME,
    case_col: str = CASE,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share in the test set."""
    counts = _class_counts(cases, label_col)
    n = sum(counts.values())
    t = seats(n, test_size)
    _check(counts, [t], n)
    quota = largest_remainder(counts, t)
    segments = {c: [(quota[c], "test")] for c in counts}
    return assign_by_rank(cases, segments, seed, label_col, case_col, counts)


def three_way_split(
    cases: DataFrame,
    test_size: float = 0.2,
    validation_size: float = 0.125,
    seed: int = 42,
    label_col: str = OUTCOME,
    case_col: str = CASE,
) -> DataFrame:
    """Add ``split`` ('train', 'validation' or 'test').

    Test cases are those of :func:`stratified_split`; of the remaining ``m``,
    ``ceil(validation_size * m)`` go to validation, shared the same way, taken
    as the next cases of each class after its test cases.
    """
    counts = _class_counts(cases, label_col)
    n = sum(counts.values())
    t = seats(n, test_size)
    _check(counts, [t], n)
    test_quota = largest_remainder(counts, t)
    rest = {c: counts[c] - test_quota[c] for c in counts}
    m = n - t
    v = seats(m, validation_size)
    _check(rest, [v], m)
    val_quota = largest_remainder(rest, v)
    segments = {
        c: [(test_quota[c], "test"), (test_quota[c] + val_quota[c], "validation")] for c in counts
    }
    return assign_by_rank(cases, segments, seed, label_col, case_col, counts)


def time_ordered_split(
    cases: DataFrame, test_size: float = 0.2, time_col: str = "case_start", case_col: str = CASE
) -> DataFrame:
    """Add ``split``: the latest-starting ``ceil(test_size * n)`` cases are 'test'.

    Cases are ordered by start time (nulls last), then case id, and numbered
    with a distributed row index.
    """
    n = cases.count()
    t = seats(n, test_size)
    order = [F.col(time_col).asc_nulls_last(), F.col(case_col).asc()]
    indexed = global_row_index(cases, order, "_pos")
    return indexed.withColumn(
        "split", F.when(F.col("_pos") > F.lit(n - t), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_pos")
