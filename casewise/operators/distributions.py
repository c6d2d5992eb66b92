"""Class distributions: count, percentage, display label and caption per class value.

These are the data behind the distribution charts of a prediction table.
Percentages are unrounded and their total includes null values; captions
read like ``2 (66.7%)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.values import caption

DEFAULT_LABELS = {0: "Class 0: negative outcome", 1: "Class 1: positive outcome"}


def label_for(value_col: str, labels: dict | None):
    """Display label of a class value: from ``labels``, else its text; 'nan' for null."""
    v = F.col(value_col)
    text = v.cast("string")
    if labels:
        lookup = F.create_map(*[x for k, lab in sorted(labels.items()) for x in (F.lit(int(k)), F.lit(lab))])
        text = F.coalesce(F.element_at(lookup, v), text)
    return F.when(v.isNull(), F.lit("nan")).otherwise(text)


def distribution(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    labels: dict | None = None,
) -> DataFrame:
    """Count and percentage of each value of ``value_col`` per group, nulls included."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*group_cols)) if group_cols else F.sum("count").over(Window.partitionBy())
    pct = F.col("count") * F.lit(100.0) / total
    return counts.select(
        *group_cols,
        F.col(value_col).alias("value"),
        "count",
        pct.alias("percentage"),
    ).select(
        *group_cols, "value", "count", "percentage",
        label_for("value", labels if labels is not None else DEFAULT_LABELS).alias("label"),
        caption(F.col("count"), F.col("percentage")).alias("caption"),
    )


def distribution_by_label_set(df: DataFrame, value_col: str, group_cols: Sequence[str], labels: DataFrame) -> DataFrame:
    """:func:`distribution` once per label set of ``labels`` (``label_set``, ``value``, ``label``).

    A value without a label in a set shows as its text.
    """
    base = distribution(df, value_col, group_cols, labels={})
    shown = labels.groupBy("label_set", "value").agg(F.min("label").alias("_shown"))
    # The result has a row for every set and value.
    every = base.crossJoin(labels.select("label_set").distinct()).join(shown, ["label_set", "value"], "left")
    return every.select(*group_cols, "label_set", "value", "count", "percentage", F.coalesce("_shown", "label").alias("label"), "caption")
