"""Class-1 metrics of binary predictions, in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    y_col: str = "y_true",
    pred_col: str = "prediction",
) -> DataFrame:
    """n, accuracy, precision, recall and F1 for class 1 per group.

    Rows with a null label are left out; precision, recall and F1 are 0 when
    their denominator is 0.
    """
    y, p = F.col(y_col), F.col(pred_col)
    counted = df.where(y.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counted.select(
        *group_cols,
        "n",
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def check_binary(df: DataFrame, y_col: str = "y_true", pred_col: str = "prediction") -> None:
    """Raise ``ValueError`` on an empty table, null predictions or values other than 0 and 1."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(pred_col).isNull()).alias("null_pred"),
        F.count_if(~F.col(y_col).isin(0, 1) | ~F.col(pred_col).isin(0, 1)).alias("bad"),
    ).first()
    if row["n"] == 0:
        raise ValueError("no predictions to evaluate")
    if row["null_pred"]:
        raise ValueError("predictions contain nulls")
    if row["bad"]:
        raise ValueError("labels and predictions must be 0 or 1")
