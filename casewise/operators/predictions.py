"""The prediction table: five fixed columns, eight ordered checks, typed reading.

Columns, in order: ``case_id`` (text, kept exactly), ``y_true`` (0/1 or
null), ``prediction`` (0/1), ``probability`` (of class 1, in [0, 1] or null)
and ``model`` (a name).  The checks run as one aggregation per table or per
file; the first failing check decides.

=====  ===============================================================
check  rule
=====  ===============================================================
1      all five columns exist (extra columns are allowed)
2      the table has a row
3      no null ``case_id``
4      no null ``prediction``
5      ``model`` is neither null nor only white space
6      every probability that reads as a number lies in [0, 1]
7      every ``prediction`` is 0 or 1
8      every non-null ``y_true`` is 0 or 1
=====  ===============================================================

A class value is 0 or 1 when it is 'True'/'False' or a number equal to 1 or
0 ('1.0' passes, '0.5' does not).  Repeated case ids are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.values import class_value, is_blank, number_text

PREDICTION_COLUMNS = ("case_id", "y_true", "prediction", "probability", "model")
CHECK_MESSAGES = {
    1: "the prediction table lacks required columns",
    2: "the prediction table is empty",
    3: "case_id contains nulls",
    4: "prediction contains nulls",
    5: "model is null or blank",
    6: "probability outside [0, 1]",
    7: "prediction is not 0 or 1",
    8: "y_true is not 0 or 1",
}


def empty_as_null(df: DataFrame, columns: Sequence[str] = PREDICTION_COLUMNS) -> DataFrame:
    """Text columns with empty fields turned into nulls."""
    return df.select(*[
        F.when(F.col(c) != "", F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns
    ])


def check_results(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``n_lines`` and ``failed_check`` (null when valid) per group of a prediction table.

    Works on text columns (as read from files) or typed ones.
    """
    missing = [c for c in PREDICTION_COLUMNS if c not in df.columns]
    if missing:
        return df.select(*group_cols).distinct().select(
            *group_cols, F.lit(0).cast("long").alias("n_lines"), F.lit(1).alias("failed_check")
        )
    y = class_value(F.col("y_true").cast("string"))
    p = class_value(F.col("prediction").cast("string"))
    prob = number_text(F.col("probability").cast("string"))
    counts = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("case_id").isNull()).alias("c3"),
        F.count_if(p.isNull()).alias("c4"),
        F.count_if(is_blank(F.col("model"))).alias("c5"),
        F.count_if(prob.isNotNull() & ~prob.between(0.0, 1.0)).alias("c6"),
        F.count_if(p == -1).alias("c7"),
        F.count_if(y == -1).alias("c8"),
    )
    failed = F.when(F.col("n_lines") == 0, F.lit(2))
    for k in range(3, 9):
        failed = failed.when(F.col(f"c{k}") > 0, F.lit(k))
    return counts.select(*group_cols, "n_lines", failed.cast("int").alias("failed_check"))


def validate_predictions(df: DataFrame) -> None:
    """Raise ``ValueError`` for the first check the whole table fails."""
    missing = [c for c in PREDICTION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"{CHECK_MESSAGES[1]}: {missing}")
    row = check_results(df).first()
    if row is None or row["n_lines"] == 0:
        raise ValueError(CHECK_MESSAGES[2])
    if row["failed_check"] is not None:
        raise ValueError(CHECK_MESSAGES[row["failed_check"]])


def typed_predictions(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The five columns typed: class values as int, probability as double (null when not a number)."""
    return df.select(
        *keep,
        F.col("case_id").cast("string").alias("case_id"),
        class_value(F.col("y_true").cast("string")).alias("y_true"),
        class_value(F.col("prediction").cast("string")).alias("prediction"),
        number_text(F.col("probability").cast("string")).alias("probability"),
        F.col("model").cast("string").alias("model"),
    )


def build_predictions(
    scored: DataFrame,
    model_name: str,
    case_col: str = "case_id",
    label_col: str | None = "y_true",
    prediction_col: str = "prediction",
    probability_col: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """The prediction table in its fixed column order; absent labels or probabilities are typed nulls.

    With ``validate`` the table must pass the eight checks, else ``ValueError``.
    """
    table = scored.select(
        F.col(case_col).cast("string").alias("case_id"),
        (F.col(label_col).cast("int") if label_col else F.lit(None).cast("int")).alias("y_true"),
        F.col(prediction_col).cast("int").alias("prediction"),
        (F.col(probability_col).cast("double") if probability_col else F.lit(None).cast("double")).alias("probability"),
        F.lit(model_name).alias("model"),
    )
    if validate:
        validate_predictions(table)
    return table
