"""Text values: class labels, numbers, blanks and captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so aggregates skip it as a missing value."""
    return F.when(~F.isnan(c), c)


def number_text(text: Column) -> Column:
    """Double read from text trimmed of white space; null when it is not a number (NaN too)."""
    return nan_to_null(strip_space(text).try_cast("double"))


def class_value(text: Column) -> Column:
    """Class 0 or 1 read from text: 'True'/'False' or a number equal to 1 or 0.

    Null or empty text is null.  Any other text, such as '0.5', '2' or only white
    space, gives -1, so that validation can tell an invalid class from a missing one.
    """
    trimmed = strip_space(text)
    num = trimmed.try_cast("double")
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("int"))
        .when(trimmed == "True", F.lit(1))
        .when(trimmed == "False", F.lit(0))
        .when(num == 1.0, F.lit(1))
        .when(num == 0.0, F.lit(0))
        .otherwise(F.lit(-1))
    )


def is_blank(text: Column) -> Column:
    """True for null text or text made only of Unicode white space (tabs included)."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def caption(count: Column, percentage: Column) -> Column:
    """'2 (66.7%)': the count and the percentage rounded half away from zero to one decimal."""
    return F.concat(
        count.cast("string"),
        F.lit(" ("),
        F.format_string("%.1f", F.round(percentage, 1)),
        F.lit("%)"),
    )


def value_text(c: Column, data_type: str) -> Column:
    """Text of a value: doubles as the shortest round-trip decimal, booleans true/false."""
    if data_type in ("double", "float"):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return c.cast("string")
