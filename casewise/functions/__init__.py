"""Column expressions shared by the operators: names, times, text values."""

from casewise.functions.columns import qcol
from casewise.functions.time import (
    micros_between,
    parse_iso_instant,
    parse_local_text,
    parse_utc_text,
    utc_date,
    utc_hour,
    utc_month,
    utc_month_text,
    utc_weekday,
)
from casewise.functions.values import (
    strip_space,
    caption,
    class_value,
    is_blank,
    nan_to_null,
    number_text,
    value_text,
)

__all__ = [
    "qcol",
    "micros_between",
    "parse_iso_instant",
    "parse_local_text",
    "parse_utc_text",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_month_text",
    "utc_weekday",
    "caption",
    "class_value",
    "is_blank",
    "nan_to_null",
    "number_text",
    "value_text",
    "strip_space",
]
