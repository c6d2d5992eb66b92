"""Small event logs built by the tests, with the odd rows real logs carry."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

LOG_SCHEMA = (
    "case_id string, activity string, ts timestamp, event_seq long, "
    "org_resource string, product string, cost double, vip boolean"
)


def t(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second, micro, tzinfo=UTC)


# Made-up events: a long case, a one-event case, a case whose times are all
# missing, repeated rows, a null case id, NaN and null numbers, and ties in
# time broken by the order key.
LOG_ROWS = [
    ("c1", "Accepted", t(1, 8), 1, "r1", "p1", 10.0, True),
    ("c1", "Queued", t(1, 9), 2, "r2", "p1", 5.0, False),
    ("c1", "Accepted", t(1, 9), 3, "r2", "p1", None, None),
    ("c1", "Completed", t(3, 12, 30), 4, "r1", "p1", float("nan"), True),
    ("c2", "Accepted", t(2, 10), 5, "r3", "p2", 1.0, False),
    ("c3", "Accepted", None, 6, "r1", None, None, None),
    ("c3", "Queued", None, 7, None, None, None, None),
    ("c4", "Accepted", t(4, 0), 8, "r1", "p3", 2.0, True),
    ("c4", "Accepted", t(4, 0), 8, "r1", "p3", 2.0, True),
    ("c4", "Completed", t(5, 0, 0, 1), 9, "r4", "p3", 4.0, False),
    ("c5", None, t(6, 1), 10, "r5", "p1", 3.0, None),
    ("c5", "Completed", t(6, 2), None, "r5", "p1", 7.5, True),
    ("c5", "Queued", t(6, 1, 30), 11, None, "p2", None, False),
    (None, "Accepted", t(7), 12, "r1", "p1", 1.0, True),
    ("c6", "Accepted", t(8), 13, "r6", "p4", 0.0, False),
    ("c6", "Completed", t(8, 0, 0, 0, 1), 14, "r6", "p4", 0.0, False),
]


def event_log(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(LOG_ROWS if rows is None else rows, LOG_SCHEMA)


def micros(a: dt.datetime, b: dt.datetime) -> int:
    delta = b - a
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def brute_durations(rows) -> dict:
    """case -> (start, end, duration_us) by plain Python over the rows."""
    out: dict = {}
    for case, _, ts, *_ in rows:
        if case is None:
            continue
        out.setdefault(case, [])
        if ts is not None:
            out[case].append(ts)
    return {
        c: (min(v), max(v), micros(min(v), max(v))) if v else (None, None, None)
        for c, v in out.items()
    }


def brute_median(values) -> float | None:
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2.0


def as_utc(value):
    if value is None:
        return None
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
