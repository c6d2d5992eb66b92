"""The event log: one row per event with a case id, an activity, a time and an order key.

Any table of events becomes an event log by naming its case, activity, time and
order columns.  They are renamed once, at load time, to ``case_id``,
``activity``, ``ts`` and ``event_seq``; every other column keeps its name and
values.  Spark rows have no implicit order, so ``event_seq`` is what orders
events that share a case and a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.columns import qcol
from casewise.settings import new_run_dir

CASE = "case_id"
ACTIVITY = "activity"
TS = "ts"
SEQ = "event_seq"
OUTCOME = "outcome"
KEY_COLUMNS = (CASE, ACTIVITY, TS)


@dataclass(frozen=True)
class LogColumns:
    """Names of the source columns that play the key roles of an event log."""

    case: str = "case:concept:name"
    activity: str = "concept:name"
    time: str = "time:timestamp"
    order: str | None = None


# Column roles of a flat export of an XES tracker (colons replaced by underscores).
FLAT_EXPORT = LogColumns(
    case="case_concept_name", activity="concept_name", time="time_timestamp", order="event_id"
)

# Attributes the outcome notebooks leave out of the analysis.
DEFAULT_DROP = ("impact", "org_role")


def load_event_log(
    events: DataFrame,
    columns: LogColumns = FLAT_EXPORT,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Adapt a table of events to the event-log shape.

    Fails when a key column is missing, when a drop name is unknown, or when a
    renamed column would clash with an existing one.  Naming a key column in
    ``drop`` keeps it.  No row is removed or altered.  Without an order column,
    ``event_seq`` is null and ties are left to the other keys.
    """
    present = list(events.columns)
    missing = [c for c in (columns.case, columns.activity, columns.time) if c not in present]
    if missing:
        raise ValueError(f"event log lacks key columns: {missing}")
    if columns.order is not None and columns.order not in present:
        raise ValueError(f"event log lacks the order column {columns.order!r}")
    drop = list(drop)
    unknown = [c for c in drop if c not in present]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    keys = {columns.case: CASE, columns.activity: ACTIVITY, columns.time: TS}
    if columns.order is not None:
        keys[columns.order] = SEQ
    kept = set(keys)
    drop = [c for c in drop if c not in kept]
    rest = [c for c in present if c not in keys and c not in drop]
    clashes = [c for c in rest if c in (CASE, ACTIVITY, TS, SEQ)]
    if clashes:
        raise ValueError(f"renamed key columns clash with existing columns: {clashes}")
    seq = qcol(columns.order).cast("long") if columns.order is not None else F.lit(None).cast("long")
    return events.select(
        qcol(columns.case).alias(CASE),
        qcol(columns.activity).alias(ACTIVITY),
        qcol(columns.time).cast("timestamp").alias(TS),
        seq.alias(SEQ),
        *[qcol(c) for c in rest],
    )


def store_by_case(log: DataFrame, buckets: int | None = None) -> DataFrame:
    """``log`` written as a table whose files are dealt by case, for jobs that read it more than once.

    Whatever groups or joins the stored log by case reads each file as it lies,
    so its events are exchanged once, here.  ``buckets`` defaults to the session's
    number of shuffle partitions, which a join with another table then matches.
    """
    spark = log.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "event_log")
    name = "event_log_" + path.rsplit("/", 1)[1]
    log.repartition(buckets, CASE).write.bucketBy(buckets, CASE).sortBy(CASE).option("path", path).saveAsTable(name)
    return spark.table(name)


def drop_attributes(log: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop attribute columns by name; unknown names raise, key columns are kept."""
    names = list(names)
    unknown = [c for c in names if c not in log.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return log.drop(*[c for c in names if c not in (CASE, ACTIVITY, TS, SEQ)])


def event_order() -> list:
    """Sort key of events: case id as binary text, then time, then order key; nulls last."""
    return [F.col(CASE).asc_nulls_last(), F.col(TS).asc_nulls_last(), F.col(SEQ).asc_nulls_last()]


def order_events(log: DataFrame) -> DataFrame:
    """The log sorted by case id, time and order key.

    A global sort is a range shuffle, so only outputs whose row order matters
    should use it; aggregations work on the unsorted log.
    """
    return log.orderBy(*event_order())


def preview(log: DataFrame, n: int = 5, columns: Sequence[str] = (CASE, ACTIVITY, TS)) -> DataFrame:
    """First ``n`` rows of the ordered log, of the chosen columns.

    ``orderBy(...).limit(n)`` plans as a top-n: each partition keeps its own
    first ``n`` rows and only those are merged.
    """
    return order_events(log).limit(n).select(*[qcol(c) for c in columns])
