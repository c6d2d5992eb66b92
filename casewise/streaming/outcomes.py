"""Case outcomes kept right while deliveries add, correct and withdraw events.

Three tables grow by one version a delivery, and none is written anew: the
events it changed, the cases these events belong or belonged to, and by how much
it changed the number of cases in each band of durations.  The current state of
an event or a case is its latest version.  The bands lead to the exact median:
they tell in which one it lies, and only the cases of that band are looked at.
So a delivery costs work for the cases it touches, though the median it moves
can change the outcome of any other.

The bands are written last.  A delivery without them was interrupted; it has no
effect and is applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.durations import case_durations
from casewise.operators.labels import label_by_duration
from casewise.operators.ranking import exact_order_statistics
from casewise.sources.event_log import CASE, OUTCOME, TS
from casewise.streaming import snapshots

#: Microseconds in a band of durations: ten minutes, so that a year has about 50,000 bands.
BAND = 600_000_000
EVENT = "event_id"


def _history(spark: SparkSession, table: str, number: int) -> DataFrame:
    """All versions up to a delivery, told apart by ``v``."""
    known = [v for v in snapshots.versions(spark, table) if v <= number]
    return spark.read.option("basePath", table).parquet(*(f"{table}/v={v}" for v in known))


def _latest(history: DataFrame, key: str) -> DataFrame:
    """The latest version of each key."""
    others = [c for c in history.columns if c not in (key, "v")]
    return history.groupBy(key).agg(F.max_by(F.struct(*others), "v").alias("_now")).select(key, "_now.*")


def _latest_of(history: DataFrame, key: str, ever: DataFrame) -> DataFrame:
    """The latest version of each key in ``ever``; other keys are dropped before rows are exchanged."""
    return _latest(history.join(ever.select(key).distinct(), key, "left_semi"), key)


def _band() -> Column:
    return F.expr(f"duration_us div {BAND}").alias("band")


def deliveries(spark: SparkSession, state_dir: str) -> list[int]:
    """Numbers of the deliveries that were applied in full."""
    return snapshots.versions(spark, f"{state_dir}/bands")


def apply_delivery(spark: SparkSession, changes: DataFrame, state_dir: str, number: int) -> None:
    """Apply delivery ``number``, which must be greater than all before it; a second time it changes nothing.

    ``changes`` has one row an event: ``event_id``, ``case_id``, ``ts`` and
    ``withdrawn``.  It replaces the event, adds it, or takes it back.
    """
    if number in deliveries(spark, state_dir):
        return
    events, cases = f"{state_dir}/events", f"{state_dir}/cases"
    snapshots.write_version(changes.select(EVENT, CASE, TS, "withdrawn"), events, number)
    history = _history(spark, events, number)
    changed = snapshots.read_version(spark, events, number)
    if number == min(snapshots.versions(spark, events)):
        durations = case_durations(changed.where("not withdrawn")).withColumn("present", F.lit(True))
    else:
        # Every case that a changed event was ever part of, the one it is in now included.
        touched = history.join(changed.select(EVENT), EVENT, "left_semi").where(f"{CASE} is not null").select(CASE).distinct()
        own = _latest_of(history, EVENT, history.join(touched, CASE, "left_semi")).where("not withdrawn")
        left = case_durations(own.join(touched, CASE, "left_semi")).withColumn("present", F.lit(True))
        durations = touched.join(left, CASE, "left").withColumn("present", F.coalesce("present", F.lit(False)))
    snapshots.write_version(durations, cases, number)
    now = snapshots.read_version(spark, cases, number)
    moved = now.select("duration_us", F.lit(1).alias("n"))
    if number > min(snapshots.versions(spark, cases)):
        moved = moved.unionAll(_latest_of(_history(spark, cases, number - 1), CASE, now).select("duration_us", F.lit(-1)))
    bands = moved.where("duration_us is not null").groupBy(_band()).agg(F.sum("n").alias("n"))
    snapshots.write_version(bands, f"{state_dir}/bands", number)


def median_after(spark: SparkSession, state_dir: str, number: int) -> float | None:
    """The exact median duration after delivery ``number``; None without any duration."""
    bands = _history(spark, f"{state_dir}/bands", number).groupBy("band").agg(F.sum("n").alias("n")).where("n > 0").orderBy("band").collect()
    total = sum(r["n"] for r in bands)
    if not total:
        return None
    cases = _history(spark, f"{state_dir}/cases", number)
    found, below = [], 0
    ranks = [(total + 1) // 2, total // 2 + 1]
    for band, n in bands:
        inside = sorted({rank - below for rank in ranks if below < rank <= below + n})
        if inside:
            rows = _latest_of(cases, CASE, cases.where(_band() == band)).where(_band() == band)
            values = exact_order_statistics(rows, "duration_us", inside)
            found += [values[rank - below] for rank in ranks if rank - below in values]
        below += n
    return sum(found) / 2


def outcomes_after(spark: SparkSession, state_dir: str, number: int) -> DataFrame:
    """Start, end, duration and outcome of each case that has events after delivery ``number``."""
    cases = _latest(_history(spark, f"{state_dir}/cases", number), CASE).where("present").drop("present")
    return label_by_duration(cases, median_after(spark, state_dir, number)).select(CASE, "case_start", "case_end", "duration_us", OUTCOME)
