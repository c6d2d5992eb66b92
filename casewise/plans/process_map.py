"""First looks at a process: its map, variants and hand-offs, how long cases take and how many are open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.operators import sequences as seq
from casewise.operators.dedupe import latest_deliveries
from casewise.operators.labels import duration_outcome_labels
from casewise.plans.incident import case_durations
from casewise.plans.landing import dedupe_event_log
from casewise.settings import materialized
from casewise.sources.event_log import ACTIVITY, CASE, OUTCOME, TS, load_event_log
from casewise.sources.tables import read_table

DAY_US = 86_400_000_000
BAND_SECONDS = 86_400


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, with its case, activity and time in microseconds; ``late`` sorts missing times last."""
    return dedupe_event_log(spark, data_dir).where("case_concept_name is not null").select(
        F.col("case_concept_name").alias("case_id"), F.col("concept_name").alias("activity"), "event_id",
        F.unix_micros("time_timestamp").alias("at"), F.col("time_timestamp").isNull().alias("late"),
    )


def directly_follows_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each activity directly follows another in a case, and the exact median wait between them."""
    order = Window.partitionBy("case_id").orderBy("late", "at", "event_id")
    steps = _events(spark, data_dir).select(
        "activity", F.lead("activity").over(order).alias("next_activity"),
        F.lead("event_id").over(order).isNotNull().alias("followed"), (F.lead("at").over(order) - F.col("at")).alias("wait"),
    ).where("followed")
    # Equal waits are counted before a pair's waits meet.
    counted = steps.groupBy("activity", "next_activity", "wait").agg(F.count("*").alias("times"))
    return counted.groupBy("activity", "next_activity").agg(
        F.sum("times").alias("n"), F.percentile("wait", 0.5, F.col("times")).alias("median_wait_us")
    )


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct activity sequences with the number and share of cases that follow each."""
    steps = F.sort_array(F.collect_list(F.struct("late", "at", "event_id", "activity")))
    traces = _events(spark, data_dir).groupBy("case_id").agg(F.transform(steps, lambda s: s["activity"]).alias("activities"))
    variants = materialized(traces.groupBy("activities").agg(F.count("*").alias("n_cases")), "variants")
    cases = variants.agg(F.sum("n_cases")).first()[0] or 1
    return variants.withColumn("percentage", F.col("n_cases") * 100.0 / F.lit(cases))


def group_ping_pong(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a support group gets a case straight back from the group it handed it to."""
    columns = ("event_id", "case_concept_name", "time_timestamp", "org_group")
    events = latest_deliveries(read_table(spark, data_dir, "incident_events"), columns, count_as=None)
    order = Window.partitionBy("case_concept_name").orderBy(F.col("time_timestamp").asc_nulls_last(), "event_id")
    # The first event of each stay with a group; the windows share one shuffle by case.
    stays = events.where("case_concept_name is not null and org_group is not null").withColumn(
        "before", F.lag("org_group").over(order)
    ).where("before is null or before <> org_group")
    returns = stays.withColumn("earlier", F.lag("before").over(order)).where("earlier = org_group")
    per_case = returns.groupBy("org_group", F.col("before").alias("via_group"), "case_concept_name").agg(F.count("*").alias("n"))
    return per_case.groupBy("org_group", "via_group").agg(F.sum("n").alias("n_returns"), F.count("*").alias("n_cases"))


def case_duration_histogram(spark: SparkSession, data_dir: str, band_seconds: int = BAND_SECONDS) -> DataFrame:
    """Cases per duration band, from 0 to the longest duration, empty bands included."""
    band = F.floor(F.col("duration_us") / F.lit(band_seconds * 1_000_000)).cast("bigint")
    counts = case_durations(spark, data_dir).where("duration_us is not null").groupBy(band.alias("band")).agg(F.count("*").alias("n"))
    counts = materialized(counts, "bands")
    bands = counts.agg(F.max("band").alias("last")).where("last is not null").select(F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("band"))
    return bands.join(counts, "band", "left").select(
        (F.col("band") * band_seconds).alias("from_s"), ((F.col("band") + 1) * band_seconds).alias("to_s"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_cases")
    )


def remaining_cases_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases open at the end of each UTC day: those that started by then and end on a later day."""
    day = lambda time: F.floor(F.unix_micros(time) / F.lit(DAY_US)).cast("int")
    cases = case_durations(spark, data_dir).where("case_start is not null and case_end is not null")
    turns = cases.select(F.inline(F.array(
        F.struct(day("case_start").alias("number"), F.lit(1).alias("change")), F.struct(day("case_end").alias("number"), F.lit(-1).alias("change"))
    )))
    changes = materialized(turns.groupBy("number").agg(F.sum("change").alias("change")), "workload")
    span = changes.agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("number")).join(changes, "number", "left")
    # One row for each day of the calendar the log covers.
    open_ = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("number"))
    return days.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("number")).alias("day"), open_.cast("bigint").alias("n_open"))


def slow_case_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where slow cases lose their time: hours waited at each support group and activity, and the shares in slow and fast cases."""
    columns = ("event_id", "case_concept_name", "concept_name", "time_timestamp", "org_group")
    events = latest_deliveries(read_table(spark, data_dir, "incident_events"), columns, count_as=None)
    log = materialized(load_event_log(events).where(F.col(CASE).isNotNull() & F.col(TS).isNotNull()), "waiting_log")
    labels = duration_outcome_labels(log).select(CASE, (F.col(OUTCOME) == 0).alias("slow"))
    places = seq.waits(log, ["org_group", ACTIVITY]).join(labels, CASE).groupBy("org_group", ACTIVITY).agg(
        *(F.coalesce(F.sum(F.when(F.col("slow") == slow, F.col("wait_us"))), F.lit(0)).alias(name) for name, slow in (("slow_us", True), ("fast_us", False)))
    )
    places = materialized(places, "waits")
    # One row, joined to one a group and activity.
    total = places.agg(F.sum("slow_us").alias("all_slow"), F.sum("fast_us").alias("all_fast"))
    return places.crossJoin(total).select(
        "org_group", ACTIVITY, (F.col("slow_us") / 3_600_000_000).alias("slow_hours"),
        F.try_divide("slow_us", "all_slow").alias("slow_share"), F.try_divide("fast_us", "all_fast").alias("fast_share"),
    )
