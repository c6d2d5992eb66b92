"""Case-level operators against plain-Python versions over small built logs."""

from __future__ import annotations

import random
import statistics

import pytest

from casewise.operators import durations as dur
from casewise.operators import labels as lab
from casewise.operators import profile as prof
from casewise.operators.ranking import exact_median, exact_order_statistics, global_row_index
from casewise.operators.encoding import encode_cases_long
from casewise.sources.event_log import LogColumns, load_event_log, order_events, preview, store_by_case
from pyspark.sql import functions as F
from tests.logs import LOG_ROWS, as_utc, brute_durations, brute_median, event_log


def test_case_durations_match_python(spark):
    got = {r["case_id"]: r for r in dur.case_durations(event_log(spark)).collect()}
    want = brute_durations(LOG_ROWS)
    assert set(got) == set(want)
    for case, (start, end, us) in want.items():
        r = got[case]
        assert (as_utc(r["case_start"]), as_utc(r["case_end"]), r["duration_us"]) == (start, end, us)


def test_median_duration(spark):
    want = brute_median(v[2] for v in brute_durations(LOG_ROWS).values())
    assert dur.median_duration(dur.case_durations(event_log(spark))) == (5, want)


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_order_statistics_by_histogram_are_exact(spark, n):
    rng = random.Random(n)
    values = [rng.choice([0, 1, 5, 10**12, -3, rng.randint(-10**6, 10**6)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    ranks = sorted({1, n, (n + 1) // 2, n // 2 + 1})
    got = exact_order_statistics(df, "v", ranks, buckets=8)
    ordered = sorted(values)
    assert got == {r: ordered[r - 1] for r in ranks}
    count, median = exact_median(df, "v")
    assert count == n and median == statistics.median(values)


def test_global_row_index_numbers_rows_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i long")
    got = global_row_index(df, [F.col("k").asc_nulls_last(), F.col("i")], "pos", partitions=7).collect()
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 501))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [(r["k"], r["i"]) for r in by_pos] == want


@pytest.mark.parametrize("inclusive", [True, False])
def test_duration_labels(spark, inclusive):
    got = {r["case_id"]: r for r in lab.duration_outcome_labels(event_log(spark), inclusive).collect()}
    durations = brute_durations(LOG_ROWS)
    median = brute_median(v[2] for v in durations.values())
    for case, (_, _, us) in durations.items():
        fast = us is not None and (us <= median if inclusive else us < median)
        assert got[case]["outcome"] == int(fast)
        assert got[case]["median_us"] == median


def test_attach_then_case_labels_round_trip(spark):
    log = event_log(spark)
    labels = lab.duration_outcome_labels(log).select("case_id", "outcome")
    labelled = lab.attach_labels(log, labels)
    assert labelled.count() == len(LOG_ROWS)
    assert labelled.where(F.col("case_id").isNull() & F.col("outcome").isNotNull()).count() == 0
    back = {r["case_id"]: r["outcome"] for r in lab.case_labels(labelled).collect()}
    assert back == {r["case_id"]: r["outcome"] for r in labels.collect()}


def test_case_labels_take_first_labelled_event(spark):
    rows = [
        ("a", None, None, None),
        ("a", "2024-01-02 00:00:00", 2, 1),
        ("a", "2024-01-01 00:00:00", 5, 0),
        ("a", "2024-01-01 00:00:00", 4, None),
        ("b", None, 1, 1),
        ("b", None, None, 0),
        ("c", "2024-01-01 00:00:00", 1, None),
    ]
    df = spark.createDataFrame(rows, "case_id string, ts string, event_seq long, outcome int").withColumn(
        "ts", F.col("ts").cast("timestamp")
    )
    got = {r["case_id"]: r["outcome"] for r in lab.case_labels(df).collect()}
    assert got == {"a": 0, "b": 1, "c": None}


def test_outcome_counts_largest_first(spark):
    df = spark.createDataFrame([(1,), (0,), (1,), (None,), (0,), (1,)], "outcome int")
    assert [tuple(r) for r in lab.outcome_counts(df).collect()] == [(1, 3), (0, 2)]


def test_profile_figures(spark):
    log = event_log(spark)
    prof_row = prof.log_profile(log).first()
    assert prof_row["n_events"] == len(LOG_ROWS)
    assert prof_row["n_cases"] == len({r[0] for r in LOG_ROWS if r[0] is not None})
    lengths = {r["case_id"]: r["n_events"] for r in prof.events_per_case(log).collect()}
    want = {}
    for r in LOG_ROWS:
        if r[0] is not None:
            want[r[0]] = want.get(r[0], 0) + 1
    assert lengths == want
    stats = prof.trace_length_stats(log).first()
    assert stats["max"] == max(want.values()) and stats["min"] == min(want.values())
    assert stats["std"] == pytest.approx(statistics.pstdev(want.values()))


def test_attribute_values_count_every_row(spark):
    log = event_log(spark)
    got = {(r["attribute"], r["value"]): r["n_rows"] for r in prof.attribute_values(log).collect()}
    products = {}
    for r in LOG_ROWS:
        products[r[5]] = products.get(r[5], 0) + 1
    assert {v: n for (a, v), n in got.items() if a == "product"} == products
    assert sum(n for (a, _), n in got.items() if a == "activity") == len(LOG_ROWS)


def test_load_event_log_checks_columns(spark):
    raw = spark.createDataFrame([("x", "A", "2024-01-01 00:00:00", "r")], "`case:concept:name` string, `concept:name` string, `time:timestamp` string, res string")
    log = load_event_log(raw, LogColumns())
    assert log.columns[:4] == ["case_id", "activity", "ts", "event_seq"]
    assert log.first()["event_seq"] is None
    with pytest.raises(ValueError):
        load_event_log(raw.drop("concept:name"), LogColumns())
    with pytest.raises(ValueError):
        load_event_log(raw, LogColumns(), drop=["nope"])


def test_order_and_preview(spark):
    log = event_log(spark)
    ordered = [(r["case_id"], r["ts"], r["event_seq"]) for r in order_events(log).collect()]
    cased = [r for r in ordered if r[0] is not None]

    def key(r):
        return (r[0], r[1] is None, r[1].timestamp() if r[1] else 0, r[2] is None, r[2] or 0)

    assert cased == sorted(cased, key=key)
    assert len(ordered) == len(LOG_ROWS)
    top = [tuple(r) for r in preview(log, 3).collect()]
    assert top == [(c, a, ts) for c, a, ts, *_ in (tuple(r) for r in order_events(log).select("case_id", "activity", "ts").collect()[:3])]


def test_a_stored_log_is_not_exchanged_again(spark):
    log = store_by_case(event_log(spark), buckets=3)
    assert sorted(map(str, log.collect())) == sorted(map(str, event_log(spark).collect()))
    outcomes = spark.createDataFrame([("c1", 1), ("c2", 0)], "case_id string, outcome int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs = {"labels": lab.attach_labels(log, outcomes), "durations": dur.case_durations(log), "features": encode_cases_long(log)}
        plans = {name: job._jdf.queryExecution().executedPlan().toString() for name, job in jobs.items()}
        assert {name: plan.count("Exchange") for name, plan in plans.items()} == {"labels": 1, "durations": 0, "features": 0}
        assert {r.case_id: r.outcome for r in jobs["labels"].collect()} == {c: {"c1": 1, "c2": 0}.get(c) for c in {r[0] for r in LOG_ROWS}}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
