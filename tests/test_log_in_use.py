"""Cleaning, bottlenecks and saved models against plain Python over the tables."""

from __future__ import annotations

import operator
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casewise.plans.early_warning import early_warning_job
from casewise.plans.landing import clean_event_log, one_spelling
from casewise.plans.modelling import stratified_split
from casewise.plans.new_cases import events_after_updates, score_new_cases, score_with_saved
from casewise.plans.process_map import slow_case_bottlenecks
from casewise.sources.event_log import DEFAULT_DROP, FLAT_EXPORT, load_event_log


@pytest.fixture(scope="module")
def latest(spark, sf001):
    """Each event once, as last delivered."""
    events = {}
    for r in sorted(spark.read.parquet(f"{sf001}/incident_events.parquet").collect(), key=lambda r: r.ingested_at):
        events[r.event_id] = r
    return list(events.values())


def usual_spellings(texts):
    counts = defaultdict(Counter)
    for text in texts:
        if text and text.strip():
            counts[text.strip().lower()][text.strip()] += 1
    return {name: min(spellings, key=lambda s: (-spellings[s], s.encode())) for name, spellings in counts.items()}


def test_clean_event_log(spark, sf001, latest):
    cases, activities = usual_spellings(r.case_concept_name for r in latest), usual_spellings(r.concept_name for r in latest)
    found = {r.event_id: (r.case_id, r.activity) for r in clean_event_log(spark, sf001).collect()}
    clean = lambda text, usual: usual.get((text or "").strip().lower())
    assert found == {r.event_id: (clean(r.case_concept_name, cases), clean(r.concept_name, activities)) for r in latest}
    assert any(r.case_concept_name != found[r.event_id][0] for r in latest)


def test_one_spelling_of_names(spark):
    """Names made up for the test."""
    texts = ["Bo", "bo", "bo ", "Al", " al", None, "  ", "a l", "É", "é", "e\u0301"]
    df = one_spelling(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, name string"), "name")
    assert [r.name for r in df.orderBy("i").collect()] == ["bo", "bo", "bo", "Al", "Al", None, None, "a l", "É", "É", "e\u0301"]


def test_slow_case_bottlenecks(spark, sf001, latest):
    cases = defaultdict(list)
    for r in latest:
        if r.case_concept_name is not None and r.time_timestamp is not None:
            cases[r.case_concept_name].append((r.time_timestamp, r.event_id, r.org_group, r.concept_name))
    spans = {case: max(events)[0] - min(events)[0] for case, events in cases.items()}
    ordered = sorted(spans.values())
    median = (ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2
    waits = {True: Counter(), False: Counter()}
    places = set()
    for case, events in cases.items():
        events.sort(key=lambda e: e[:2])
        for a, b in zip(events, events[1:]):
            places.add(a[2:])
            waits[spans[case] > median][a[2:]] += (b[0] - a[0]).total_seconds()
    found = {(r.org_group, r.activity): tuple(r)[2:] for r in slow_case_bottlenecks(spark, sf001).collect()}
    assert found.keys() == places
    for place, values in found.items():
        slow, fast = (waits[kind][place] for kind in (True, False))
        assert values == pytest.approx((slow / 3600, slow / waits[True].total(), fast / waits[False].total()), abs=1e-9)


def test_new_cases_are_scored_by_the_saved_model(spark, sf001, tmp_path):
    found = {r.case_id: r for r in score_new_cases(spark, sf001, str(tmp_path)).collect()}
    known = {r[0] for r in spark.read.parquet(f"{sf001}/incident_events.parquet").select("case_concept_name").distinct().collect()}
    events = events_after_updates(spark, sf001)
    new = {r[0] for r in events.select("case_concept_name").distinct().collect()} - known - {None}
    assert found.keys() == new and len(new) > 10
    assert all(r.y_true is None and r.model == "saved_model" and r.prediction == (r.probability > 0.5) and 0 <= r.probability <= 1 for r in found.values())
    assert spark.read.csv(f"{tmp_path}/predictions", header=True).count() == len(new)
    case = min(new)
    alone = load_event_log(events.where(F.col("case_concept_name") == case), FLAT_EXPORT, DEFAULT_DROP)
    assert score_with_saved(alone, f"{tmp_path}/saved").first()["probability"] == pytest.approx(found[case].probability)


def test_early_warnings(spark, sf001, latest, tmp_path):
    found = early_warning_job(spark, sf001, str(tmp_path)).collect()
    cases = defaultdict(list)
    for r in latest:
        if r.case_concept_name is not None:
            cases[r.case_concept_name].append(r)
    for rows in cases.values():
        rows.sort(key=lambda r: (r.time_timestamp is None, r.time_timestamp or 0, r.event_id))
    sides = {r.case_id: r.split for r in stratified_split(spark, sf001).collect()}
    rules = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/outcome_rules.parquet").collect():
        rules[r.rule_set].append(r)
    unusable = {r.rule_set for r in spark.read.parquet(f"{tmp_path}/unusable_rule_sets").collect()}
    tests = {"<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge}

    def holds(rule, event):
        name = {"case_id": "case_concept_name", "activity": "concept_name", "ts": "time_timestamp", "event_seq": "event_id"}.get(rule.feature, rule.feature)
        value = event[name]
        if value is None or value != value:
            return False
        if rule.operator in tests:
            return tests[rule.operator](float(value), float(rule.value))
        if rule.operator == "==" and isinstance(value, (int, float)) and not isinstance(value, bool):
            return float(value) == float(rule.value)
        return (str(value).lower() if isinstance(value, bool) else str(value)) == rule.value

    met = lambda name, events: all(any(holds(rule, e) for e in events) for rule in rules[name])
    want = {
        (name, case): int(met(name, events))
        for name in rules.keys() - unusable for case, events in cases.items()
        if len(events) > 5 and sides[case] == "test" and not met(name, events[:5])
    }
    assert unusable and want and {(r.rule_set, r.case_id): r.y_true for r in found} == want
    assert all(r.prediction == (r.probability > 0.5) and 0 <= r.probability <= 1 for r in found)
    assert {r.rule_set: r.n for r in spark.read.parquet(f"{tmp_path}/metrics").collect()} == Counter(r.rule_set for r in found)
