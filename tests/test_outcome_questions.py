"""Hand-offs, drivers of slow cases, probability quality and XES files against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import pytest

from casewise.plans import case_features, modelling, process_map
from casewise.plans.incident import label_by_duration


def test_group_ping_pong(spark, sf0001):
    latest = {}
    for r in spark.read.parquet(f"{sf0001}/incident_events.parquet").selectExpr("*", "unix_micros(time_timestamp) as at").collect():
        if r.event_id not in latest or r.ingested_at > latest[r.event_id].ingested_at:
            latest[r.event_id] = r
    groups = defaultdict(list)
    for r in sorted(latest.values(), key=lambda r: (r["at"] is None, r["at"] or 0, r.event_id)):
        if r.case_concept_name is not None and r.org_group is not None:
            groups[r.case_concept_name].append(r.org_group)
    returns, cases = Counter(), defaultdict(set)
    for case, seen in groups.items():
        stays = [g for g, _ in groupby(seen)]
        for a, b, c in zip(stays, stays[1:], stays[2:]):
            if a == c:
                returns[a, b] += 1
                cases[a, b].add(case)
    found = {(r.org_group, r.via_group): (r.n_returns, r.n_cases) for r in process_map.group_ping_pong(spark, sf0001).collect()}
    assert found and found == {k: (n, len(cases[k])) for k, n in returns.items()}


def test_outcome_drivers(spark, sf0001):
    slow = {r.case_id: r.outcome == 0 for r in label_by_duration(spark, sf0001).collect() if r.case_id is not None}
    having = defaultdict(set)
    for r in modelling.encode_presence(spark, sf0001).collect():
        having[r.feature].add(r.case_id)
    for r in case_features.encode_case_attributes(spark, sf0001).where("feature not like 'case:reopen%'").collect():
        having[r.feature].add(r.case_id)
    found = {r.feature: r for r in case_features.outcome_drivers(spark, sf0001).collect()}
    assert found.keys() == having.keys()
    for feature, cases in having.items():
        others = slow.keys() - cases
        row = found[feature]
        assert row.n_with == len(cases)
        assert row.slow_share_with == pytest.approx(sum(slow[c] for c in cases) / len(cases))
        assert row.slow_share_without == (pytest.approx(sum(slow[c] for c in others) / len(others)) if others else None)


def test_model_without_probabilities(spark, sf001, tmp_path):
    found = modelling.score_without_probabilities(spark, sf001, str(tmp_path)).collect()
    baseline = modelling.predict_majority(spark, sf001).collect()
    right = lambda rows: sum(r.y_true == r.prediction for r in rows)
    assert {r.case_id for r in found} == {r.case_id for r in baseline}
    assert {(r.probability, r.model) for r in found} == {(None, "class_only")}
    assert right(found) >= right(baseline)
    assert spark.read.csv(f"{tmp_path}/predictions", header=True).where("probability is null").count() == len(found)


def test_explainable_outcome_job(spark, sf0001, tmp_path):
    rows = modelling.explainable_outcome_job(spark, sf0001, str(tmp_path)).collect()
    assert [r.model for r in rows] == ["baseline", "white_box", "black_box"]
    sides = Counter()
    outcomes = defaultdict(Counter)
    for r in modelling.three_way_split(spark, sf0001).collect():
        sides[r.split] += 1
        outcomes[r.split][r.outcome] += 1
    assert {(r.n_validation, r.n_test) for r in rows} == {(sides["validation"], sides["test"])}
    majority = max((0, 1), key=lambda c: outcomes["train"][c])
    assert rows[0].accuracy == pytest.approx(outcomes["test"][majority] / sides["test"])
    assert [r.model for r in rows if r.chosen] == [max(rows, key=lambda r: r.validation_accuracy).model]
    for written in ("black_box/predictions", "white_box/label_distribution", "feature_importance", "feature_names", "chosen_model"):
        assert (tmp_path / written).exists()
