"""Monthly evaluation: exact sizes and baseline, and a classifier that is worth its training."""

from __future__ import annotations

import datetime as dt

import pytest

from casewise.plans import rolling
from casewise.plans.incident import duration_outcome_labels
from casewise.plans.rolling import rolling_month_evaluation


def test_rolling_month_evaluation(spark, sf001):
    cases = [
        (r.a, r.b, r.outcome) for r in duration_outcome_labels(spark, sf001).selectExpr(
            "outcome", "date_format(case_start, 'yyyy-MM') a", "date_format(case_end, 'yyyy-MM') b").collect() if r.a
    ]
    expected = {}
    for month in {a for a, _, _ in cases}:
        train = [y for _, b, y in cases if b < month]
        test = [y for a, _, y in cases if a == month]
        if 0 < sum(train) < len(train):
            usual = int(2 * sum(train) > len(train))
            expected[month] = len(train), len(test), pytest.approx(test.count(usual) / len(test))
    rows = rolling_month_evaluation(spark, sf001).collect()
    assert {r.month: (r.n_train, r.n_test, r.baseline_accuracy) for r in rows} == expected
    assert sum(r.accuracy * r.n_test for r in rows) >= sum(r.baseline_accuracy * r.n_test for r in rows)


def test_cases_are_encoded_once_for_all_months(spark, tmp_path, monkeypatch):
    rows = []  # made up: five months in which slow cases wait
    for case in range(60):
        slow = case % 2
        start = dt.datetime(2024, 1 + case % 5, 2, case % 24, tzinfo=dt.timezone.utc)
        for n in range(2):
            rows.append((2 * case + n, f"c{case}", "wait" if slow else "work", start + dt.timedelta(hours=n * (1 + 9 * slow)), "low", "L1", 1.0))
    columns = "event_id long, case_concept_name string, concept_name string, time_timestamp timestamp, impact string, org_role string, cost double"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "incident_events.parquet"))
    encode, calls = rolling.enc.encode_cases_sparse, []
    monkeypatch.setattr(rolling.enc, "encode_cases_sparse", lambda *a: calls.append(a) or encode(*a))
    got = {r["month"]: r for r in rolling_month_evaluation(spark, str(tmp_path)).collect()}
    assert {m: (r["n_train"], r["n_test"], r["accuracy"]) for m, r in got.items()} == {f"2024-0{m}": (12 * (m - 1), 12, 1.0) for m in range(2, 6)}
    assert len(calls) == 1
