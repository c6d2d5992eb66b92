"""Later calls see what landed since; results don't depend on the session's settings."""

from __future__ import annotations

import pytest

from casewise.plans import incident, modelling


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A copy of the smallest event log in a folder that can grow."""
    spark.read.parquet(f"{sf0001}/incident_events.parquet").write.parquet(str(tmp_path / "incident_events.parquet"))
    return str(tmp_path)


def test_a_second_file_changes_every_label_median_and_split(spark, folder):
    jobs = [incident.median_duration, incident.exact_median_large, incident.duration_outcome_labels, modelling.stratified_split]
    before = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
    events = spark.read.parquet(f"{folder}/incident_events.parquet")
    # Made up for the test: every case again under another id, an hour longer.
    again = events.selectExpr(*(
        "concat(case_concept_name, '-again') as case_concept_name" if c == "case_concept_name"
        else "time_timestamp + make_interval(0, 0, 0, 0, event_id % 7) as time_timestamp" if c == "time_timestamp" else c
        for c in events.columns
    ))
    again.write.mode("append").parquet(f"{folder}/incident_events.parquet")
    for job, old in zip(jobs, before):
        assert sorted(map(str, job(spark, folder).collect())) != old, job.__name__
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_forest_does_not_depend_on_shuffle_partitions(spark, sf0001):
    found = []
    try:
        for parts in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(sorted(map(str, modelling.fit_black_box(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[0] == found[1]


def test_baseline_writes_its_features(spark, sf0001, tmp_path):
    result = modelling.baseline_outcome_job(spark, sf0001, str(tmp_path)).first()
    cases = spark.read.parquet(str(tmp_path / "encoded_cases"))
    names = spark.read.parquet(str(tmp_path / "feature_names"))
    assert cases.count() == result.n_cases
    assert cases.first()["size"] == names.count() > 0
    assert spark.read.parquet(str(tmp_path / "metrics")).collect() == [result]
