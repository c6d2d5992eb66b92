"""Models, metrics, explanations, prediction files, rules and de-duplication."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from casewise.operators.metrics import binary_metrics
from casewise.operators.models import MajorityClassModel, MajorityClassifier, black_box, positive_probability, white_box
from casewise.operators.predictions import build_predictions, check_results
from casewise.sources.predictions import read_prediction_text, read_predictions, write_prediction_csv
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tests.logs import event_log, is_nan


def test_majority_model_ties_to_smaller_label_and_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1,), (0,), (1,), (0,), (None,)], "outcome int")
    model = MajorityClassifier().fit(df)
    assert model.getOrDefault("majorityClass") == 0
    assert model.getOrDefault("classes") == [0, 1]
    model.write().overwrite().save(str(tmp_path / "m"))
    back = MajorityClassModel.load(str(tmp_path / "m"))
    scored = back.transform(df).select("prediction", positive_probability().alias("p1")).collect()
    assert {(r["prediction"], r["p1"]) for r in scored} == {(0.0, 0.0)}
    ones = MajorityClassifier().fit(spark.createDataFrame([(1,), (1,), (0,)], "outcome int"))
    assert ones.transform(df).select(positive_probability().alias("p")).first()["p"] == 1.0


def test_binary_metrics_match_counts(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b"]), rng.choice([0, 1, None]), rng.choice([0, 1])) for _ in range(300)]
    rows += [("c", 0, 0), ("c", 0, 0)]
    df = spark.createDataFrame(rows, "g string, y_true int, prediction int")
    got = {r["g"]: r for r in binary_metrics(df, ["g"]).collect()}
    for g in ("a", "b", "c"):
        sel = [(y, p) for gg, y, p in rows if gg == g and y is not None]
        tp = sum(1 for y, p in sel if y == 1 and p == 1)
        fp = sum(1 for y, p in sel if y == 0 and p == 1)
        fn = sum(1 for y, p in sel if y == 1 and p == 0)
        tn = sum(1 for y, p in sel if y == 0 and p == 0)
        r = got[g]
        assert r["n"] == len(sel)
        assert r["accuracy"] == pytest.approx((tp + tn) / len(sel))
        assert r["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r["recall"] == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
        assert r["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)


def _separable(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((f"x{i}", float(a + 0.5 * b > 0.8), Vectors.dense([a, b, c, 1.0 if a > 0.5 else 0.0])))
    return spark.createDataFrame(rows, ["case_id", "label", "features"])


def test_white_and_black_box_generalise(spark):
    train, test = _separable(spark, 400, 1), _separable(spark, 200, 2)
    for estimator in (white_box(), black_box()):
        model = estimator.fit(train)
        acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.85, (type(estimator).__name__, acc)


def test_prediction_files_round_trip(spark, tmp_path):
    scored = spark.createDataFrame(
        [("007", 1, 1, 0.75), ("8", 0, 1, 0.5), (" 9 ", None, 0, None), ("010", 1, 0, 0.0)],
        "case_id string, y_true int, prediction int, p double",
    )
    table = build_predictions(scored, "white box", probability_col="p")
    path = str(tmp_path / "preds")
    write_prediction_csv(table, path)
    back = read_predictions(spark, path).drop("file_name", "line_no")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_prediction_checks_report_first_failure(spark, tmp_path):
    header = "case_id,y_true,prediction,probability,model\n"
    files = {
        "good": "1,1,1,0.9,m\n2,0,0,,m\n",
        "no_model": "1,1,1,0.9, \n",
        "bad_probability": "1,1,1,1.5,m\n",
        "bad_prediction": "1,1,2,0.5,m\n",
        "bad_label": "1,3,1,0.5,m\n",
        "no_case": ",1,1,0.5,m\n",
    }
    for name, body in files.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{name}.csv").write_text(header + body)
    text = read_prediction_text(spark, str(tmp_path / "in"))
    from casewise.operators.predictions import empty_as_null

    got = {r["file_name"].rsplit("/", 1)[-1]: r["failed_check"] for r in check_results(empty_as_null(text), ["file_name"]).collect()}
    assert got == {
        "good.csv": None, "no_model.csv": 5, "bad_probability.csv": 6, "bad_prediction.csv": 7,
        "bad_label.csv": 8, "no_case.csv": 3,
    }
    valid = read_predictions(spark, str(tmp_path / "in"))
    assert {r["file_name"].rsplit("/", 1)[-1] for r in valid.collect()} == {"good.csv"}


def test_prediction_files_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("case_id,y_true,prediction,probability,model\n1,1,0,0.2,m\n")
    (tmp_path / "c.csv").write_text("model,prediction,y_true,case_id,probability\nm,0,1,2,0.3\nm,1,0,3,0.9\n")
    got = read_predictions(spark, str(tmp_path)).select("line_no", "case_id", "y_true", "prediction", "probability", "model")
    assert sorted(map(tuple, got.collect())) == [(2, "1", 1, 0, 0.2, "m"), (2, "2", 1, 0, 0.3, "m"), (3, "3", 0, 1, 0.9, "m")]
    with pytest.raises(FileNotFoundError):
        read_prediction_text(spark, str(tmp_path / "none"))


def _holds(value, op, target):
    if op in ("<", ">", "<=", ">="):
        if value is None or isinstance(value, str) or is_nan(value):
            return False
        v = float(value)
        return {"<": v < target, ">": v > target, "<=": v <= target, ">=": v >= target}[op]
    return value is not None and value == target
