"""Evaluation as in use: each month, a model trained on the cases finished before it judges those that start in it."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.time import utc_month_text
from casewise.operators import encoding as enc
from casewise.operators.labels import duration_outcome_labels
from casewise.operators.metrics import binary_metrics
from casewise.operators.models import white_box, with_label
from casewise.plans.incident import incident_log
from casewise.plans.modelling import in_fixed_order, score
from casewise.settings import materialized, new_run_dir
from casewise.sources.event_log import CASE, OUTCOME

#: Months evaluated at the same time, so that the cluster stays busy between the steps of each fit.
CONCURRENT_MONTHS = 4
MEASURES = ("accuracy", "precision", "recall", "f1")


def _evaluate(vectors: DataFrame, month: str) -> tuple[float, ...]:
    """Class-1 metrics on the cases that start in ``month``."""
    side = F.when(F.col("end_month") < month, "train").when(F.col("start_month") == month, "test")
    known = vectors.withColumn("split", side)
    model = white_box().fit(known.where("split = 'train'"))
    metrics = binary_metrics(score(model, known, "white_box")).first()
    return tuple(metrics[m] for m in MEASURES)


def rolling_month_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: sizes of both sides, the accuracy of the most frequent outcome, and the classifier's metrics.

    Months without test cases, or without training cases of both outcomes, have no row.

    Cases are encoded once, for all months.  A feature that no training case of a
    month has gets no weight, so each month's model knows only the vocabulary of
    its own training cases.
    """
    log = incident_log(spark, data_dir)
    labels = duration_outcome_labels(log).where("case_start is not null and case_end is not null")
    months = (utc_month_text(F.col("case_start")).alias("start_month"), utc_month_text(F.col("case_end")).alias("end_month"))
    cases = materialized(labels.select(CASE, OUTCOME, *months), "months")
    # One row for each pair of calendar months and outcome.
    counts = cases.groupBy("start_month", "end_month", OUTCOME).count().collect()
    rows = []
    for month in sorted({c["start_month"] for c in counts}):
        train, test = Counter(), Counter()
        for c in counts:
            if c["end_month"] < month:
                train[c[OUTCOME]] += c["count"]
            if c["start_month"] == month:
                test[c[OUTCOME]] += c["count"]
        if len(train) == 2:
            usual = int(train[1] > train[0])
            rows.append((month, train.total(), test.total(), test[usual] / test.total()))
    vocabulary = materialized(enc.feature_vocabulary(log), "vocabulary")
    encoded = with_label(cases.join(enc.encode_cases_sparse(log, vocabulary), CASE, "left"))
    vectors = enc.write_vectors(encoded, vocabulary.count(), new_run_dir(spark, "vectors"))
    vectors = materialized(in_fixed_order(vectors), "ordered_vectors")
    with ThreadPoolExecutor(CONCURRENT_MONTHS) as pool:
        metrics = pool.map(lambda r: _evaluate(vectors, r[0]), rows)
        rows = [r + m for r, m in zip(rows, metrics)]
    return spark.createDataFrame(
        rows, "month string, n_train bigint, n_test bigint, baseline_accuracy double, " + ", ".join(f"{m} double" for m in MEASURES)
    )
