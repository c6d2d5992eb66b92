"""Feature, split, model and publication jobs over the incident event log.

Cases are labelled by the median duration (outcome 1 = fast).  Case vectors
hold presence features of the categorical attributes and six statistics of
each numeric one.  Splits are stratified and seeded.  Models are the majority
baseline, an L2 logistic regression (white box) and a seeded random forest
(black box); the baseline job publishes a validated prediction CSV and the
class distributions of its test predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import encoding as enc
from casewise.operators import splits as spl
from casewise.operators.distributions import distribution
from casewise.operators.labels import duration_outcome_labels
from casewise.operators.metrics import binary_metrics
from casewise.operators.models import (
    MajorityClassifier,
    black_box,
    class_only,
    positive_probability,
    white_box,
    with_label,
)
from casewise.operators.predictions import build_predictions as assemble
from casewise.plans.incident import incident_log
from casewise.settings import materialized, new_run_dir
from casewise.sources.event_log import CASE, OUTCOME, store_by_case
from casewise.sources.predictions import write_prediction_csv

SEED = 42
TEST_SIZE = 0.2

#: Training rows in a partition of the forest's input.
FOREST_PARTITION_ROWS = 50_000


@dataclass
class Prepared:
    """The loaded log, its case labels and the stratified split of the cases."""

    log: DataFrame
    labels: DataFrame
    split: DataFrame

    def cases(self, side: str) -> DataFrame:
        return self.split.where(F.col("split") == side).select(CASE, OUTCOME)

    def events_of(self, side: str) -> DataFrame:
        return self.log.join(self.cases(side).select(CASE), CASE, "left_semi")


def prepare_log(log: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE) -> Prepared:
    """Label the cases of ``log`` by duration and split them (stratified, seeded)."""
    labels = materialized(duration_outcome_labels(log), "labels")
    split = materialized(spl.stratified_split(labels.select(CASE, OUTCOME), test_size, seed), "split")
    return Prepared(log, labels, split)


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare_log(incident_log(spark, data_dir))


def prepare_to_encode(spark: SparkSession, data_dir: str) -> Prepared:
    """:func:`prepare` for jobs that also encode the events, which are stored by case first."""
    return prepare_log(store_by_case(incident_log(spark, data_dir)))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, attribute and vector position of every feature fitted on all cases."""
    return enc.feature_vocabulary(incident_log(spark, data_dir))


def encode_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence features of each case's categorical values, long form."""
    return enc.encode_presence(incident_log(spark, data_dir))


def encode_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six statistics per case and numeric attribute."""
    return enc.encode_numeric(incident_log(spark, data_dir))


def encode_cases_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case feature matrix, one row per non-zero value."""
    return enc.encode_cases_long(incident_log(spark, data_dir))


def encoded_cases(log: DataFrame, labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each labelled case with its outcome, the vocabulary's size, and the places and values of its features."""
    encoded = labels.select(CASE, OUTCOME).join(enc.encode_cases_sparse(log, vocabulary), CASE, "left")
    return encoded.select(
        CASE, OUTCOME, F.lit(vocabulary.count()).cast("int").alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


def encode_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector per case (size, indices, values) beside its duration outcome."""
    log = incident_log(spark, data_dir)
    return encoded_cases(log, duration_outcome_labels(log), materialized(enc.feature_vocabulary(log), "vocabulary"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of the labelled cases."""
    return prepare(spark, data_dir).split.select(CASE, OUTCOME, "split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified train, validation and test sets of the labelled cases."""
    labels = duration_outcome_labels(incident_log(spark, data_dir))
    return spl.three_way_split(labels.select(CASE, OUTCOME), TEST_SIZE, 0.125, SEED).select(CASE, OUTCOME, "split")


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-starting fifth of cases as test."""
    labels = duration_outcome_labels(incident_log(spark, data_dir))
    return spl.time_ordered_split(labels.select(CASE, "case_start", OUTCOME), TEST_SIZE).select(
        CASE, "case_start", OUTCOME, "split"
    )


def _majority(prepared: Prepared):
    return MajorityClassifier(labelCol=OUTCOME).fit(prepared.cases("train"))


def fit_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training size, class list and majority class of the baseline model."""
    model = _majority(prepare(spark, data_dir))
    row = (model.getOrDefault("nTrain"), model.getOrDefault("classes"), model.getOrDefault("majorityClass"))
    return spark.createDataFrame([row], "n_train bigint, classes array<int>, majority_class int")


def majority_predictions(prepared: Prepared, model_name: str = "baseline", with_probability: bool = True) -> DataFrame:
    """Prediction table of the majority model on the test cases."""
    model = _majority(prepared)
    scored = model.transform(prepared.cases("test"))
    if with_probability:
        scored = scored.withColumn("_p1", positive_probability("probability"))
    return assemble(
        scored, model_name, label_col=OUTCOME, probability_col="_p1" if with_probability else None
    )


def predict_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's test predictions: constant class, one-hot probability."""
    return majority_predictions(prepare(spark, data_dir))


def build_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's test predictions assembled without probabilities."""
    return majority_predictions(prepare(spark, data_dir), "baseline_no_proba", with_probability=False)


def publish(table: DataFrame, out_dir: str) -> None:
    """Write a validated prediction table and its two distributions below ``out_dir``."""
    write_prediction_csv(table, f"{out_dir}/predictions")
    distribution(table, "prediction").write.mode("overwrite").parquet(f"{out_dir}/prediction_distribution")
    if table.where(F.col("y_true").isNotNull()).limit(1).count():
        distribution(table, "y_true").write.mode("overwrite").parquet(f"{out_dir}/label_distribution")


def run_baseline(prepared: Prepared, out_dir: str, model_name: str = "baseline") -> DataFrame:
    """Encode, fit the majority model, score the test cases, publish, and report metrics.

    Everything is written below ``out_dir``: ``feature_names``, ``encoded_cases``,
    ``predictions``, both distributions and ``metrics``.
    """
    spark = prepared.log.sparkSession
    # The vocabulary uses all cases, before the split, as the documented pipeline does.
    enc.feature_vocabulary(prepared.log).write.mode("overwrite").parquet(f"{out_dir}/feature_names")
    vocabulary = spark.read.parquet(f"{out_dir}/feature_names")
    encoded_cases(prepared.log, prepared.labels, vocabulary).write.mode("overwrite").parquet(f"{out_dir}/encoded_cases")
    table = materialized(majority_predictions(prepared, model_name), "baseline")
    publish(table, out_dir)
    test = binary_metrics(table).first()
    outcomes = {r[OUTCOME]: r["count"] for r in prepared.cases("train").groupBy(OUTCOME).count().collect()}
    n_train = sum(outcomes.values())
    row = (
        n_train + test["n"], n_train, test["n"], min(outcomes, key=lambda outcome: (-outcomes[outcome], outcome)),
        *(test[m] for m in ("accuracy", "precision", "recall", "f1")),
    )
    metrics = spark.createDataFrame(
        [row],
        "n_cases bigint, n_train bigint, n_test bigint, majority_class int, "
        "accuracy double, precision double, recall double, f1 double",
    )
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return metrics


def baseline_outcome_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end baseline: label, encode, split, majority model, metrics, published predictions."""
    return run_baseline(prepare_to_encode(spark, data_dir), output_dir or new_run_dir(spark, "baseline"))


def train_vectors(prepared: Prepared):
    """Vocabulary of the training cases, and labelled vectors of all cases of the split."""
    vocabulary = materialized(enc.feature_vocabulary(prepared.events_of("train")), "vocabulary")
    rows = prepared.split.select(CASE, OUTCOME, "split").join(enc.encode_cases_sparse(prepared.log, vocabulary), CASE, "left")
    spark = prepared.log.sparkSession
    return vocabulary, enc.write_vectors(with_label(rows), vocabulary.count(), new_run_dir(spark, "vectors"))


def fitted_white_box(prepared: Prepared):
    vocabulary, vectors = train_vectors(prepared)
    model = white_box().fit(vectors.where(F.col("split") == "train"))
    return vocabulary, vectors, model


def fit_white_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression coefficient of every training-vocabulary feature, and the intercept."""
    vocabulary, _, model = fitted_white_box(prepare_to_encode(spark, data_dir))
    coefficients = list(enumerate(model.coefficients.toArray().tolist()))
    named = vocabulary.join(spark.createDataFrame(coefficients, "index int, coefficient double"), "index")
    intercept = spark.createDataFrame([("(intercept)", float(model.intercept))], "feature string, coefficient double")
    return named.select("feature", "coefficient").unionAll(intercept)


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """Training rows dealt and sorted by case alone.

    A forest draws its samples by partition and position, so the same rows give
    the same trees only if neither depends on the session's settings.
    """
    parts = 1 + rows.count() // FOREST_PARTITION_ROWS
    return rows.repartition(parts, CASE).sortWithinPartitions(CASE)


def fitted_black_box(prepared: Prepared):
    vocabulary, vectors = train_vectors(prepared)
    model = black_box().fit(in_fixed_order(vectors.where(F.col("split") == "train")))
    return vocabulary, vectors, model


def score(model, vectors: DataFrame, model_name: str, side: str = "test") -> DataFrame:
    """Prediction table of ``model`` on the vectors of one side of the split.

    Class 1 when P(1) > 0.5.  A model without probabilities gives its own class
    and leaves the probability null.
    """
    scored = model.transform(vectors.where(F.col("split") == side))
    if "probability" in scored.columns:
        scored = scored.withColumn("_p1", positive_probability("probability"))
        scored = scored.withColumn("_pred", F.when(F.col("_p1") > 0.5, 1).otherwise(0))
    else:
        scored = scored.withColumn("_p1", F.lit(None).cast("double")).withColumn("_pred", F.col("prediction").cast("int"))
    # Written once: the checks and whatever reads the table would each score the cases again.
    scored = materialized(scored.select(CASE, OUTCOME, "_pred", "_p1"), "scores")
    return assemble(scored, model_name, label_col=OUTCOME, prediction_col="_pred", probability_col="_p1")


def fit_black_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions of the test cases."""
    _, vectors, model = fitted_black_box(prepare_to_encode(spark, data_dir))
    return score(model, vectors, "black_box")


def score_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the test cases with the white-box model and publish the prediction table."""
    _, vectors, model = fitted_white_box(prepare_to_encode(spark, data_dir))
    table = score(model, vectors, "white_box")
    write_prediction_csv(table, f"{output_dir or new_run_dir(spark, 'scores')}/predictions")
    return table


def score_without_probabilities(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test predictions of a model that gives classes only, published with an empty probability."""
    _, vectors = train_vectors(prepare_to_encode(spark, data_dir))
    model = class_only().fit(in_fixed_order(vectors.where(F.col("split") == "train")))
    table = score(model, vectors, "class_only")
    write_prediction_csv(table, f"{output_dir or new_run_dir(spark, 'scores')}/predictions")
    return table


def explainable_outcome_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train three models, choose one on the validation cases, test, publish and explain.

    Below ``output_dir``: each model's test predictions with their
    distributions, the forest's feature importance, and the chosen model with
    its feature names.
    """
    from casewise.operators import explain as ex

    out = output_dir or new_run_dir(spark, "explainable")
    log = incident_log(spark, data_dir)
    labels = materialized(duration_outcome_labels(log), "labels")
    split = materialized(spl.three_way_split(labels.select(CASE, OUTCOME), TEST_SIZE, 0.125, SEED), "split")
    prepared = Prepared(log, labels, split)
    vocabulary, vectors = train_vectors(prepared)
    train = in_fixed_order(vectors.where(F.col("split") == "train"))
    models = {"baseline": _majority(prepared), "white_box": white_box().fit(train), "black_box": black_box().fit(train)}

    rows = []
    for name, model in models.items():
        validation = binary_metrics(score(model, vectors, name, "validation")).first()
        table = score(model, vectors, name)
        publish(table, f"{out}/{name}")
        test = binary_metrics(table).first()
        rows.append((name, validation["n"], validation["accuracy"], test["n"], *(test[m] for m in ("accuracy", "precision", "recall", "f1"))))
    chosen = max(rows, key=lambda r: r[2])[0]  # the first of equals

    models[chosen].write().overwrite().save(f"{out}/chosen_model")
    vocabulary.write.mode("overwrite").parquet(f"{out}/feature_names")
    test = vectors.where(F.col("split") == "test")
    paths = ex.leaf_paths(ex.forest_nodes(models["black_box"], f"{out}/forest"))
    ex.feature_importance(test, paths, ex.mean_vector(train), vocabulary).write.mode("overwrite").parquet(f"{out}/feature_importance")
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[0] == chosen, *r[3:]) for r in rows],
        "model string, n_validation bigint, validation_accuracy double, chosen boolean, n_test bigint, "
        "accuracy double, precision double, recall double, f1 double",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics of the baseline, white-box and black-box models on the same test cases."""
    prepared = prepare_to_encode(spark, data_dir)
    _, vectors = train_vectors(prepared)
    train = vectors.where(F.col("split") == "train")
    tables = [
        majority_predictions(prepared),
        score(white_box().fit(train), vectors, "white_box"),
        score(black_box().fit(in_fixed_order(train)), vectors, "black_box"),
    ]
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return binary_metrics(union, ["model"]).select(
        "model", F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1"
    )


def explained_black_box(prepared: Prepared, work_dir: str):
    """The training vocabulary, the forest's trees, the mean training vector and the test vectors."""
    from casewise.operators import explain as ex

    vocabulary, vectors, model = fitted_black_box(prepared)
    trees = ex.forest_nodes(model, f"{work_dir}/forest")
    background = ex.mean_vector(vectors.where(F.col("split") == "train"))
    return vocabulary, trees, background, vectors.where(F.col("split") == "test")


def explain_cases(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Exact Shapley values of the forest's class-1 probability per test case and feature."""
    from casewise.operators import explain as ex

    vocabulary, trees, background, test = explained_black_box(prepare_to_encode(spark, data_dir), work_dir or new_run_dir(spark, "explain"))
    return ex.explain_cases(test, ex.leaf_paths(trees), background, vocabulary)


def feature_importance(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Features ranked by mean absolute Shapley value over the explained test cases."""
    from casewise.operators import explain as ex

    vocabulary, trees, background, test = explained_black_box(prepare_to_encode(spark, data_dir), work_dir or new_run_dir(spark, "importance"))
    return ex.feature_importance(test, ex.leaf_paths(trees), background, vocabulary)


def explain_lime(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Local linear surrogates of the forest's class-1 probability per test case."""
    from casewise.operators import explain as ex

    vocabulary, trees, _, test = explained_black_box(prepare_to_encode(spark, data_dir), work_dir or new_run_dir(spark, "lime"))
    names = [r["feature"] for r in vocabulary.orderBy("index").collect()]
    return ex.explain_lime(test, trees, names)
