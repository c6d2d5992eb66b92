"""Early outcome prediction: a model of case prefixes, evaluated per prefix length.

Cases are split three ways at case level, so all prefixes of a case share a
side.  The vocabulary is fitted on training cases; the logistic regression's
penalty is chosen on validation prefixes only, then the chosen model scores
every test prefix.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import qcol
from casewise.operators import encoding as enc
from casewise.operators import sequences as seq
from casewise.operators import splits as spl
from casewise.operators.labels import duration_outcome_labels
from casewise.operators.metrics import binary_metrics
from casewise.operators.models import positive_probability, white_box, with_label
from casewise.plans.incident import incident_log
from casewise.sources.event_log import CASE, OUTCOME
from casewise.settings import materialized, new_run_dir

PENALTIES = (0.1, 0.01, 0.001)
# Candidate models fitted at once; each fit is a chain of small distributed jobs,
# so running them side by side keeps the executors busy between iterations.
TUNING_PARALLELISM = len(PENALTIES)
# Each fit holds its own copy of the training vectors.  Above this number of them
# the executors are busy with one fit, and several copies would not fit into memory.
SIDE_BY_SIDE_ROWS = 5_000_000


def prefix_vectors(log: DataFrame, split: DataFrame, max_len: int = seq.DEFAULT_MAX_LEN) -> DataFrame:
    """Vectors of every ``(case_id, prefix_len)`` with the case's outcome, split and label.

    The vocabulary is joined once a case, to the values with their first
    positions; each prefix then takes those that occur in it.
    """
    spark = log.sparkSession
    train_events = log.join(split.where(F.col("split") == "train").select(CASE), CASE, "left_semi")
    vocabulary = materialized(enc.feature_vocabulary(train_events), "vocabulary")
    size = vocabulary.count()
    positioned = seq.first_events(log, max_len)
    categorical, numeric = enc.attribute_kinds(log)
    # Each of the first events ends one prefix.
    prefixes = seq.running_statistics(positioned, numeric).join(split.select(CASE, OUTCOME, "split"), CASE)
    names = enc.numeric_feature_names(numeric)
    cells = F.array(*[
        F.struct(F.lit(size - len(names) + i).alias("index"), qcol(name).cast("double").alias("value")) for i, name in enumerate(names)
    ]) if names else F.array().cast("array<struct<index:int,value:double>>")
    entries = F.filter(cells, lambda c: c["value"] != 0.0)
    if categorical:
        placed = seq.first_positions(positioned, categorical).join(vocabulary.select("feature", "index"), "feature")
        present = placed.groupBy(CASE).agg(F.sort_array(F.collect_list(F.struct("index", "first_pos"))).alias("_present"))
        prefixes = prefixes.join(present, CASE, "left")
        shown = F.filter(F.coalesce("_present", F.array()), lambda p: p["first_pos"] <= F.col("prefix_len"))
        entries = F.concat(F.transform(shown, lambda p: F.struct(p["index"].alias("index"), F.lit(1.0).alias("value"))), entries)
    vectors = prefixes.select(CASE, "prefix_len", OUTCOME, "split", entries.alias("_entries")).select(
        CASE, "prefix_len", OUTCOME, "split", F.col("_entries.index").alias("indices"), F.col("_entries.value").alias("values")
    )
    return enc.write_vectors(with_label(vectors), size, new_run_dir(spark, "prefix_vectors"), apart="split")


def _accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("_pred") == F.col(OUTCOME)).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def _scored(model, vectors: DataFrame) -> DataFrame:
    out = model.transform(vectors).withColumn("_p1", positive_probability("probability"))
    return out.withColumn("_pred", F.when(F.col("_p1") > 0.5, 1).otherwise(0))


def tune_penalty(train: DataFrame, validation: DataFrame, penalties=PENALTIES):
    """The white-box model whose penalty scores best on ``validation``.

    Candidates are fitted on ``train``, concurrently while it is small, and compared
    by accuracy; a tie goes to the penalty listed first.
    """
    estimator = white_box()
    maps = [{estimator.regParam: reg} for reg in penalties]
    fitted: dict[int, object] = {}

    def fit_next(models):
        index, model = next(models)
        return index, model, _accuracy(_scored(model, validation))

    models = estimator.fitMultiple(train, maps)
    at_once = min(TUNING_PARALLELISM, len(maps)) if train.count() <= SIDE_BY_SIDE_ROWS else 1
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for index, model, acc in pool.map(lambda _: fit_next(models), range(len(maps))):
            fitted[index] = (model, acc)
    best, best_acc = None, -1.0
    for index in range(len(maps)):
        model, acc = fitted[index]
        if acc > best_acc:
            best, best_acc = model, acc
    return best


def prefix_model_predictions(log: DataFrame) -> DataFrame:
    """Test-prefix predictions of the tuned prefix model."""
    labels = duration_outcome_labels(log)
    split = materialized(spl.three_way_split(labels.select(CASE, OUTCOME)), "split")
    vectors = prefix_vectors(log, split)
    train = vectors.where(F.col("split") == "train")
    validation = vectors.where(F.col("split") == "validation")
    best = tune_penalty(train, validation)
    test = _scored(best, vectors.where(F.col("split") == "test"))
    return test.select(
        CASE, F.col("prefix_len").cast("int"), F.col(OUTCOME).alias("y_true"),
        F.col("_pred").cast("int").alias("prediction"), F.col("_p1").alias("probability"),
    )


def prefix_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted outcome and class-1 probability of every test prefix."""
    return prefix_model_predictions(incident_log(spark, data_dir))


def metrics_by_prefix_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics of the prefix model for each prefix length."""
    preds = prefix_model_predictions(incident_log(spark, data_dir))
    return binary_metrics(preds, ["prefix_len"]).select("prefix_len", "n", "accuracy", "precision", "recall", "f1")
