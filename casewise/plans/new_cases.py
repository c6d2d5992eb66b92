"""A trained model in use: saved by one run, loaded by a later one to score the cases that arrived since."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import encoding as enc
from casewise.operators.dedupe import latest_deliveries
from casewise.operators.labels import duration_outcome_labels
from casewise.operators.models import white_box, with_label
from casewise.plans.incident import incident_log
from casewise.plans.modelling import score
from casewise.settings import materialized, new_run_dir
from casewise.sources.event_log import CASE, DEFAULT_DROP, FLAT_EXPORT, OUTCOME, load_event_log, store_by_case
from casewise.sources.predictions import write_prediction_csv
from casewise.sources.tables import read_table


def train_and_save(log: DataFrame, model_dir: str) -> None:
    """Fit the white-box model on all cases of ``log``; save it with its ``feature_names``."""
    spark = log.sparkSession
    log = store_by_case(log)
    enc.feature_vocabulary(log).write.mode("overwrite").parquet(f"{model_dir}/feature_names")
    vocabulary = spark.read.parquet(f"{model_dir}/feature_names")
    rows = duration_outcome_labels(log).select(CASE, OUTCOME).join(enc.encode_cases_sparse(log, vocabulary), CASE, "left")
    vectors = enc.write_vectors(with_label(rows), vocabulary.count(), new_run_dir(spark, "vectors"))
    white_box().fit(vectors).write().overwrite().save(f"{model_dir}/model")


def score_with_saved(log: DataFrame, model_dir: str) -> DataFrame:
    """Prediction table of all cases of ``log`` by the model in ``model_dir``; values it never saw are ignored."""
    spark = log.sparkSession
    vocabulary = spark.read.parquet(f"{model_dir}/feature_names")
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    cases = log.where(F.col(CASE).isNotNull()).select(CASE, F.lit(None).cast("int").alias(OUTCOME), F.lit("new").alias("split")).distinct()
    rows = cases.join(enc.encode_cases_sparse(log, vocabulary), CASE, "left")
    return score(model, enc.write_vectors(rows, model.numFeatures, new_run_dir(spark, "vectors")), "saved_model", "new")


def events_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed event as it stands after all ``incident_updates``; withdrawn ones are gone."""
    landed = read_table(spark, data_dir, "incident_events")
    columns = [c for c in landed.columns if c != "ingested_at"]
    first = latest_deliveries(landed, columns, count_as=None).withColumns({"withdrawn": F.lit(False), "delivery_no": F.lit(1).cast("long")})
    history = first.unionByName(read_table(spark, data_dir, "incident_updates"))
    return latest_deliveries(history, [*columns, "withdrawn"], arrival="delivery_no", count_as=None).where("not withdrawn").drop("withdrawn")


def score_new_cases(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on the landed events, then score the cases that only the updates brought; predictions are written as CSV."""
    out = output_dir or new_run_dir(spark, "new_cases")
    train_and_save(incident_log(spark, data_dir), f"{out}/saved")
    known = read_table(spark, data_dir, "incident_events").select(FLAT_EXPORT.case)
    events = events_after_updates(spark, data_dir).join(known, FLAT_EXPORT.case, "left_anti")
    new = materialized(load_event_log(events, FLAT_EXPORT, DEFAULT_DROP), "new_cases")
    table = score_with_saved(new, f"{out}/saved")
    write_prediction_csv(table, f"{out}/predictions")
    return table
