"""Scoring open cases while their events stream in.

A classifier trained on completed cases (case vectors of a fitted
:class:`~casewise.operators.encoding.CaseEncoderModel`) is applied to running
case summaries.  The stream keeps, per case, the distinct presence tokens of
its events and the numeric statistics the encoder uses, in Spark's state
store; each micro-batch emits the cases it updated, which are encoded with
the fitted vocabulary, scored, and written as that batch's predictions.  The
published prediction of a case is the one from the latest batch that
touched it.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import qcol
from casewise.operators.encoding import NUMERIC_STATS, CaseEncoderModel, feature_name, numeric_value
from casewise.operators.models import positive_probability
from casewise.sources.event_log import CASE


def running_case_features(log_stream: DataFrame, encoder: CaseEncoderModel) -> DataFrame:
    """Streaming aggregation of the encoder's inputs per case (presence tokens, numeric stats)."""
    categorical = encoder.getOrDefault("categorical")
    numeric = encoder.getOrDefault("numeric")
    tokens = F.filter(
        F.array(*[feature_name(F.lit(a), qcol(a)) for a in categorical]), lambda t: t.isNotNull()
    ) if categorical else F.array().cast("array<string>")
    aggs = [F.collect_set(tokens).alias("_token_sets"), F.count(F.lit(1)).alias("n_seen")]
    for a in numeric:
        x = numeric_value(a, log_stream)
        aggs += [
            F.sum(x).alias(f"{a}_sum"), F.avg(x).alias(f"{a}_mean"), F.min(x).alias(f"{a}_min"),
            F.max(x).alias(f"{a}_max"), F.stddev_samp(x).alias(f"{a}_std"), F.count(x).alias(f"{a}_count"),
        ]
    return log_stream.where(F.col(CASE).isNotNull()).groupBy(CASE).agg(*aggs)


def score_updates(encoder: CaseEncoderModel, model, model_name: str):
    """Turn a batch of updated case summaries into that batch's predictions."""
    numeric = encoder.getOrDefault("numeric")
    names = [f"{a}_{s}" for a in numeric for s in NUMERIC_STATS]
    presence = encoder.getOrDefault("presence")

    def apply(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn("_tokens", F.array_distinct(F.flatten("_token_sets")))
        for n in names:
            rows = rows.withColumn(n, F.coalesce(F.col(n).cast("double"), F.lit(0.0)))
        inputs = []
        if presence:
            rows = CountVectorizerModel.from_vocabulary(
                presence, inputCol="_tokens", outputCol="_presence", binary=True
            ).transform(rows)
            inputs.append("_presence")
        vectors = VectorAssembler(inputCols=inputs + names, outputCol="features").transform(rows)
        scored = model.transform(vectors).withColumn("probability_1", positive_probability("probability"))
        return scored.select(
            CASE, "n_seen",
            F.when(F.col("probability_1") > 0.5, 1).otherwise(0).alias("prediction"),
            "probability_1", F.lit(model_name).alias("model"), F.lit(batch_id).cast("long").alias("batch_id"),
        )

    return apply


def run_scoring(log_stream: DataFrame, encoder: CaseEncoderModel, model, out_dir: str, checkpoint_dir: str,
                model_name: str = "white_box") -> None:
    """Score updated cases after every micro-batch; each batch writes ``batch_id=<n>`` below ``out_dir``."""
    to_rows = score_updates(encoder, model, model_name)

    def write(batch: DataFrame, batch_id: int) -> None:
        to_rows(batch, batch_id).drop("batch_id").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (
        running_case_features(log_stream, encoder).writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def published_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest prediction of every case across scored batches."""
    rows = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("n_seen", "prediction", "probability_1", "model", "batch_id"), F.col("batch_id"))
    return rows.groupBy(CASE).agg(latest.alias("_l")).select(
        CASE, F.col("_l.batch_id").alias("batch_id"), F.col("_l.n_seen").alias("n_events_seen"),
        F.col("_l.prediction").alias("prediction"), F.col("_l.probability_1").alias("probability"),
        F.col("_l.model").alias("model"),
    )
