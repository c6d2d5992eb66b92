"""Early warnings: from the first events of a case, predict whether it will later meet a rule set, such as an escalation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import encoding as enc
from casewise.operators.dedupe import latest_deliveries
from casewise.operators.metrics import binary_metrics
from casewise.operators.models import positive_probability, white_box
from casewise.operators.rules import label_by_rules, validate_rules
from casewise.operators.sequences import first_events
from casewise.plans.modelling import in_fixed_order, prepare
from casewise.plans.outcome_rules import ALIASES
from casewise.settings import materialized, new_run_dir
from casewise.sources.event_log import CASE, OUTCOME, load_event_log, store_by_case
from casewise.sources.tables import read_table

FIRST_EVENTS = 5
#: Models fitted at the same time, so that the cluster stays busy between the steps of each fit.
CONCURRENT_FITS = 4


def open_questions(log: DataFrame, early: DataFrame, rules: DataFrame) -> DataFrame:
    """``(rule_set, case_id, y_true)``: cases whose ``early`` events don't meet a set yet, and whether all their events do."""
    later = label_by_rules(log, rules).withColumnRenamed(OUTCOME, "y_true")
    return label_by_rules(early, rules).where(F.col(OUTCOME) == 0).drop(OUTCOME).join(later, ["rule_set", CASE])


def _warned(vectors: DataFrame, rule_set: str) -> DataFrame:
    """Predictions of the test cases of one rule set by a model of its training cases."""
    own = vectors.where(F.col("rule_set") == rule_set)
    train, test = own.where("split = 'train'"), own.where("split = 'test'")
    if train.limit(1).count():
        scored = white_box().fit(in_fixed_order(train)).transform(test).withColumn("probability", positive_probability("probability"))
    else:
        scored = test.withColumn("probability", F.lit(0.0))
    return scored.select("rule_set", CASE, "y_true", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def early_warning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, first: int = FIRST_EVENTS) -> DataFrame:
    """Warnings for the test cases of every usable rule set, given the ``first`` events of each longer case.

    Below ``output_dir``: ``unusable_rule_sets`` with their problem, and the
    ``metrics`` of each set.
    """
    out = output_dir or new_run_dir(spark, "early_warning")
    landed = read_table(spark, data_dir, "incident_events")
    log = store_by_case(load_event_log(latest_deliveries(landed, landed.columns, count_as=None)))
    rules = read_table(spark, data_dir, "outcome_rules")
    checked = materialized(validate_rules(rules, log.columns, ALIASES), "rule_sets")
    checked.where("problem is not null").write.mode("overwrite").parquet(f"{out}/unusable_rule_sets")
    usable = rules.join(checked.where("problem is null"), "rule_set", "left_semi").replace(ALIASES, subset="feature")

    early = first_events(log, first + 1).where((F.col("n_events") > first) & (F.col("pos") <= first))
    early = materialized(early.drop("pos", "n_events"), "early_events")
    split = prepare(spark, data_dir).split.select(CASE, "split")
    vocabulary = materialized(enc.feature_vocabulary(early.join(split.where("split = 'train'"), CASE, "left_semi")), "vocabulary")
    cases = open_questions(log, early, usable).join(split, CASE).withColumn("label", F.col("y_true").cast("double"))
    rows = cases.join(enc.encode_cases_sparse(early, vocabulary), CASE, "left")
    vectors = enc.write_vectors(rows, vocabulary.count(), f"{out}/vectors")
    # One model for each rule set.
    names = [r["rule_set"] for r in vectors.select("rule_set").distinct().orderBy("rule_set").collect()]
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        tables = list(pool.map(lambda name: _warned(vectors, name), names))
    empty = spark.createDataFrame([], f"rule_set string, {CASE} string, y_true int, prediction int, probability double")
    warnings = materialized(reduce(DataFrame.unionAll, tables, empty), "warnings")
    binary_metrics(warnings, ["rule_set"]).write.mode("overwrite").parquet(f"{out}/metrics")
    return warnings
