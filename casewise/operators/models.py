"""Classifiers of encoded cases: the majority baseline, a white box and a black box.

All are ``pyspark.ml`` stages, so a fitted model can be saved, loaded and
applied to new cases with ``transform``.  Scoring adds ``prediction`` and a
``probability`` vector ``[P(0), P(1)]``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regularisation of the white-box model: L2 penalty on standardised features.
WHITE_BOX_REG = 0.01
WHITE_BOX_ELASTIC_NET = 0.0
# Size of the black-box forest; depth bounds the number of leaves per tree.
FOREST_TREES = 50
FOREST_DEPTH = 6
FOREST_SEED = 42


class MajorityClassifier(Estimator, HasLabelCol, HasPredictionCol, HasProbabilityCol,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the most frequent training label for every case; features are ignored.

    A tie goes to the smaller label.  The probability of class 1 is 1.0 when
    the majority class is 1, else 0.0, also when training saw only class 0.
    """

    @keyword_only
    def __init__(self, *, labelCol="outcome", predictionCol="prediction", probabilityCol="probability"):
        super().__init__()
        self._setDefault(labelCol="outcome", predictionCol="prediction", probabilityCol="probability")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MajorityClassModel":
        label = self.getLabelCol()
        counts = (
            dataset.where(F.col(label).isNotNull())
            .groupBy(label).count()
            .collect()
        )
        if not counts:
            raise ValueError("no labelled training cases")
        classes = sorted(int(r[label]) for r in counts)
        majority = sorted(counts, key=lambda r: (-r["count"], int(r[label])))[0][label]
        model = MajorityClassModel(
            labelCol=label, predictionCol=self.getPredictionCol(), probabilityCol=self.getProbabilityCol(),
            classes=classes, majorityClass=int(majority), nTrain=int(sum(r["count"] for r in counts)),
        )
        return model


class MajorityClassModel(Model, HasLabelCol, HasPredictionCol, HasProbabilityCol,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Fitted majority-class model: constant prediction, one-hot probability."""

    classes = Param(Params._dummy(), "classes", "training classes, ascending", TypeConverters.toListInt)
    majorityClass = Param(Params._dummy(), "majorityClass", "most frequent training class", TypeConverters.toInt)
    nTrain = Param(Params._dummy(), "nTrain", "number of training cases", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, labelCol="outcome", predictionCol="prediction", probabilityCol="probability",
                 classes=None, majorityClass=0, nTrain=0):
        super().__init__()
        self._setDefault(labelCol="outcome", predictionCol="prediction", probabilityCol="probability",
                         classes=[], majorityClass=0, nTrain=0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.getOrDefault("majorityClass")
        p1 = 1.0 if m == 1 else 0.0
        return dataset.withColumn(self.getPredictionCol(), F.lit(float(m))).withColumn(
            self.getProbabilityCol(), array_to_vector(F.array(F.lit(1.0 - p1), F.lit(p1)))
        )


def white_box(features_col: str = "features", label_col: str = "label", reg: float = WHITE_BOX_REG) -> LogisticRegression:
    """Logistic regression with an L2 penalty on standardised features."""
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, regParam=reg,
        elasticNetParam=WHITE_BOX_ELASTIC_NET, standardization=True, maxIter=100, tol=1e-6,
        family="binomial",
    )


def black_box(features_col: str = "features", label_col: str = "label", seed: int = FOREST_SEED) -> RandomForestClassifier:
    """Seeded random forest."""
    return RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
        seed=seed, subsamplingRate=1.0, featureSubsetStrategy="sqrt",
    )


def class_only(features_col: str = "features", label_col: str = "label") -> LinearSVC:
    """Linear support vector machine: it gives a class, but no probability."""
    return LinearSVC(featuresCol=features_col, labelCol=label_col, regParam=0.01, maxIter=100)


def positive_probability(probability_col: str = "probability") -> Column:
    """P(class 1) from a probability vector; 0.0 when the vector has a single class."""
    arr = vector_to_array(F.col(probability_col))
    return F.when(F.size(arr) >= 2, arr[1]).otherwise(F.lit(0.0))


def with_label(df: DataFrame, outcome_col: str = "outcome", label_col: str = "label") -> DataFrame:
    """The outcome as the double label column MLlib expects."""
    return df.withColumn(label_col, F.col(outcome_col).cast("double"))
