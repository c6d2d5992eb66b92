"""Text quality by quadratic discriminant analysis of document statistics.

Menus, shouting, symbol salad and endless repetition differ from prose in simple
figures: how long words are, how often they repeat, what else a text holds
beside letters.  Each class of labelled texts is described by the mean and the
covariance of these figures, and a text belongs to the class under whose normal
distribution it is likelier.  Means and covariances come from sums over all
labelled texts, which Spark adds up, so no text leaves the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import stored, table

#: All figures are logarithms, which brings their distributions closer to normal ones.
STATISTICS = ["words", "word_length", "symbols", "capitals", "digits", "stops", "echoes", "variety", "lines"]
#: Weight of the covariance within both classes together in the covariance of each.
SHRINKAGE = 0.1
#: Least variance that is added to each statistic, so that a constant one does no harm.
RIDGE = 1e-4
THRESHOLD = 0.7
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_STOPS = b".,"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS)


def _statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    n, visible = len(words), sum(map(len, words))
    share = lambda part, whole: part / (whole + 10) + 0.01
    count = lambda kind: len(text) - len(text.translate(None, kind))
    return (
        n + 1,
        visible / max(n, 1) + 1,
        share(count(_SYMBOLS), visible),
        share(count(_CAPITALS), visible),
        share(count(_DIGITS), visible),
        share(count(_STOPS), n),
        share(sum(map(eq, words, words[1:])), n),
        (len(set(words)) + 1) / (n + 1),
        share(text.count(b"\n"), n),
    )


def text_statistics(text: str) -> Column:
    """A struct of the STATISTICS of a whole text column; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.log([_statistics(text or b"") for text in texts]).reshape(-1, len(STATISTICS)), columns=STATISTICS)

    return measure(F.col(text).cast("binary"))


@dataclass
class QuadraticDiscriminant:
    """A normal distribution for each label, 0 and 1; or only the share of label 1 where one of them has no texts.

    ``whitening`` holds the inverse Cholesky factor of each covariance: the squared
    length of a difference times it is the Mahalanobis distance.
    """

    share: float
    means: np.ndarray | None = None
    whitening: np.ndarray | None = None

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        if self.means is None:
            return np.full(len(values), self.share)
        distance = [np.square((values - mean) @ factor.T).sum(axis=1) for mean, factor in zip(self.means, self.whitening)]
        scale = [2 * np.log(np.diag(factor)).sum() for factor in self.whitening]
        odds = (distance[0] - distance[1] - scale[0] + scale[1]) / 2 + np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def discriminant(sums: list[Row]) -> QuadraticDiscriminant:
    """The classifier from one row a label: ``label``, ``n``, and the sums of all statistics and of their products."""
    size = len(STATISTICS)
    rows = sorted(sums, key=lambda row: row["label"])
    total = sum(row["n"] for row in rows)
    if len(rows) < 2:
        return QuadraticDiscriminant(sum(row["label"] * row["n"] for row in rows) / max(total, 1))
    means, spreads = [], []
    for row in rows:
        mean = np.array(row["sums"]) / row["n"]
        product = np.zeros((size, size))
        product[np.triu_indices(size)] = row["products"]
        product = (product + np.triu(product, 1).T) / row["n"]
        means.append(mean)
        spreads.append(product - np.outer(mean, mean))
    within = sum(spread * row["n"] for spread, row in zip(spreads, rows)) / total
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * within + RIDGE * np.eye(size)) for spread in spreads]
    return QuadraticDiscriminant(rows[1]["n"] / total, np.array(means), np.array([np.linalg.inv(factor) for factor in factors]))


def fit(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of ``measured`` (``doc_id``, STATISTICS) that ``labels`` (``doc_id``, ``label``) marks 0 or 1.

    Other labels and null ids are left out; a document marked twice counts as 1 if either mark is.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    sums = measured.join(known, "doc_id").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, STATISTICS)).alias("sums"), F.array(*products).alias("products")
    )
    return discriminant(sums.collect())


def quality_score(model: QuadraticDiscriminant) -> Column:
    """The score, from 0 to 1, of rows that have the STATISTICS as columns."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    return score(*STATISTICS)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation: about a quarter of all ids; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of all ``documents``.

    Texts are read once; null and empty ones are scored by the statistics of an
    empty text.  Repeated rows score alike.  Without labels of both kinds every
    score is the share of good ones, 0 without any label.
    """
    texts = table(spark, data_dir, "documents").select("doc_id", text_statistics("text").alias("measured"))
    measured = stored(texts.select("doc_id", "measured.*"), "quality/statistics")
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = measured.select("doc_id", held_out().alias("held_out"), quality_score(fit(measured, labels)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
