"""Case features: multi-hot presence of categorical values and numeric summaries.

For every categorical attribute, feature ``<attribute>=<value>`` is 1 when any
event of the case has that exact value (nulls add none).  For every numeric
attribute (booleans count as 0/1, NaN as missing), the case gets
``<attribute>_sum``, ``_mean``, ``_min``, ``_max``, ``_std`` (sample) and
``_count`` (non-null values), each 0 when missing.  Time columns are never
features: the duration label is a function of time.

Features come in two forms that agree entry by entry:

* long form ``(keys..., feature, value)`` with one row per non-zero value,
  built with an unpivot and a distinct (presence) and one grouped aggregation
  (numeric), both of which combine partially on each partition;
* vector form, from :class:`CaseEncoder`, a ``pyspark.ml`` estimator whose
  fitted vocabulary orders presence features by attribute then binary value
  text, followed by the numeric features.

``keys`` defaults to ``[case_id]``; prefix encodings pass
``[case_id, prefix_len]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from casewise.functions.columns import qcol
from casewise.functions.values import nan_to_null
from casewise.operators.ranking import global_row_index
from casewise.sources.event_log import CASE, OUTCOME, SEQ, TS
from casewise.settings import materialized

NUMERIC_STATS = ("sum", "mean", "min", "max", "std", "count")
NOT_FEATURES = (CASE, OUTCOME, TS, SEQ)


def attribute_kinds(log: DataFrame, exclude: Sequence[str] = NOT_FEATURES) -> tuple[list[str], list[str]]:
    """Categorical and numeric attribute columns of ``log``, in column order.

    Strings are categorical, numbers and booleans numeric; time columns are
    skipped.  Any other type (arrays, maps, structs, binary) has no encoding
    and raises ``ValueError`` naming the column.
    """
    categorical, numeric = [], []
    for field in log.schema.fields:
        if field.name in exclude:
            continue
        t = field.dataType
        if isinstance(t, StringType):
            categorical.append(field.name)
        elif isinstance(t, (NumericType, BooleanType)):
            numeric.append(field.name)
        elif isinstance(t, (TimestampType, TimestampNTZType, DateType)):
            continue
        else:
            raise ValueError(f"column {field.name!r} of type {t.simpleString()} has no encoding")
    return categorical, numeric


def numeric_value(name: str, log: DataFrame):
    """The attribute as a double: booleans 0/1, NaN as null."""
    return nan_to_null(qcol(name).cast("double"))


def presence_pairs(log: DataFrame, categorical: Sequence[str], keys: Sequence[str] = (CASE,)) -> DataFrame:
    """Distinct ``(keys..., attribute, value)`` for every non-null categorical value."""
    if not categorical:
        schema = ", ".join(f"`{k}` string" for k in keys)
        return log.sparkSession.createDataFrame([], f"{schema}, attribute string, value string")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), qcol(a).alias("value")) for a in categorical])
    return (
        log.where(F.col(CASE).isNotNull())
        .select(*keys, F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def distinct_values(log: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Distinct non-null ``(attribute, value)`` pairs of cased events.

    Deduplicated straight from the unpivoted events, so each partition
    combines its own repeats and only distinct values are shuffled; the
    result grows with the number of distinct values, not with the log.
    """
    if not categorical:
        return log.sparkSession.createDataFrame([], "attribute string, value string")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), qcol(a).alias("value")) for a in categorical])
    return (
        log.where(F.col(CASE).isNotNull())
        .select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def feature_name(attribute, value):
    return F.concat(attribute, F.lit("="), value)


def encode_presence(log: DataFrame, categorical: Sequence[str] | None = None, keys: Sequence[str] = (CASE,)) -> DataFrame:
    """Long-form presence features: ``(keys..., feature, value=1.0)``."""
    if categorical is None:
        categorical, _ = attribute_kinds(log)
    return presence_pairs(log, categorical, keys).select(
        *keys, feature_name(F.col("attribute"), F.col("value")).alias("feature"), F.lit(1.0).alias("value")
    )


def numeric_stats_wide(log: DataFrame, numeric: Sequence[str], keys: Sequence[str] = (CASE,)) -> DataFrame:
    """One row per key with ``<attribute>_<stat>`` columns, missing results as 0."""
    aggs = []
    for a in numeric:
        x = numeric_value(a, log)
        aggs += [
            F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{a}_sum"),
            F.coalesce(F.avg(x), F.lit(0.0)).alias(f"{a}_mean"),
            F.coalesce(F.min(x), F.lit(0.0)).alias(f"{a}_min"),
            F.coalesce(F.max(x), F.lit(0.0)).alias(f"{a}_max"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"{a}_std"),
            F.count(x).alias(f"{a}_count"),
        ]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    wide = log.where(F.col(CASE).isNotNull()).groupBy(*keys).agg(*aggs)
    return wide.drop("_rows") if not numeric else wide


def encode_numeric(log: DataFrame, numeric: Sequence[str] | None = None, keys: Sequence[str] = (CASE,)) -> DataFrame:
    """Per key and numeric attribute: sum, mean, min, max, std and count."""
    if numeric is None:
        _, numeric = attribute_kinds(log)
    wide = numeric_stats_wide(log, numeric, keys)
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            *[qcol(f"{a}_{s}").cast("long" if s == "count" else "double").alias(s) for s in NUMERIC_STATS],
        )
        for a in numeric
    ])
    return wide.select(*keys, F.inline(rows))


def numeric_long(wide: DataFrame, numeric: Sequence[str], keys: Sequence[str] = (CASE,)) -> DataFrame:
    """Non-zero numeric features in long form ``(keys..., feature, value)``."""
    if not numeric:
        return wide.select(*keys, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value")).where(F.lit(False))
    cells = F.array(*[
        F.struct(F.lit(f"{a}_{s}").alias("feature"), qcol(f"{a}_{s}").cast("double").alias("value"))
        for a in numeric for s in NUMERIC_STATS
    ])
    return wide.select(*keys, F.inline(cells)).where(F.col("value") != 0.0)


def encode_cases_long(log: DataFrame, keys: Sequence[str] = (CASE,), exclude: Sequence[str] = ()) -> DataFrame:
    """The feature matrix in long form: one row per non-zero feature value."""
    categorical, numeric = attribute_kinds(log, exclude=tuple(NOT_FEATURES) + tuple(keys) + tuple(exclude))
    presence = encode_presence(log, categorical, keys)
    return presence.unionByName(numeric_long(numeric_stats_wide(log, numeric, keys), numeric, keys))


def numeric_feature_names(numeric: Sequence[str]) -> list[str]:
    return [f"{a}_{s}" for a in numeric for s in NUMERIC_STATS]


def feature_vocabulary(log: DataFrame, categorical: Sequence[str] | None = None, numeric: Sequence[str] | None = None) -> DataFrame:
    """Every feature with its vector position: presence features by attribute order
    then binary value order, then six numeric features per numeric attribute.

    Distinct values are numbered in range partitions, however many an attribute has.
    """
    if categorical is None or numeric is None:
        categorical, numeric = attribute_kinds(log)
    place = F.array_position(F.array(*map(F.lit, categorical)), F.col("attribute")) if categorical else F.lit(0)
    values = distinct_values(log, categorical).select("attribute", "value", place.alias("_place"))
    ranked = materialized(global_row_index(values, [F.col("_place"), F.col("value").cast("binary")], "_rank"), "vocabulary")
    presence = ranked.select(
        (F.col("_rank") - 1).cast("int").alias("index"), feature_name(F.col("attribute"), F.col("value")).alias("feature"), "attribute"
    )
    names = [(f"{a}_{s}", a) for a in numeric for s in NUMERIC_STATS]
    first = ranked.count()
    numeric_df = log.sparkSession.createDataFrame([(first + i, *name) for i, name in enumerate(names)], "index int, feature string, attribute string")
    return presence.unionByName(numeric_df)


class _EncoderParams(Params):
    categorical = Param(Params._dummy(), "categorical", "categorical attribute columns", TypeConverters.toListString)
    numeric = Param(Params._dummy(), "numeric", "numeric attribute columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(categorical=[], numeric=[], outputCol="features")


class CaseEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the feature vocabulary of an event log; its model encodes cases as sparse vectors.

    Attributes default to every categorical and numeric column of the log
    passed to ``fit``.
    """

    @keyword_only
    def __init__(self, *, categorical=None, numeric=None, outputCol="features"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, log: DataFrame) -> "CaseEncoderModel":
        categorical = self.getOrDefault("categorical")
        numeric = self.getOrDefault("numeric")
        if not categorical and not numeric:
            categorical, numeric = attribute_kinds(log)
        vocab = feature_vocabulary(log, categorical, numeric)
        n_presence = vocab.count() - len(numeric) * len(NUMERIC_STATS)
        # The vocabulary is the model's parameter, so it is brought to the driver.
        presence = [r["feature"] for r in vocab.where(F.col("index") < n_presence).orderBy("index").collect()]
        return CaseEncoderModel(
            categorical=list(categorical), numeric=list(numeric), presence=presence,
            outputCol=self.getOrDefault("outputCol"),
        )


class CaseEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes an event log into one row per key with a sparse ``features`` vector."""

    presence = Param(Params._dummy(), "presence", "presence features in vector order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, categorical=None, numeric=None, presence=None, outputCol="features"):
        super().__init__()
        self._setDefault(presence=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def vocabulary(self) -> list[str]:
        """Feature names in vector order."""
        return list(self.getOrDefault("presence")) + numeric_feature_names(self.getOrDefault("numeric"))

    def size(self) -> int:
        return len(self.vocabulary())

    def encode(self, log: DataFrame, keys: Sequence[str] = (CASE,)) -> DataFrame:
        """``(keys..., features)`` for every key group of ``log`` with a non-null case id."""
        categorical = self.getOrDefault("categorical")
        numeric = self.getOrDefault("numeric")
        presence_vocab = self.getOrDefault("presence")
        out = self.getOrDefault("outputCol")
        wide = numeric_stats_wide(log, numeric, keys)
        tokens = (
            encode_presence(log, categorical, keys)
            .groupBy(*keys)
            .agg(F.collect_list("feature").alias("_tokens"))
        )
        joined = wide.join(tokens, list(keys), "left").withColumn(
            "_tokens", F.coalesce(F.col("_tokens"), F.array().cast("array<string>"))
        )
        inputs = []
        if presence_vocab:
            cv = CountVectorizerModel.from_vocabulary(
                presence_vocab, inputCol="_tokens", outputCol="_presence", binary=True
            )
            joined = cv.transform(joined)
            inputs.append("_presence")
        # The assembler cannot take names with dots.
        plain = {f"_n{i}": name for i, name in enumerate(numeric_feature_names(numeric))}
        joined = joined.select(*keys, *inputs, *[qcol(name).cast("double").alias(n) for n, name in plain.items()])
        inputs += plain
        assembled = VectorAssembler(inputCols=inputs, outputCol=out).transform(joined)
        return assembled.select(*keys, out)

    def _transform(self, log: DataFrame) -> DataFrame:
        return self.encode(log)


def placed_features(long: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = (CASE,)) -> DataFrame:
    """``(keys..., indices, values)``: the features of each key in ``long`` at their vector positions, ascending.

    ``vocabulary`` has ``feature`` and ``index``; other features are left out,
    and so are keys without any feature.  The long form is joined to it, so
    neither the vocabulary nor a row as long as it is held anywhere.
    """
    placed = long.join(vocabulary.select("feature", "index"), "feature")
    entries = placed.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("_entries"))
    return entries.select(*keys, F.col("_entries.index").alias("indices"), F.col("_entries.value").alias("values"))


def encode_cases_sparse(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The non-zero features of each case at their vector positions."""
    return placed_features(encode_cases_long(log), vocabulary)


def write_vectors(entries: DataFrame, size: int, path: str, apart: str | None = None) -> DataFrame:
    """``entries`` written to ``path`` and read back with ``indices`` and ``values`` as one vector column, ``features``.

    A file holds a vector as a struct of its kind (0 for sparse), size, indices
    and values, so vectors are made from plain columns without a vocabulary in
    memory.  Null indices give a vector of zeros.  Rows are dealt evenly, as
    models read them again and again.  With ``apart``, a column of few values, rows
    stay where they are, and each value gets its own files, so that its rows are
    read without the others.
    """
    empty = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), empty("indices", "int"), empty("values", "double"))
    others = entries.drop("indices", "values")
    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries if apart else entries.repartition(parts, *map(qcol, others.columns))
    rows = dealt.select(*map(qcol, others.columns), vector.alias("features"))
    rows.write.mode("overwrite").partitionBy(*([apart] if apart else [])).parquet(path)
    schema = StructType([*others.schema.fields, StructField("features", VectorUDT())])
    return entries.sparkSession.read.schema(schema).parquet(path)


def start_time_features(durations: DataFrame) -> DataFrame:
    """Hour (0-23), ISO weekday (1 = Monday) and month of each case's start, in UTC."""
    from casewise.functions.time import utc_hour, utc_month, utc_weekday

    start = F.col("case_start")
    return durations.select(
        CASE,
        utc_hour(start).alias("start_hour"),
        utc_weekday(start).alias("start_weekday"),
        utc_month(start).cast("int").alias("start_month"),
    )


def trace_attribute_features(
    cases: DataFrame, categorical: Sequence[str], numeric: Sequence[str], prefix: str = "case:"
) -> DataFrame:
    """Long-form features of one-row-per-case attributes, named with ``prefix``.

    Categorical values give presence features; a numeric value ``v`` gives the
    six statistics of a single value (``v, v, v, v, 0, 1``), zeros when null.
    Only non-zero values are returned.
    """
    cells = [
        F.struct(F.concat(F.lit(f"{prefix}{a}="), qcol(a)).alias("feature"),
                 F.when(qcol(a).isNotNull(), F.lit(1.0)).alias("value"))
        for a in categorical
    ]
    for a in numeric:
        x = nan_to_null(qcol(a).cast("double"))
        stats = {"sum": x, "mean": x, "min": x, "max": x, "std": F.lit(0.0), "count": F.when(x.isNotNull(), 1.0)}
        cells += [
            F.struct(F.lit(f"{prefix}{a}_{s}").alias("feature"),
                     F.when(x.isNotNull(), stats[s]).cast("double").alias("value"))
            for s in NUMERIC_STATS
        ]
    return (
        cases.select(CASE, F.inline(F.array(*cells)))
        .where(F.col("value").isNotNull() & (F.col("value") != 0.0))
    )
