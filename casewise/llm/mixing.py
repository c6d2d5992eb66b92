"""Mixing sources to target weights.

Every document gets a pseudo-random key.  Within its source, documents stand in
the order of that key, and a document is taken while the words before it do not
fill the source's budget; sources with a budget above their size start again
from the first document.  The running sum is distributed: keys fall into equal
ranges, range totals are summed first, and rows are sorted only within their
range, so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored, table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
KEY_RANGE_BITS = 12


def words(text: str) -> Column:
    """The words of a text column: runs of anything but ASCII white space."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def word_count(text: str) -> Column:
    """The number of words in a text column; 0 for null."""
    return F.when(F.col(text).isNull(), 0).otherwise(F.size(words(text))).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: each source's part of all words.

    Sources in code point order, null last, take the weights in turn.  The
    sources share the total in proportion to their weights, but none gets more
    than ``max_epochs`` times its size: what is over goes to the others by
    weight, until none is above.  Raising a common level c until the targets
    min(weight * c, cap) add up to the total gives that division in one step:
    sources reach their cap in the order of cap / weight.
    """
    # One row for each source; the windows over all of them see nothing else.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = weighed.select(
        "*",
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
         / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))).alias("level"),
    )
    # The level that holds is the first one to leave its own source below its cap; later ones are lower.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _whole_epochs() -> Column:
    """How often a source's budget holds all of it."""
    budget = F.round("target").cast("bigint")
    return F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")


def mix(sizes: DataFrame, targets: DataFrame, epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (``source``, ``size``, ``key`` and others) with ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words the mix takes of a document over all epochs.  A
    source's taken words add up to its target, rounded: the document at which
    the budget ends gives only its first words.
    """
    span = F.shiftright("key", 64 - KEY_RANGE_BITS)
    ranged = sizes.withColumn("span", span)
    spans = ranged.groupBy("source", "span").agg(F.sum("size").alias("words"))
    by_span = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select("source", "span", F.coalesce(F.sum("words").over(by_span), F.lit(0)).alias("start"))
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = Window.partitionBy("source", "span").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0)))
    rows = placed.join(
        plan.withColumnsRenamed({"source": "plan_source", "span": "plan_span"}),
        F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("span") == F.col("plan_span")),
    )
    whole = _whole_epochs()
    left = F.round("target").cast("bigint") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", left - F.col("start") - F.col("inside")))
    return rows.withColumn("taken", (whole * F.col("size") + part).cast("bigint")).drop(
        "span", "plan_span", "plan_source", "start", "inside", "key"
    )


def _sizes(docs: DataFrame, *more: str) -> DataFrame:
    """Size, source and key of each document; the key depends on nothing but the document."""
    return docs.select("doc_id", "source", *more, word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("key"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs``, a row for each time a document is taken.

    At a source's end of budget, one document is cut to its first words, joined by spaces.
    Documents without words are in no mix.  Documents that share id and text are
    one: each of their rows is taken as often as the first.
    """
    sizes = stored(_sizes(docs), "mix")
    mixed = mix(sizes.withColumn("_key", F.col("key")), source_targets(sizes)).where("size > 0")
    over = F.col("taken") - _whole_epochs() * F.col("size")
    # The last document of the epoch that the budget cuts short says all about a source: smaller keys are in it.
    cuts = stored(mixed.groupBy(F.col("source").alias("_source")).agg(
        F.max(_whole_epochs()).alias("_epochs"),
        F.max(F.when(over > 0, F.struct("_key", over.alias("over"), "size"))).alias("_last"),
    ), "mix")
    keyed = docs.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).withColumn("_doc_key", F.xxhash64("doc_id", "text"))
    placed = keyed.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    at_cut, is_whole = F.col("_doc_key") == F.col("_last._key"), F.col("_last.over") == F.col("_last.size")
    complete = (F.col("_doc_key") < F.col("_last._key")) | (at_cut & is_whole)
    copies = F.array_repeat(F.col("text"), (F.col("_epochs") + F.when(complete, 1).otherwise(0)).cast("int"))
    begin = F.array_join(F.slice(words("text"), 1, F.col("_last.over").cast("int")), " ")
    texts = F.when(at_cut & ~is_whole, F.concat(copies, F.array(begin))).otherwise(copies)
    return placed.withColumn("text", F.explode(texts)).select(docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all ``documents`` takes of each."""
    sizes = stored(_sizes(table(spark, data_dir, "documents")), "mix")
    return mix(sizes, source_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source")
