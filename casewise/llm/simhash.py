"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set when most of its word shingles' hashes
have it set, so documents that share most shingles differ in few bits.  Close
fingerprints are found with an inverted index over bytes at their positions:
two 64-bit fingerprints within ``d`` bits share at least ``8 - d`` of their
eight positional bytes.  An index entry therefore holds that guaranteed number
of bytes, one entry for each choice of positions, so that exactly the pairs
whose tally of shared bytes reaches the minimum meet in a posting list, and
each such pair is verified by its differing bits.  A posting list of distinct
fingerprints cannot outgrow the values of its ``d`` free bytes.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.storage import stored, table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def _fingerprint(text: bytes | None, words: int) -> int:
    """Bit i is set when over half of the shingle hashes have it set; 0 without words."""
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    joined = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64)
    # Eight one-byte counters to a 64-bit lane; 255 rows fill a counter at most.
    lanes = (hashes[:, None] >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64).T.ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a bigint.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Texts of fewer words than a shingle count as one shingle; null, empty and
    blank texts give 0.
    """

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct bigints in ``fingerprint`` that differ in at most ``max_bits`` bits.

    A pair can come more than once.
    """
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.explode(F.array(*(
        F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)
    )))
    postings = (
        prints.select("fingerprint", entries.alias("entry"))
        .groupBy("entry.positions", "entry.bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
    )
    near = f"filter(members, b -> b > a and bit_count(a ^ b) <= {int(max_bits)})"
    return postings.selectExpr(
        f"inline(flatten(transform(members, a -> transform({near}, b -> named_struct('a', a, 'b', b)))))"
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, itself
    included.  A null id is never the smallest and is null only if its whole
    component has none.  Repeated rows stay; an empty table gives an empty one.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle_words).alias("fingerprint")), "simhash"
    )
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(close_fingerprints(firsts.select("fingerprint"), max_bits))
    labelled = firsts.join(parts, firsts["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document, of which one row stays; rows
    without an id cannot be told apart by it and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("n"))
    # Most documents stay as they are; only the others are listed, so that texts seldom have to move to be joined.
    listed = stored(ids.where("not first or n > 1").select(F.col("doc_id").alias(id_col), "first"), "simhash")
    again = docs.join(listed.where("first").select(id_col), id_col, "left_semi").dropDuplicates([id_col])
    return docs.join(listed.select(id_col), id_col, "left_anti").select(docs.columns).unionAll(again.select(docs.columns))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, with the fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
