"""Exact top-k search by inner product, with a table of pivot distances.

By the triangle inequality, the difference between a query's and a row's
distance to the same pivot never exceeds the distance between the two.  The
largest difference over many pivots bounds the row's inner product with the
query from above.  Rows are evaluated in the order of that bound, and a query is
finished when the next bound lies below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from casewise.llm.storage import stored, table

PIVOTS = 64
BLOCK_QUERIES = 512
BLOCK_ROWS = 16_384
STEP_ROWS = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v) for v in vectors]).astype(np.int64)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """``(query id, row id, score)`` of the k best of ``rows`` for each query, its own id left out.

    Ties go to the smaller id.
    """
    q, x, p = (m.astype(np.float64) for m in (queries, rows, pivots))
    to_pivots = lambda m: np.sqrt(np.maximum(0, (m * m).sum(1)[:, None] - 2 * m @ p.T + (p * p).sum(1)))
    squares, largest = (x * x).sum(1), float((x * x).sum(1).max(initial=0) + (q * q).sum(1).max(initial=0))
    if largest < 2.0**52:  # every product and sum is a whole number that a double holds
        queries, rows = q, x
    # Single precision halves the work of comparing distances; the slack covers its rounding.
    table_, slack = np.ascontiguousarray(to_pivots(x).T, np.float32), 1e-5 * (1 + largest)
    for query, own, near, square in zip(queries, query_ids, to_pivots(q).astype(np.float32), (q * q).sum(1)):
        gap = np.abs(table_ - near[:, None]).max(0).astype(np.float64)
        bounds = (square + squares - gap * gap) / 2 + slack
        bounds[ids == own] = -np.inf
        order = np.argsort(-bounds)
        best: list[tuple[int, int]] = []  # (-score, id)
        at, step = 0, STEP_ROWS
        while at < len(order) and bounds[order[at]] > -np.inf and not (len(best) == k and bounds[order[at]] < -best[-1][0]):
            some = order[at:at + step]
            some = some[bounds[some] > -np.inf]
            scores = rows[some] @ query
            if len(scores) > k:
                good = scores >= max(np.partition(scores, -k)[-k], -best[-1][0] if len(best) == k else -np.inf)
                some, scores = some[good], scores[good]
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores, ids[some])])[:k]
            at, step = at + step, 2 * step
        for score, found in best:
            yield own, found, -score


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of bigint, no nulls), all
    of one length; scores must fit a bigint.  A query's own id is no candidate,
    and equal scores rank by the smaller id.  Fewer candidates than ``k`` are all
    returned; a row given twice counts once.  Queries and rows meet in blocks of bounded size.
    """
    vectors, queries = stored(vectors.distinct(), "nearest"), stored(queries.distinct(), "nearest")
    # Pivots only steer the search, so a bounded number of rows serves any table.
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not chosen:
        return vectors.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "vec_id as score")
    pivots = np.array([r["vector"] for r in chosen], np.int64)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    rounds = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    part = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(rounds))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asked = queries.select("vec_id", "vector", part.alias("part"), every(blocks).alias("block"))
    given = vectors.select("vec_id", "vector", every(rounds).alias("part"), block.alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            rows = list(search_block(_matrix(left["vector"]), left["vec_id"].to_numpy(), _matrix(right["vector"]), right["vec_id"].to_numpy(), pivots, k))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = asked.groupBy("part", "block").cogroup(given.groupBy("part", "block")).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products among all ``embeddings`` for every fiftieth vector."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table(spark, data_dir, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
