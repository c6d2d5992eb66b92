"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of links, a link from each node to the smallest one it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.get(top, top)) != top:
                top = up
            while x != top:
                parent[x], x = top, parent.get(x, x)
            return top

        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["node", "low"]
        )


def _toward_minimum(links: DataFrame, keep: str) -> DataFrame:
    """Link each neighbour of a node that ``keep`` selects to the node's smallest neighbour."""
    least = links.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return links.join(least, "node").where(keep).select(F.col("low").alias("node"), F.col("least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has two bigint columns.  Links to itself, repeated links and links
    with a null end are ignored; without links the result is empty.  First each
    task joins what it can see, then alternating star operations (all larger
    neighbours, then all smaller ones, move to a node's minimum) shrink the
    paths between tasks until each component is a star; their number grows with
    the logarithm of the graph.  A hub's links are only counted down to their
    minimum and joined, both of which Spark splits over tasks.
    """
    a, b = links.columns
    edges = links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = stored(edges.mapInArrow(_forest, "node bigint, low bigint").distinct(), "components")
    while True:
        ends = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
            edges.select(F.col("low").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
        )
        inner = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        if inner.where("out > 1 or (out = 1 and into = 1)").isEmpty():
            return edges.select("node", F.col("low").alias("component")).unionAll(
                edges.select("low", "low").distinct()
            )
        both = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        larger = _toward_minimum(both, "low > node").distinct()
        down = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(down, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = stored(smaller.unionAll(down.select("node", F.col("least").alias("low"))).distinct(), "components")
