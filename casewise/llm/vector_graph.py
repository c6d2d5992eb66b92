"""Near-duplicate vectors found by search in a pruned neighbour graph.

Vectors are dealt to overlapping shards around cluster centres.  In each shard
every vector gets edges to near neighbours, robustly pruned: a neighbour is left
out when one already chosen is much closer to it.  Vectors that few edges lead to
get some from their neighbours.  The adjacency lists of all shards are united, and each vector is then searched for: a greedy walk from the
shard's medoid, and from there, and from the vector's own place in the graph, the
search spreads as long as it finds vectors in range.  Every link is verified by
its cosine in double precision.  An audit compares a sample with an exhaustive
scan; shards overlap more until the recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.storage import stored, table

SIMILARITY = 0.93
#: Vectors similar to this degree are searched on, though not linked.
SPREAD = 0.85
SHARD_VECTORS = 500
OVERLAP = 2
EDGES, NEAREST, ALPHA = 24, 64, 1.2
#: Edges that lead to each vector at least, and how many of its nearest neighbours they may come from.
WAYS_IN, WAYS_FROM = 3, 8
#: Bounds of the samples that place the cluster centres and audit the recall.
CENTRE_SAMPLE, AUDIT_SAMPLE = 20_000, 200
TARGET_RECALL = 0.95
BLOCK = 64
#: Pairs that a block of queries finds at most, which bounds the memory of a task.
FOUND = 150_000


def _unit(vectors: pd.Series) -> pd.Series:
    """Vectors at length one; null for those that are null, zero or not finite."""

    def scaled(vector: np.ndarray | None) -> np.ndarray | None:
        if vector is None or not len(vector):
            return None
        exact = np.asarray(vector, np.float64)
        length = np.sqrt(exact @ exact)
        return exact / length if 0 < length < np.inf else None

    return vectors.map(scaled)


def pruned_edges(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector up to EDGES neighbours, nearest first, padded with -1."""
    count = len(vectors)
    width = min(NEAREST, count - 1)
    edges = np.full((count, EDGES), -1, np.int32)
    if width < 1:
        return edges
    for at in range(0, count, BLOCK):
        own = np.arange(at, min(at + BLOCK, count))
        near = vectors[own] @ vectors.T
        near[own - at, own] = -2
        some = np.argpartition(-near, width - 1, axis=1)[:, :width]
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, some, 1)))
        near_by = vectors[some]
        apart = np.sqrt(np.maximum(0, 2 - 2 * near_by @ near_by.transpose(0, 2, 1)))
        left, rows = np.ones(some.shape, bool), np.arange(len(own))
        for k in range(EDGES):
            first = left.argmax(1)
            alive = left[rows, first]
            if not alive.any():
                break
            edges[own[alive], k] = some[rows, first][alive]
            left &= ~(alive[:, None] & (ALPHA * apart[rows, first] <= far))
            left[rows, first] = False
    return edges


def ways_in(edges: np.ndarray) -> np.ndarray:
    """Further edges (from, to) for vectors that few edges lead to, as no search would find them.

    They come from the vector's own neighbours, from those first that gave the fewest so far.
    """
    known, given, added = np.bincount(edges[edges >= 0], minlength=len(edges)), np.zeros(len(edges), int), []
    for to in np.flatnonzero(known < WAYS_IN):
        near = edges[to, :WAYS_FROM]
        near = near[near >= 0]
        chosen = near[np.argsort(given[near], kind="stable")][:WAYS_IN - known[to]]
        given[chosen] += 1
        added += [(start, to) for start in chosen]
    return np.array(added, int).reshape(-1, 2)


def _in_range(vectors: np.ndarray, edges: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, found) of different vectors with a cosine of ``least`` or more, a block of queries at a time."""
    medoid = int(np.argmax(vectors @ vectors.mean(0)))
    # In a group of near copies each query finds all of them.
    block = max(1, min(BLOCK, FOUND // len(vectors)))
    for at in range(0, len(vectors), block):
        asked = np.arange(at, min(at + block, len(vectors)))
        cosine = lambda r, c: np.einsum("pd,pd->p", vectors[asked[r]], vectors[c])
        rows, here = np.arange(len(asked)), np.full(len(asked), medoid)
        best, moving = cosine(rows, here), np.ones(len(asked), bool)
        while moving.any():
            next_ = edges[here]
            near = np.where(next_ >= 0, np.einsum("pd,ped->pe", vectors[asked], vectors[next_]), -2)
            step = near.argmax(1)
            moving = near[rows, step] > best
            here = np.where(moving, next_[rows, step], here)
            best = np.maximum(best, near[rows, step])
        seen = np.zeros((len(asked), len(vectors)), bool)
        seen[rows, asked] = True
        r, c = np.concatenate([rows, rows]), np.concatenate([asked, here])
        linked = []
        while len(r):
            next_ = edges[c]
            reached = np.zeros_like(seen)
            reached[np.repeat(r, next_.shape[1])[next_.ravel() >= 0], next_.ravel()[next_.ravel() >= 0]] = True
            reached[r, c] = True
            r, c = np.nonzero(reached & ~seen)
            seen |= reached
            near = cosine(r, c)
            linked.append((r[near >= least], c[near >= least]))
            r, c = r[near >= min(SPREAD, least)], c[near >= min(SPREAD, least)]
        r, c = (np.concatenate(x) if linked else np.zeros(0, int) for x in (zip(*linked) if linked else ((), ())))
        yield asked[r], c


def _by_query(asked: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different queries, and what each of them found."""
    order = np.argsort(asked, kind="stable")
    queries, first = np.unique(asked[order], return_index=True)
    return queries, np.split(found[order], first[1:]) if len(queries) else []


def _centres(sample: pd.DataFrame, sizes: dict, apart: float) -> dict[int, np.ndarray]:
    """Cluster centres from a sample of unit vectors, at most one for each SHARD_VECTORS vectors of a label.

    ``sizes`` has the labels that fill more than one shard.  Of centres with a
    cosine of ``apart`` or more only one stays: they lie in the same group of near
    copies, which several shards would tear apart.
    """
    centres = {}
    for label, group in sample[sample["label"].isin(list(sizes))].groupby("label"):
        points = np.stack(group["unit"])
        count = min(len(points), max(1, -(-sizes[label] // SHARD_VECTORS)))
        middle = points[:count].copy()
        for _ in range(5):
            nearest = (points @ middle.T).argmax(1)
            for i in range(count):
                if (nearest == i).any():
                    middle[i] = points[nearest == i].mean(0)
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-12)
        near = middle @ middle.T >= apart
        kept = np.zeros(count, bool)
        for i in range(count):
            kept[i] = not near[i, kept].any()
        centres[int(label)] = middle[kept]
    return centres


def _links(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: int, least: float) -> DataFrame:
    """``node``, ``partners`` (copies counted) and ``low`` (one node for all that are connected there) for each shard with links.

    A pair that lies in several shards counts in the first of them only.
    """

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shards = []
            for label, unit in zip(frame["label"], frame["unit"]):
                middle = centres.get(label)
                shards.append([0] if middle is None else np.sort(np.argsort(-(middle @ unit))[:overlap]))
            yield frame.assign(shards=shards)

    members = vectors.mapInPandas(deal, "node bigint, copies bigint, label bigint, unit array<double>, shards array<bigint>")
    members = stored(members, "vectors").withColumn("shard", F.explode("shards"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        edges = pruned_edges(np.stack(group["unit"]))
        more = ways_in(edges)
        lists = [nodes[e[e >= 0]] for e in edges] + [nodes[[to]] for to in more[:, 1]]
        return pd.DataFrame({"node": np.append(nodes, nodes[more[:, 0]]), "edges": lists})

    graph = members.groupBy("label", "shard").applyInPandas(build, "node bigint, edges array<bigint>")
    united = graph.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        nodes, units, shard = group["node"].to_numpy(), np.stack(group["unit"]), key[1]
        place = pd.Series(np.arange(len(nodes)), nodes)
        lists = [place.reindex(e).dropna().to_numpy(int) for e in group["edges"]]
        edges = np.full((len(nodes), max(1, *map(len, lists))), -1)
        for row, own in zip(edges, lists):
            row[: len(own)] = own
        # Of two shards' lists a bit is set for each; the lowest common bit is the pair's shard.
        lists = np.stack([np.asarray(s) for s in group["shards"]])
        copies, partners, root = group["copies"].to_numpy(), np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for a, b in _in_range(units, edges, least):
            common = np.where((lists[a][:, :, None] == lists[b][:, None, :]).any(2), lists[a], np.iinfo(np.int64).max).min(1)
            a, b = a[common == shard], b[common == shard]
            np.add.at(partners, a, copies[b])
            for own, reached in zip(*_by_query(a, b)):
                joined = np.unique(root[np.append(reached, own)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        return pd.DataFrame({"node": nodes, "partners": partners, "low": nodes[root]})[(partners > 0) | (root != np.arange(len(nodes)))]

    return members.join(united, "node").groupBy("label", "shard").applyInPandas(search, "node bigint, partners bigint, low bigint")


def _audit(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """The share of all true links of sampled vectors that was found; 1 if they have none.

    Half the sample is drawn evenly, half in proportion to the links found, so
    that a large group of near copies is seen whatever its part of the table.
    """
    links = vectors.join(found.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left")
    even = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 40)) + 1
    weighted = F.log(even / (1 << 40)) / F.col("partners")
    draw = lambda rows, order: rows.orderBy(order, "node").limit(AUDIT_SAMPLE // 2).select("node", "label", "unit")
    sample = draw(links, even).unionAll(draw(links.where("partners > 0"), weighted.desc())).toPandas().drop_duplicates("node")
    if not len(sample):
        return 1.0
    asked, nodes, labels = np.stack(sample["unit"]), sample["node"].to_numpy(), sample["label"].to_numpy()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(nodes), np.int64)
        for frame in frames:
            if len(frame):
                close = (asked @ np.stack(frame["unit"]).T >= least) & (labels[:, None] == frame["label"].to_numpy())
                total += (close & (nodes[:, None] != frame["node"].to_numpy())) @ frame["copies"].to_numpy()
        yield pd.DataFrame({"node": nodes, "true": total})

    true = vectors.select("node", "copies", "label", "unit").mapInPandas(scan, "node bigint, true bigint").groupBy("node").agg(F.sum("true").alias("true"))
    counts = true.join(found.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left").agg(F.sum("partners"), F.sum("true")).first()
    return (counts[0] or 0) / counts[1] if counts[1] else 1.0


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = SIMILARITY,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors of the same label and length link at a cosine of ``least`` or more.
    ``n_links`` counts the other rows a row is linked with.  ``component_id`` is
    the smallest id reachable over links, itself included; ``kept`` marks the row
    with that id.  Null, zero and non-finite vectors, and rows without a label,
    link with nothing.  Equal vectors are searched once and link with each other.
    """
    label = F.xxhash64(label_col, F.size(vector_col))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.when(F.col(label_col).isNotNull(), label).alias("label"), F.pandas_udf(_unit, "array<double>")(vector_col).alias("unit"))
    rows = stored(rows.withColumns({"low_hash": F.xxhash64("unit"), "high_hash": F.xxhash64("unit", F.lit(1))}), "vectors")
    same = ["label", "low_hash", "high_hash"]
    classes = rows.where("unit is not null and label is not null").groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    nodes = classes.select("node", "copies", "label", "unit")
    sizes = {r["label"]: r["count"] for r in nodes.groupBy("label").count().where(F.col("count") > SHARD_VECTORS).collect()}
    centres = _centres(nodes.orderBy(F.xxhash64("unit"), "node").limit(CENTRE_SAMPLE).select("label", "unit").toPandas(), sizes, least)
    overlap, most = OVERLAP, max(map(len, centres.values()), default=1)
    while True:
        found = stored(_links(nodes, centres, overlap, least), "vectors")
        if overlap >= most or _audit(nodes, found, least) >= TARGET_RECALL:
            break
        overlap *= 2
    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    parts = connected_components(found.select("node", "low"))
    graph = classes.drop("unit").join(partners, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = graph.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = graph.join(smallest, "component").select(*same, (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.drop("unit").join(placed, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
