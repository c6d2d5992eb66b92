"""The tree of shared beginnings of conversations, with totals for every node.

Conversations that start with the same turns share a node for each of them,
which is work that a prefix cache saves.  A turn is known by a 128-bit digest of
its role and text, so texts are read once and never exchanged.  Equal
conversations are counted first.  The distinct ones are dealt into shards by
range, and each shard sorts its conversations as a matrix of turn numbers: where
a row differs from the one before it, new nodes start, from that turn to its
end.  Only the nodes at the two ends of a shard can go on in a neighbour; their
parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored

#: A turn in a path: a digest in two parts, and the bytes of its text.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("size", ">u8")])
#: Columns of one matrix; longer conversations go on in the next one.
WIDTH = 16
#: Turns that a shard holds on average, at most.
SHARD_TURNS = 500_000
#: Equal conversations are listed in blocks of ids of this width (a power of two).
BLOCK_BITS = 12
_NODES = (
    "shard int, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends binary, key binary, parent_key binary, first_path binary, last_path binary"
)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as one binary value: its turns in order, TURN bytes each."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0")).alias("turn_hex")
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), turn).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["turn_hex"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its blocks of conversations, which come in order."""
    names = ["path", "n_convs", "conv_id", "ends"]
    path, total, least, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for value, number, low, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if value != path:
                if path is not None:
                    done.append((path, total, least, digest.digest()))
                path, total, least, digest = value, number, low, hashlib.sha256(ids.encode())
            else:
                total, least = total + number, min(least, low)
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _DISTINCT)
    if path is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (path, total, least, digest.digest())))], _DISTINCT)


_DISTINCT = pa.schema([("path", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.binary())])


def _distinct(paths: DataFrame) -> DataFrame:
    """Distinct paths with their number, smallest conversation and a digest of all ids.

    The ids of a path are joined block by block, so that copies of one
    conversation, however many, pass a task as a stream of long rows.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = paths.groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), ids.alias("ids")
    )
    in_order = blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "n", "low", "ids")
    return in_order.mapInArrow(_added_up, "path binary, n_convs bigint, conv_id bigint, ends binary")


def _turn_numbers(turns: np.ndarray) -> np.ndarray:
    """Equal numbers for equal digests."""
    high, low = turns["high"].astype(np.uint64), turns["low"].astype(np.uint64)
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    numbers = np.empty(len(turns), dtype=np.int64)
    numbers[order] = np.cumsum(np.r_[False, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(turns)]
    return numbers


def _shard_tree(paths: list[bytes], counts: np.ndarray, ids: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, list[list[int]]]:
    """The nodes of distinct paths by depth, the node where each path ends, and the nodes along the first and last path."""
    lengths = np.array([len(path) // TURN.itemsize for path in paths])
    offsets = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), TURN)
    numbers, sizes = _turn_numbers(turns), turns["size"].astype(np.int64)
    edges = [min(range(len(paths)), key=paths.__getitem__), max(range(len(paths)), key=paths.__getitem__)]
    along: list[list[int]] = [[0], [0]]
    ends = np.zeros(len(paths), dtype=np.int64)
    root = [np.array([value]) for value in (0, -1, counts.sum(), ids.min(), 0)]
    parts, made = [root], 1
    rows, above = np.arange(len(paths)), np.zeros(len(paths), dtype=np.int64)
    for column in range(0, int(lengths.max()), WIDTH):
        longer = lengths[rows] > column
        rows, above = rows[longer], above[longer]
        place = column + np.arange(WIDTH)
        real = place < lengths[rows, None]
        matrix = np.full(real.shape, -1)
        matrix[real] = numbers[(offsets[rows, None] + place)[real]]
        order = np.lexsort((*matrix.T[::-1], above))
        rows, above, matrix, real = rows[order], above[order], matrix[order], real[order]
        new = np.ones(real.shape, dtype=bool)
        new[1:] = matrix[1:] != matrix[:-1]
        new[1:, 0] |= above[1:] != above[:-1]
        new = np.logical_or.accumulate(new, axis=1)
        # Column after column, each stretch from one new mark to the next is a node, or rows that ended before.
        first = np.flatnonzero(new.T)
        is_node = real.T.ravel()[first]
        total, least = (f.reduceat(np.tile(v[rows], WIDTH), first)[is_node] for f, v in ((np.add, counts), (np.minimum, ids)))
        named = np.full(len(first), -1)
        named[is_node] = made + np.arange(is_node.sum())
        node = named[np.cumsum(new.T) - 1].reshape(WIDTH, -1)
        depth, row = np.divmod(first[is_node], len(rows))
        parent = np.where(depth == 0, above[row], node[depth - 1, row])
        parts.append([column + depth + 1, parent, total, least, sizes[offsets[rows[row]] + column + depth]])
        made += len(row)
        last = lengths[rows] - column - 1
        here = last < WIDTH
        ends[rows[here]] = node[last[here], np.flatnonzero(here)]
        for nodes, edge in zip(along, edges):
            at = np.flatnonzero(rows == edge)
            if len(at):
                nodes += node[:, at[0]][real[at[0]]].tolist()
        above = node[-1]
    names = ("depth", "parent", "n_convs", "conv_id", "size")
    return {name: np.concatenate(values) for name, values in zip(names, zip(*parts))}, ends, along


def _subtree_totals(nodes: dict[str, np.ndarray]) -> None:
    """Add to each node its children, and what its subtree holds of leaves and saved bytes."""
    parent, depth = nodes["parent"], nodes["depth"]
    nodes["n_children"] = np.bincount(parent[1:], minlength=len(parent))
    nodes["n_leaves"] = (nodes["n_children"] == 0).astype(np.int64)
    nodes["saved_tokens"] = (nodes["n_convs"] - 1) * nodes["size"]
    levels = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    for start, end in reversed(list(zip(levels[:-1], levels[1:]))):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[name], parent[start:end], nodes[name][start:end])


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, from none to all of its turns."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for start in range(0, len(path), TURN.itemsize):
        digest.update(path[start : start + TURN.itemsize])
        keys.append(digest.digest())
    return keys


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; those that a neighbour may share have a key, and so have the parents they leave open."""
    table = pa.Table.from_batches(batches, _DISTINCT)
    if not len(table):
        return
    paths, shard = table["path"].to_pylist(), TaskContext.get().partitionId()
    nodes, ends, along = _shard_tree(paths, table["n_convs"].to_numpy(), table["conv_id"].to_numpy())
    _subtree_totals(nodes)
    first, last = min(paths), max(paths)
    keys = {node: key for path, on in zip((first, last), along) for node, key in zip(on, _prefix_keys(path))}
    size, parent = len(nodes["depth"]), nodes["parent"]
    digests: list[bytes | None] = [None] * size
    for node, digest in zip(ends.tolist(), table["ends"].to_pylist()):
        digests[node] = digest
    columns = {
        "shard": np.full(size, shard, dtype=np.int32),
        "depth": nodes["depth"],
        "conv_id": nodes["conv_id"],
        "parent_conv_id": pa.array(nodes["conv_id"][parent], mask=np.isin(parent, [-1, *keys])),
        **{name: nodes[name] for name in _COUNTS},
        "ends": pa.array(digests, pa.binary()),
        "key": pa.array(map(keys.get, range(size)), pa.binary()),
        "parent_key": pa.array(map(keys.get, parent.tolist()), pa.binary()),
        "first_path": pa.array([first] + [None] * (size - 1), pa.binary()),
        "last_path": pa.array([last] + [None] * (size - 1), pa.binary()),
    }
    yield from pa.table(columns).to_batches(max_chunksize=10_000)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards both counted, to be added to their shared nodes.

    ``last_path`` ends one shard and ``first_path`` starts the next.
    """
    for batch in batches:
        for last, first in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = np.frombuffer(last, TURN), np.frombuffer(first, TURN)
            unequal = np.flatnonzero(a[: len(b)] != b[: len(a)])
            shared = int(unequal[0]) if len(unequal) else min(len(a), len(b))
            sizes = np.r_[0, a["size"][:shared].astype(np.int64)]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(_prefix_keys(first[: shared * TURN.itemsize]), pa.binary()),
                "n_children": pa.array([-1] * shared + [0], pa.int64()),
                "n_leaves": pa.array([-int(shared == len(a))] * (shared + 1), pa.int64()),
                "saved_tokens": np.cumsum(sizes[::-1])[::-1],
            })


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored.  ``conversations`` may name conversations without turns.
    Turns are in the order of ``turn``, null first, then of role and digest;
    repeated rows are repeated turns.  A null role or text counts as empty, and
    rows without a ``conv_id`` are left out.  The node of depth 0 belongs to all;
    without conversations there is none.

    Each row has the smallest ``conv_id`` that starts so, ``depth`` in turns, the
    parent's ``parent_conv_id``, ``n_convs``, ``n_children``, and over its subtree
    ``n_leaves`` and ``saved_tokens``: the bytes of text that are read again for
    every further conversation through a node.  ``ends`` is a SHA-256 digest of
    the ids of conversations that end here, ascending and joined by commas.

    A task holds the digests of one conversation, 24 bytes a turn, or of a shard.
    """
    spark = turns.sparkSession
    distinct = stored(_distinct(_paths(turns, conversations)), "trie/paths")
    n_turns = distinct.agg(F.sum(F.octet_length("path").cast("bigint"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TURN.itemsize // SHARD_TURNS + 1)
    nodes = stored(distinct.repartitionByRange(shards, "path").mapInArrow(_shard_nodes, _NODES), "trie/nodes")

    edges = nodes.where("key is not null")
    # One row a shard.
    ends = nodes.where("first_path is not null").select(F.lag("last_path").over(Window.orderBy("shard")).alias("last_path"), "first_path")
    seams = ends.where("last_path is not null").mapInArrow(_seams, "key binary, n_children bigint, n_leaves bigint, saved_tokens bigint")
    merged = stored(
        edges.drop("shard", "first_path", "last_path", "parent_conv_id").unionByName(seams, allowMissingColumns=True)
        .groupBy("key")
        .agg(*(F.min(c).alias(c) for c in ("depth", "conv_id", "ends", "parent_key")), *(F.sum(c).alias(c) for c in _COUNTS)),
        "trie/edges",
    )
    known = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    by_shard = edges.select("shard", F.col("key").alias("parent_key")).join(known, "parent_key")
    inner = nodes.where("key is null")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends", F.unhex(F.sha2(F.lit(""), 256))).alias("ends")]
    return (
        inner.where("parent_key is null").select(columns)
        .unionAll(inner.where("parent_key is not null").drop("parent_conv_id").join(by_shard, ["shard", "parent_key"]).select(columns))
        .unionAll(merged.join(known, "parent_key", "left").select(columns))
    )
