"""Removing passages that occur earlier in the corpus.

A window is a run of consecutive words.  Every word covered by a window whose
words also start earlier goes.  Most windows occur once, so a first pass counts
them in a count-min sketch: each task sketches its texts, the sketches are
merged, and a counter that reached two marks windows which may be repeated.
The sketch overestimates and never underestimates, so no repeated window is
lost.  The second pass groups exactly the windows it marks.

Windows are counted by one representative word group inside them (the one with
the smallest hash), which equal windows share and neighbouring windows mostly
have in common; this takes about a seventh of the counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import table

WINDOW_WORDS = 20
GROUP_WORDS = 8
#: The sketch has two rows of 2**SKETCH_BITS counters, of one bit each once merged: 32 MB.
#: On larger corpora more windows share a counter and reach the exact pass.
SKETCH_BITS = 27
SLICES = 64
CHUNK_BYTES = 4 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[_SPACE] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(step: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(step), exponent, 1 << 64))


def _runs(hashes: np.ndarray, words: int, step: np.uint64) -> np.ndarray:
    """A hash of each run of ``words`` consecutive hashes, by doubling the length of runs."""
    total, done, size, span = None, 0, 1, hashes
    while True:
        if words & size:
            n = len(hashes) - done - size + 1
            total = span if total is None else total[:n] * _power(step, size) + span[done:done + n]
            done += size
        if size * 2 > words:
            return total
        span, size = span[:-size] * _power(step, size) + span[size:], size * 2


def _word_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from the bytes between its start and end; a bounded number of words at a time."""
    found = []
    for at in range(0, len(starts), 1 << 16):
        first, last = starts[at:at + (1 << 16)], ends[at:at + (1 << 16)]
        text, begins = joined[first[0]:last[-1]], first - first[0]
        place = np.arange(len(text)) - np.repeat(begins, np.diff(begins, append=len(text)))
        powers = np.full(place.max() + 1, _STEP)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        found.append(np.add.reduceat(_BYTES[text] * powers[place], begins) + (last - first).astype(np.uint64))
    return _mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


class Windows:
    """The windows of several texts at once: hashes, and where each lies."""

    def __init__(self, texts: list[bytes | None], words: int):
        joined = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
        ends_at = np.cumsum([len(t or b"") + 1 for t in texts])
        space = _SPACE[joined]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(ends_at, starts, side="right")
        self.first_word = np.searchsorted(self.text, np.arange(len(texts) + 1))
        hashes = _word_hashes(joined, starts, ends)
        if len(hashes) < words:
            self.at = np.zeros(0, np.int64)
            self.low = self.high = self.cells = np.zeros(0, np.uint64)
            self.group = self.at
            return
        self.low, self.high = _runs(hashes, words, _STEP), _runs(hashes, words, _OTHER)
        inside = self.text[: len(self.low)] == self.text[words - 1:]
        size = min(GROUP_WORDS, words)
        groups = _mixed(_runs(hashes, size, _OTHER))
        # Hash above, place below: equal windows choose the same, leftmost smallest group.
        order = (groups & ~np.uint64(0xFFFFFFFF)) | np.arange(len(groups), dtype=np.uint64)
        least, reach, span = order, 1, words - size + 1
        while reach < span:
            more = min(reach, span - reach)
            least, reach = np.minimum(least[:-more], least[more:]), reach + more
        self.at = np.flatnonzero(inside)
        self.low, self.high = _mixed(self.low[self.at]), self.high[self.at]
        self.group = (least[self.at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.cells = groups


def _cells(hashes: np.ndarray) -> np.ndarray:
    """The two counters of each hash, numbered through both rows of the sketch."""
    mask = np.uint64((1 << SKETCH_BITS) - 1)
    return np.stack([hashes & mask, ((hashes >> np.uint64(32)) & mask) + np.uint64(1 << SKETCH_BITS)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """Columns of about CHUNK_BYTES of text at a time; the text is the last column."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[-1] or b"")
            if size >= CHUNK_BYTES:
                yield list(map(list, zip(*rows)))
                rows, size = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


def repeat_sketch(texts: DataFrame, words: int = WINDOW_WORDS) -> bytes:
    """A bit for each counter: whether two or more windows' groups may share it.

    ``texts`` has one binary column.  Tasks send each slice of the sketch the
    counters they touched, twice where they saw two; a counter stops at two.
    """
    width = (2 << SKETCH_BITS) // SLICES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in _chunks(batches):
            windows = Windows(chunk, words)
            cells = np.sort(_cells(windows.cells[np.unique(windows.group)]), axis=None)
            third = np.concatenate([[False, False], cells[2:] == cells[:-2]]) if len(cells) > 2 else np.zeros(len(cells), bool)
            cells = cells[~third]
            cuts = np.searchsorted(cells, np.arange(SLICES + 1, dtype=np.uint64) * np.uint64(width))
            parts = [(cells[a:b] - np.uint64(i * width)).astype("<u4").tobytes() for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(*(c.to_pylist() for c in batch.columns)):
                count, at = counts.setdefault(number, np.zeros(width, np.uint8)), np.frombuffer(cells, "<u4")
                again = at[1:][at[1:] == at[:-1]]
                count[at] = np.minimum(count[at] + 1, 2)
                count[again] = 2
        bits = [np.packbits(c == 2, bitorder="little").tobytes() for c in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], ["slice", "bits"])

    merged = texts.mapInArrow(sketch, "slice int, cells binary").repartition(SLICES, "slice").mapInArrow(merge, "slice int, bits binary")
    bits = {r["slice"]: bytes(r["bits"]) for r in merged.collect()}
    return b"".join(bits.get(i, bytes(width // 8)) for i in range(SLICES))


def _spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate([[0], breaks + 1])], places[np.concatenate([breaks, [len(places) - 1]])]


def earlier_windows(keyed: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that also start earlier: ``id``, ``tag``, ``first``, ``last`` (window starts, in words).

    ``keyed`` has ``id``, ``tag`` (tells apart texts of one id) and a binary
    ``text``.  Within a chunk of texts all but a window's first occurrence are
    known to be later ones.  Only first occurrences are compared between
    chunks, so a passage that fills the corpus makes one row for each chunk.
    """
    sketch = keyed.sparkSession.sparkContext.broadcast(repeat_sketch(keyed.select("text"), words))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sketch.value, np.uint8)
        for ids, tags, texts in _chunks(batches):
            windows = Windows(texts, words)
            cells = _cells(windows.cells)
            marked = np.ones(len(windows.cells), bool)
            for row in cells:
                marked &= (bits[row >> np.uint64(3)] >> (row & np.uint64(7)).astype(np.uint8)) & 1 == 1
            keep = np.flatnonzero(marked[windows.group]) if len(windows.at) else windows.at
            at, low, high = windows.at[keep], windows.low[keep], windows.high[keep]
            text = windows.text[at] if len(at) else at
            place = at - windows.first_word[text]
            ids, tags = np.array(ids, np.int64), np.array(tags, np.int64)
            order = np.lexsort([place, tags[text], ids[text], high, low])
            first = np.ones(len(order), bool)
            first[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
            # The same row given twice starts nowhere earlier than itself.
            group = order[first][np.cumsum(first) - 1] if len(order) else order
            same = (ids[text[order]] == ids[text[group]]) & (tags[text[order]] == tags[text[group]]) & (place[order] == place[group])
            # In the order of the texts, where neighbouring rows differ least and are stored in few bytes.
            heads, later = np.sort(order[first]), order[~same]
            yield _rows(ids[text[heads]], tags[text[heads]], 0 * heads, place[heads], low[heads], high[heads] >> np.uint64(32))
            if len(later):
                # One number for text and place, so that runs end with their text.
                begin, end = _spans(np.unique((text[later] << 40) + place[later]))
                of, begin, end = begin >> 40, begin & ((1 << 40) - 1), end & ((1 << 40) - 1)
                yield _rows(ids[of], tags[of], end - begin, begin, _mixed((ids[of] + begin).view(np.uint64)))

    found = keyed.select("id", "tag", "text").mapInArrow(
        candidates, "id bigint, tag bigint, more bigint, first bigint, low bigint, high bigint"
    )
    # Known later occurrences (without a second hash) only pass through; their first hash spreads them.
    earliest = F.min(F.struct("id", "tag", "first")).over(Window.partitionBy("low", "high"))
    later = found.withColumn("earliest", earliest).where("high is null or struct(id, tag, first) > earliest")
    return later.select("id", "tag", "first", (F.col("first") + F.col("more")).alias("last")).sortWithinPartitions("id", "tag", "first")


def _rows(ids, tags, more, first, low, high=None) -> pa.RecordBatch:
    """Runs of ``more`` + 1 windows; what neighbouring rows share stands together, for the shuffle's compression."""
    hashes = [pa.nulls(len(ids), pa.int64()) if h is None else pa.array(h.view(np.int64)) for h in (low, high)]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.asarray(c, np.int64)) for c in (ids, tags, more, first)), *hashes], ["id", "tag", "more", "first", "low", "high"]
    )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, the kept ``text``, ``n_words`` and ``n_removed`` of every document.

    A word goes when a window of ``words`` words that covers it also starts
    earlier: in a document of smaller id, or earlier in the same one.  Windows
    are judged on the texts as given.  Kept words are joined by one space.  A
    null text counts as empty.  Documents without an id come last; documents
    that share an id are told apart by their texts, and rows equal in both get
    equal results.
    """
    last_id = (1 << 63) - 1
    identity = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(last_id)).alias("id"), F.xxhash64(text_col).alias("tag")]
    keyed = docs.select(*identity, F.col(text_col).cast("binary").alias("text"))
    gone = earlier_windows(keyed, words).groupBy("id", "tag").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    joined = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *identity, F.col(text_col).cast("binary").alias("text")).join(gone, ["id", "tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, firsts, lasts = (batch.column(i) for i in range(4))
            kept, totals, removed = [], [], []
            for i, text in enumerate(texts.to_pylist()):
                tokens = (text or b"").split()
                totals.append(len(tokens))
                if firsts[i].is_valid:
                    change = np.zeros(len(tokens) + 1, np.int64)
                    np.add.at(change, firsts[i].values.to_numpy(), 1)
                    np.add.at(change, np.minimum(lasts[i].values.to_numpy() + words, len(tokens)), -1)
                    tokens = [tokens[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(tokens))
                kept.append(b" ".join(tokens))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(kept, pa.binary()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"]
            )

    cleaned = joined.select("doc_id", "text", "first", "last").mapInArrow(cut, "doc_id bigint, text binary, n_words bigint, n_removed bigint")
    return cleaned.withColumn("text", F.col("text").cast("string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of all ``documents`` repeat earlier passages, and a digest of what is left."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
