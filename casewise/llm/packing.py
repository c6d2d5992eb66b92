"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into pieces first.  Pieces are dealt at
random to groups of bounded size, and each group is packed on its own: a
best-fit solution is the incumbent, and where the bound on wasted places does not
prove it optimal, all pieces are packed anew by filling each sequence as far as
possible around the largest piece left.  The search branches on how many of the
largest pieces share sequences only among themselves, and drops every branch
whose bound is no better than the incumbent.  Bin completion then looks for a
better solution of all sequences whose waste could save one, a few at a time.  It
branches on the undominated fillings around the largest piece left and drops
every branch whose waste already costs a sequence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from operator import neg
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casewise.llm.storage import Memo, stored, table
from casewise.llm.token_counts import WORD_VOCABULARY, byte_characters, plain_form, tokenizer_path

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 20_000
SEARCH_NODES = 2_000
REOPENED, REOPENED_NODES = 32, 50
SPLITS = 16
FILLINGS = 8
_TRAILING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, for vocabularies whose tokens never cross white space.

    Each word is encoded once by the tokenizer and remembered.  Words of letters
    alone, nearly all, go straight to its merges.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.bytes = byte_characters()
        self.by_letters = Memo(self._letters)
        self.by_text = Memo(self._text)
        self.by_word = Memo(self._word)

    def _letters(self, plain: str) -> bytes:
        symbols = plain if plain.isascii() else "".join(map(self.bytes.__getitem__, plain.encode()))
        return b"".join(t.id.to_bytes(4, "little") for t in self.merges.tokenize(symbols))

    def _text(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        core = text.rstrip(_TRAILING)
        if core.isalpha() and (plain := plain_form(core)).isalpha():
            # A run of punctuation after a letter is a token group of its own.
            return self.by_letters[plain] + self.by_text[text[len(core):]]
        return self.by_text[text]

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.by_word.__getitem__, text.split())) if text else b""


_encoders = Memo(WordEncoder, limit=4)


def token_pieces(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut after every ``length`` ids.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null
    or empty text gives one piece with only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders[path]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                if size > 1 << 24:
                    yield _pieces(rows)
                    rows, size = [], 0
            yield _pieces(rows)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of ``lengths``, longest first, each put where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a bin with r places left exists
    for size in sorted(lengths, reverse=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(size)
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    return bins


def fullest(sizes: list[int], left: Counter, room: int, mixed: Random | None = None) -> list[int]:
    """The pieces that fill ``room`` best, of ``left`` pieces of each of ``sizes`` (descending).

    Of fillings that are equally good it takes the one of large pieces, or any if ``mixed`` is given.
    """
    fitting = sizes[bisect_left(sizes, -room, key=neg):]
    if mixed:
        mixed.shuffle(fitting)
    reached, steps = 1, []  # bit n is set when pieces of n places in all exist
    for size in fitting:
        for _ in range(min(left[size], room // size)):
            more = (reached | reached << size) & ((2 << room) - 1)
            if more == reached:
                break
            steps.append((size, reached))
            reached = more
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen[::-1]


def fill_around_largest(lengths: list[int], capacity: int, mixed: Random | None = None) -> list[list[int]]:
    """Bins of ``lengths``, each filled as far as possible around the largest piece left."""
    left = Counter(lengths)
    sizes = sorted(left, reverse=True)
    bins: list[list[int]] = []
    while sizes:
        largest = sizes[0]
        left[largest] -= 1
        filling = Counter([largest, *fullest(sizes, left, capacity - largest, mixed)])
        left[largest] += 1
        # The same filling serves as long as there are pieces for it.
        times = min(left[s] // n for s, n in filling.items())
        bins += [list(filling.elements()) for _ in range(times)]
        for size, n in filling.items():
            left[size] -= n * times
            if not left[size]:
                del sizes[bisect_left(sizes, -size, key=neg)]
    return bins


def least_bins(lengths: list[int], capacity: int) -> int:
    """A number of bins that ``lengths`` need at least.

    For each limit up to half a bin: pieces that leave less room than the limit have
    a bin of their own, others over half a bin have one each, and what the rest
    down to the limit has beyond their room needs more.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    number, places = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    limit, half = np.arange(1, capacity // 2 + 1), capacity // 2
    middle = number[capacity - limit] - number[half]
    room = middle * capacity - (places[capacity - limit] - places[half])
    more = -(-(places[half] - places[limit - 1] - room) // capacity)
    return int(max(-(-places[-1] // capacity), number[-1] - number[half] + more.max(initial=0)))


def fillings(left: Counter, sizes: list[int], room: int, count: int = FILLINGS) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` from the sizes left, fullest first, that no single larger piece improves."""
    found: set[tuple[int, ...]] = set()

    def add(chosen: tuple[int, ...], room: int, start: int, width: int) -> None:
        options = 0
        for i in range(start, len(sizes)):
            size = sizes[i]
            if size <= room and left[size] > chosen.count(size):
                add((*chosen, size), room - size, i, max(1, width // 2))
                options += 1
                if options == width or len(found) >= 4 * count:
                    break
        if not options:
            found.add(chosen)

    add((), room, 0, count)
    undominated = [f for f in found if not any(
        left[larger] > f.count(larger) for size in set(f) for larger in range(size + 1, size + room - sum(f) + 1)
    )]
    return sorted(undominated or found, key=sum, reverse=True)[:count]


def split_by_size(lengths: list[int], capacity: int, best: list[list[int]]) -> list[list[int]]:
    """``best``, or fewer bins where a number of the largest pieces lie apart from the rest.

    Pieces of similar lengths waste least when the largest fill bins in pairs, say, and
    the others in threes.  The rest is filled by any of equally good fillings, so that
    its lengths stay as mixed as they were.  Numbers are tried evenly first, then ever closer
    to the best one; those whose lower bound is no better than ``best`` are passed over.
    """
    ordered = sorted(lengths, reverse=True)
    least, tried, centre = least_bins(lengths, capacity), set(), 0
    step = max(1, len(ordered) // SPLITS)
    waiting = list(range(0, len(ordered), step))
    while waiting and len(best) > least:
        for at in waiting:
            large, small = ordered[:at], ordered[at:]
            tried.add(at)
            if (least_bins(large, capacity) if large else 0) + least_bins(small, capacity) < len(best):
                bins = best_fit(large, capacity) + fill_around_largest(small, capacity, Random(at))
                if len(bins) < len(best):
                    best, centre = bins, at
        step //= 2
        waiting = [at for at in (centre - step, centre + step) if step and 0 < at < len(ordered) and at not in tried]
    return best


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of ``lengths`` (each from 1 to ``capacity``), as few as best fit, fullest fillings and bin completion find.

    A solution that reaches the lower bound is returned at once.  Otherwise the best
    one found is completed anew, REOPENED bins at a time, those with most room first.
    Bins whose room together is less than a bin cannot save one and stay as they are.
    """
    bins, least = best_fit(lengths, capacity), least_bins(lengths, capacity)
    if len(bins) > least:
        bins = min(bins, fill_around_largest(lengths, capacity), key=len)
    if len(bins) > least:
        bins = split_by_size(lengths, capacity, bins)
    at, nodes = 0, SEARCH_NODES
    bins.sort(key=sum)
    while len(bins) > least:
        opened = bins[at:at + REOPENED]
        if len(opened) * capacity - sum(map(sum, opened)) < capacity:
            break
        better = complete_bins([x for b in opened for x in b], capacity, nodes)
        if len(better) < len(opened):
            bins[at:at + REOPENED] = better
            bins.sort(key=sum)
            at = 0
        else:
            at, nodes = at + REOPENED, REOPENED_NODES
    return bins


def complete_bins(lengths: list[int], capacity: int, nodes: int = SEARCH_NODES) -> list[list[int]]:
    """Bins of ``lengths`` (each from 1 to ``capacity``), as few as the search finds.

    The best-fit solution is returned at once when the total, or the pieces over
    half a bin, prove that no fewer bins will do.  ``nodes`` bounds the search
    for a better one, never what is packed.
    """
    best = best_fit(lengths, capacity)
    least = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))
    left, done = Counter(lengths), []

    def search(waste: int) -> bool:
        nonlocal best, nodes
        nodes -= 1
        sizes = sorted((s for s, n in left.items() if n), reverse=True)
        if not sizes:
            if len(done) < len(best):
                best = [list(b) for b in done]
            return len(best) <= least
        rest = best_fit(list(left.elements()), capacity)
        if len(done) + len(rest) < len(best):
            best = [*map(list, done), *rest]
        largest = sizes[0]
        left[largest] -= 1
        for filling in fillings(left, sizes, capacity - largest):
            lost = waste + capacity - largest - sum(filling)
            # With one bin fewer than the incumbent, no more than this can stay empty.
            if len(best) <= least or nodes <= 0 or lost > (len(best) - 1) * capacity - sum(lengths):
                break
            left.subtract(filling)
            done.append([largest, *filling])
            search(lost)
            done.pop()
            left.update(filling)
        left[largest] += 1
        return len(best) <= least or nodes <= 0

    if len(best) > least:
        search(0)
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` has a column ``length`` from 1 to ``capacity``.  Sequence ids are
    distinct, not consecutive; offsets in a sequence start at 0 without gaps.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-rows.count() // GROUP_PIECES))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        waiting: dict[int, list[int]] = {}
        for row, length in zip(group["_row"], group["length"]):
            waiting.setdefault(length, []).append(row)
        places = []
        for number, sizes in enumerate(pack_lengths(group["length"].tolist(), capacity)):
            offset = 0
            for size in sizes:
                places.append((waiting[size].pop(), (int(key[0]) << 32) + number, offset))
                offset += size
        return pd.DataFrame(places, columns=["_row", "sequence_id", "offset"])

    group = F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group")
    places = rows.select("_row", "length", group).groupBy("_group").applyInPandas(place, "_row bigint, sequence_id bigint, offset bigint")
    return rows.drop("sequence_id", "offset").join(places, "_row").drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of all ``documents`` lie in sequences of 4096, with a checksum of each piece's ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_path(WORD_VOCABULARY))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
