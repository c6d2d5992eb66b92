"""Stretches of text that repeat themselves with a fixed period, and texts without the repeats.

A run is a longest stretch of words in which each word equals the one a period
before it.  Comparing every word with all its earlier occurrences gives match
lengths along diagonals, one for each lag between two occurrences.  A diagonal
ends at its first mismatch, and a run comes out there if the match was long
enough.  A text of n equal words has n * n / 2 such matches, so only diagonals
that can still give a run are opened: a match counts once it covers half the
lag.  Runs themselves are found exactly, as each open diagonal is followed word
by word in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit value for each pair of values; unequal pairs rarely share one."""
    h = first * np.uint64(0x9E3779B97F4A7C15) + second
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def _earlier(context: np.ndarray) -> np.ndarray:
    """For each place, the last earlier place with the same value, or -1."""
    order = np.argsort(context, kind="stable")
    same = context[order[1:]] == context[order[:-1]]
    before = np.full(len(context), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def _openings(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which a diagonal opens, for words given as numbers.

    A run of period p has p words that equal those p before.  So some stretch
    of ``size`` words, from half of p up to p, occurs again at that lag.  If its
    nearest earlier occurrence is closer than half its size, the stretch repeats
    itself, and only that occurrence matters; else few others lie within reach.
    """
    size = LEAST_WORDS // 2
    context = words
    for back in range(1, size):
        context = _mixed(context[:-1], words[back:])
    while len(words) >= 2 * size:
        before = _earlier(context)
        at = np.flatnonzero(before >= 0)
        if not len(at):
            return  # nothing of this size occurs twice, and so nothing longer does
        source = before[at]
        lag = at - source
        near = lag < 2 * size
        # In a repeating stretch the next place has the same lag and is on the same diagonal.
        fresh = near & np.r_[True, (np.diff(at) != 1) | (np.diff(lag) != 0)]
        yield at[fresh] + size - 1, lag[fresh]
        apart = near & (2 * lag > size)
        at, source = at[apart], before[source[apart]]
        while len(at):
            reach = (source >= 0) & (at - source < 2 * size)
            at, source = at[reach], source[reach]
            yield at + size - 1, at - source
            source = before[source]
        context = _mixed(context[:-size], context[size:])
        size *= 2


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many values agree from the start on."""
    done, step = 0, 64
    while done < len(left):
        unequal = left[done : done + step] != right[done : done + step]
        if unequal.any():
            return done + int(unequal.argmax())
        done, step = done + step, 4 * step
    return len(left)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of a text, by start and then period.

    Words are given as unsigned 64-bit numbers, equal for equal words.
    """
    opened = list(_openings(words)) if len(words) >= LEAST_WORDS else []
    if not opened:
        return []
    places, lags = (np.concatenate(part) for part in zip(*opened))
    ends: dict[int, int] = {}
    runs: dict[tuple[int, int], int] = {}
    for key in np.unique(places * len(words) + lags).tolist():
        place, lag = divmod(key, len(words))
        if place < ends.get(lag, 0):
            continue  # this diagonal was followed beyond here
        end = place + _matching(words[place:], words[place - lag : len(words) - lag])
        start = place - _matching(words[lag:place][::-1], words[: place - lag][::-1]) - lag
        ends[lag] = end
        if end - start >= max(LEAST_WORDS, 2 * lag):
            # The same stretch also matches at multiples of its period.
            runs[start, end] = min(lag, runs.get((start, end), lag))
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, repeated in zip(words, np.cumsum(change).tolist()) if not repeated]


def _numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words, different ones for different words."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, words, count()), dtype=np.uint64, count=len(words))


def periodic_runs(text: str) -> Column:
    """The runs of a text column, and the text without their repeats.

    The struct holds ``n_words``, ``runs`` (start as a word number from 0, length
    and smallest period, by start and then period) and ``collapsed``: the words
    that no run holds after its first period, joined by single spaces.  Words
    are what ASCII white space separates.  Null and empty texts have no words,
    no runs and an empty rest.  Rows are independent of each other, and a text
    takes memory in proportion to its length.
    """

    @F.pandas_udf(f"n_words bigint, runs {RUN_TYPE}, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.split() if text else []
            runs = find_runs(_numbered(words))
            kept = b" ".join(without_repeats(words, runs)).decode(errors="replace")
            rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs], kept))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return collapse(F.col(text).cast("binary"))
