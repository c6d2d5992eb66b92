"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window of a text that is shorter with the toxic dictionary than with the
ordinary one resembles toxic text; the largest such saving of any window is
turned into a score by how often each saving was toxic among labelled texts
that trained neither dictionary.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import Memo, table

#: Bounds of the labelled sample that trains the classifier.
SAMPLE_TOXIC = 3_000
SAMPLE_ORDINARY = 6_000
THRESHOLD = 0.7
TOXIC_DICTIONARY_BYTES = 4_096
ORDINARY_DICTIONARY_BYTES = 16_384
#: Ordinary training texts are cut into samples of so many words, as a dictionary is built from many short ones.
SAMPLE_WORDS = 400
#: Toxic training texts are reduced to words that are at least this many times as frequent in toxic texts.
CONTRAST = 8
#: Toxic texts that must share a word before it counts: this many, or this part of them.
LEAST_TEXTS, LEAST_SHARE = 3, 0.01
#: Words with the same first bytes count as one, as inflected forms mostly share them.
STEM_BYTES = 5
_LETTERS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
#: Both dictionaries and all windows end with this.  A block is then always compressed, so that
#: its fixed cost hides no short match, and the last bytes, which are never matched, are not the window's.
_END = bytes(range(1, 33))
_SETTINGS = dict(compression_level=6, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)


def _windows(text: bytes | None) -> list[bytes]:
    """A text's words in lower case, the unit that is compressed."""
    return _LETTERS.findall(text.lower()) if text else []


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The text part of a trained dictionary.

    Its entropy tables are left out: they would shorten either kind of text by
    its letters alone.  They come before the text, which fills the end.
    """
    if sum(map(len, samples)) < 8 * size or len(samples) < 20:
        return b"".join(samples)[-size:]  # too little to choose from
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]
    return trained[300:]


def _telling_stems(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> set[bytes]:
    """Beginnings of words that set toxic texts apart from ordinary ones.

    What both kinds of text have in common tells nothing.  Of those that are
    CONTRAST times as frequent in toxic texts, the one that most texts share is
    taken first; each one taken halves the weight of its texts, so that the many
    words which copies of one text share do not crowd out the rest.
    """
    plain = Counter(stem for words in ordinary for stem in {w[:STEM_BYTES] for w in words})
    texts: dict[bytes, list[int]] = {}
    for i, words in enumerate(toxic):
        for stem in {w[:STEM_BYTES] for w in words}:
            texts.setdefault(stem, []).append(i)
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    rate = lambda n, of: (n + 0.5) / (len(of) + 1)
    heap = [(-len(t), w) for w, t in texts.items() if len(t) >= least and rate(len(t), toxic) >= CONTRAST * rate(plain[w], ordinary)]
    heapify(heap)
    weight, chosen = [1.0] * len(toxic), set()
    while heap:
        _, stem = heappop(heap)
        gain = sum(weight[i] for i in texts[stem])
        if heap and gain < -heap[0][0]:
            heappush(heap, (-gain, stem))  # its texts lost weight since; look at it again in its turn
            continue
        if gain < least / 2:
            break
        chosen.add(stem)
        for i in texts[stem]:
            weight[i] /= 2
    return chosen


@dataclass
class CompressionClassifier:
    """Two dictionaries, and the toxic share for each number of bytes saved (0, 1, 2, ...)."""

    toxic: bytes
    ordinary: bytes
    shares: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self) -> None:
        self.saving = Memo(self._saving)
        self.compressors = None

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "shares": self.shares}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _saving(self, window: bytes) -> int:
        if self.compressors is None:
            settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
            self.compressors = [
                zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d + _END, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
                for d in (self.ordinary, self.toxic)
            ]
        ordinary, toxic = (len(c.compress(b" " + window + b" " + _END)) for c in self.compressors)
        return max(0, ordinary - toxic)

    def largest_saving(self, text: bytes | None) -> int:
        return max(map(self.saving.__getitem__, _windows(text)), default=0)

    def score(self, text: bytes | None) -> float:
        return self.shares[min(self.largest_saving(text), len(self.shares) - 1)]


def fit(texts: list[bytes | None], toxic: list[int]) -> CompressionClassifier:
    """A classifier from labelled texts; a label is toxic when it is 1.

    Two thirds of the texts train the dictionaries, the rest the thresholds.  Without
    texts of both labels every score is the share of toxic ones, 0 without any.
    """
    rows = list(zip(texts, toxic))
    train, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    kinds = {label: [_windows(t) for t, y in train if (y == 1) == label] for label in (True, False)}
    own = _telling_stems(kinds[True], kinds[False])
    apart = [b" " + b" ".join(kept) + b" " for words in kinds[True] if (kept := [w for w in words if w[:STEM_BYTES] in own])]
    plain = [b" " + b" ".join(words[at:at + SAMPLE_WORDS]) + b" " for words in kinds[False] for at in range(0, len(words), SAMPLE_WORDS)]
    model = CompressionClassifier(_dictionary(apart, TOXIC_DICTIONARY_BYTES), _dictionary(plain, ORDINARY_DICTIONARY_BYTES))
    # Ordinary words that still come out shorter resemble toxic ones by accident; the ordinary dictionary gets them too.
    alike = Counter(w for words in kinds[False] for w in set(words) if model.saving[w])
    likeness = b" ".join(w for w, _ in reversed(alike.most_common(ORDINARY_DICTIONARY_BYTES // 16)))
    model = CompressionClassifier(model.toxic, model.ordinary + b" " + likeness + b" ")
    savings = [(model.largest_saving(t), y == 1) for t, y in held]
    prior = sum(y for _, y in savings) / max(1, len(savings))
    shares: list[float] = []
    for saved in range(max((s for s, _ in savings), default=0) + 1):
        # Few texts save exactly so much; those that save more lend them one more text.
        more = [y for s, y in savings if s >= saved] if saved else [prior]
        same = [y for s, y in savings if s == saved]
        shares.append(max([*shares[-1:], (sum(same) + sum(more) / len(more)) / (len(same) + 1)]))
    model.shares = shares
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, ordinary: int = SAMPLE_ORDINARY) -> CompressionClassifier:
    """Fit on a bounded sample of the labelled documents, the same one in each run.

    ``labels`` has ``doc_id`` and ``toxic``.  Only the sampled texts leave the cluster.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = lambda label, n: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = draw(1, toxic).unionAll(draw(0, ordinary))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"), "toxic")
    rows = sorted(sample.collect(), key=lambda r: r["key"])
    return fit([bytes(r["text"]) if r["text"] is not None else None for r in rows], [r["toxic"] for r in rows])


def toxicity_score(text: str, model: CompressionClassifier) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts score as texts that save nothing."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.col(text).cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation: about a third of all ids; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """The classifier of a data folder, from its labels outside the evaluation third."""
    return fit_on_sample(docs, table(spark, data_dir, "labels").where(~held_out()))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of all ``documents``."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", trained_model(spark, docs, data_dir)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
