"""How many tokens a byte-pair tokenizer makes of each text, without making them.

A word starts as its characters in a linked list.  A heap holds each adjacent
pair that has a merge rule; the pair of lowest rank is popped and joined until
none is left.  Each merge shortens the list by one, so the count is the number
of initial symbols less the merges, and no token id is ever looked up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import Memo, table

WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """The length of ``symbols`` once every pair with a rank is merged, lowest rank and leftmost first."""
    size, merges = len(symbols), 0
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, left, right = heappop(heap)
        j = after[i]
        if j >= size or symbols[i] != left or symbols[j] != right:
            continue  # a neighbour was merged since the pair was pushed
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i, symbols[i], symbols[k]))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h, symbols[h], symbols[i]))
    return size - merges


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def plain_form(text: str) -> str:
    """Composed and in lower case, one character at a time: a word's last sigma has no form of its own."""
    return text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))


class TokenCounter:
    """Counts the tokens of texts by the merge rules of a vocabulary file.

    The file is a byte-level BPE with word ends whose pattern never crosses
    white space, so each word is counted once and remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split, _ = rules["pre_tokenizer"]["pretokenizers"]
        self.end = rules["model"]["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(rules["model"]["merges"])}
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in rules["added_tokens"]))
        self.bytes = byte_characters()
        self.by_piece = Memo(self._piece)
        self.by_word = Memo(self._word)

    def _piece(self, piece: str) -> int:
        symbols = [self.bytes[b] for b in piece.encode()]
        symbols[-1] += self.end
        return count_after_merges(symbols, self.ranks)

    def _word(self, word: bytes) -> int:
        text = word.decode(errors="replace")
        parts = self.special.split(text) if "<|" in text else [text]
        count = len(parts) - 1
        for part in parts:
            count += sum(map(self.by_piece.__getitem__, self.pieces.findall(plain_form(part))))
        return count

    def count(self, text: bytes | None) -> int:
        return sum(map(self.by_word.__getitem__, text.split())) if text else 0


_counters = Memo(TokenCounter, limit=4)


def token_count(text: Column | str, path: str) -> Column:
    """The number of tokens in a text column, without added begin or end tokens.

    Special strings inside a text count one each.  Null and empty texts have 0.
    """

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([_counters[path].count(t) for t in texts], dtype="int64")

    return count((F.col(text) if isinstance(text, str) else text).cast("binary"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all ``documents``, and which exceed the token limit."""
    text = F.coalesce("text", F.lit(""))
    return table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count("text", tokenizer_path(WORD_VOCABULARY)).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
