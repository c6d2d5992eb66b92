"""Conversation tree, periodic runs and text quality against plain Python, on rows built to be odd."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import conversation_trie, periodic_runs, quality

TURNS = "conv_id bigint, turn int, role string, text string, n_convs string, key string"


def clashing(rows):
    return [(*row, "clash", "clash") for row in rows]


def made_up_turns():
    """Chat turns made up for the test: copies, long conversations, nulls, repeated rows and numbers."""
    draw = random.Random(4)
    rows = []
    for c in range(0, 9000, 30):
        script = draw.choice(["hello", "hi", "hé"]) if c % 4 else "hello"
        rows += [(c, t, "user" if t % 2 else "assistant", f"{script} {draw.randrange(2) if t > 1 else 0}") for t in range(draw.randrange(1, 7))]
    rows += [(c, t, "user", "copied") for c in range(1, 9000, 100) for t in range(3)]
    rows += [(c, t, "user", f"long {t}" if t < 40 else f"long {t} {c}") for c in (-5, 7, 8) for t in range(60)]
    rows += [(10**12, None, None, None), (10**12, None, None, None), (10**12, 1, "user", ""), (10**12 + 1, 2, None, None), (None, 1, "user", "lost")]
    draw.shuffle(rows)
    return rows


def brute_tree(rows, more=()):
    own = {c: [] for c in more}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for c, turns in own.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends.setdefault(path, []).append(c)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    below = {path: [0, 0, 0] for path in members}
    for path in sorted(members, key=len, reverse=True):
        totals = below[path]
        totals[1] = totals[1] or 1
        if path:
            totals[2] += (len(members[path]) - 1) * len(path[-1][1].encode())
            above = below[path[:-1]]
            above[0] += 1
            above[1] += totals[1]
            above[2] += totals[2]
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).digest()
    return sorted(
        (min(m), len(path), min(members[path[:-1]]) if path else None, len(m), *below[path], digest(path)) for path, m in members.items()
    )


def tree(df, more=None):
    return sorted(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in conversation_trie.conversation_trie(df, more).collect())


@pytest.mark.parametrize("shards", ["1", "13"])
def test_conversation_trie(spark, shards):
    rows = made_up_turns()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        df = spark.createDataFrame(clashing(rows), TURNS)
        assert tree(df) == brute_tree(rows)
        empty = spark.createDataFrame([(3,), (7,)], "conv_id bigint")
        assert tree(df, empty) == brute_tree(rows, [3, 7])
        assert tree(spark.createDataFrame([], TURNS)) == []
        assert tree(spark.createDataFrame([], TURNS), empty) == brute_tree([], [3, 7])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def brute_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = period
        while i < n:
            j = i
            while j < n and words[j] == words[j - period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                found.setdefault((i - period, j), period)  # smaller periods come first
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_all_diagonals():
    draw = random.Random(8)
    for _ in range(3000):
        letters, n, words = draw.randint(1, 4), draw.randint(0, 90), []
        while len(words) < n:
            if words and draw.random() < 0.7:
                period = draw.randint(1, min(len(words), 30))
                for _ in range(draw.randint(1, 3 * period)):
                    words.append(words[-period])
            else:
                words += [draw.randrange(letters) for _ in range(draw.randint(1, 12))]
        assert periodic_runs.find_runs(np.array(words[:n], dtype=np.uint64)) == brute_runs(words[:n])


def test_one_word_many_times_is_quick():
    assert periodic_runs.find_runs(np.zeros(500_000, dtype=np.uint64)) == [(0, 500_000, 1)]


def test_periodic_runs_of_texts(spark):
    texts = [None, "", " \t\n", "a b c " * 5 + "end", "x\x1cy z " * 12, "one two", "one two", "w " * 20_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = df.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).orderBy("doc_id").select("found.*").collect()
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (0, [], ""), (0, [], ""), (0, [], ""),
        (16, [(0, 15, 3)], "a b c end"),
        (12, [(0, 12, 1)], "x\x1cy z"),
        (2, [], "one two"), (2, [], "one two"),
        (20_000, [(0, 20_000, 1)], "w"),
    ]


def test_quality_of_held_out_texts(spark, sf001):
    scored = quality.quality(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.7)").count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    right = {r.quality: r.right for r in scored.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] >= 0.98 and right[0] >= 0.9


def test_discriminant_equals_normal_densities(spark):
    draw = np.random.default_rng(2)
    size = len(quality.STATISTICS)
    values = {0: draw.normal(size=(400, size)) @ draw.normal(size=(size, size)), 1: draw.normal(1, size=(600, size))}
    rows = [(i + 1000 * label, *map(float, v), label) for label, part in values.items() for i, v in enumerate(part)]
    names = ", ".join(f"{name} double" for name in quality.STATISTICS)
    df = spark.createDataFrame(rows, f"doc_id bigint, {names}, label int")
    model = quality.fit(df.drop("label"), df.select("doc_id", "label"))
    within = sum(np.cov(v.T, bias=True) * len(v) for v in values.values()) / 1000
    logs = []
    for part in values.values():
        spread = 0.9 * np.cov(part.T, bias=True) + 0.1 * within + 1e-4 * np.eye(size)
        away = values[1] - part.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        logs.append(np.log(len(part) / 1000) - (distance + np.linalg.slogdet(spread)[1]) / 2)
    assert np.allclose(model.score(values[1]), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_quality_without_texts_or_labels(spark):
    texts = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "word " * 9000, 5)], "doc_id bigint, text string, words int")
    measured = texts.select("doc_id", quality.text_statistics("text").alias("m")).select("doc_id", "m.*")
    assert measured.where(" or ".join(f"{name} is null or isnan({name})" for name in quality.STATISTICS)).count() == 0
    none = spark.createDataFrame([], "doc_id bigint, label int")
    one = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 0)], "doc_id bigint, label int")
    for labels, share in ((none, 0.0), (one, 1.0)):
        assert {r.s for r in measured.select(quality.quality_score(quality.fit(measured, labels)).alias("s")).collect()} == {share}
    assert measured.limit(0).select(quality.quality_score(quality.fit(measured.limit(0), one)).alias("s")).collect() == []
