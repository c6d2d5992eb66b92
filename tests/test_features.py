"""Feature encodings, case prefixes and splits against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import statistics
import time
from types import SimpleNamespace

import pytest

from casewise.operators import encoding as enc
from casewise.operators.labels import duration_outcome_labels
from casewise.plans.case_features import prefix_features
from casewise.plans.prefix_models import prefix_vectors
from casewise.operators import sequences as seq
from casewise.operators import splits as spl
from casewise.plans import modelling, prefix_models
from pyspark.sql import functions as F
from tests.logs import LOG_ROWS, event_log, is_nan

CATEGORICAL = ["activity", "org_resource", "product"]
NUMERIC = ["cost", "vip"]


def _number(x):
    if x is None or is_nan(x):
        return None
    return float(x)


def brute_numeric(rows):
    """case -> {feature: value} of the six statistics of ``cost`` and ``vip``."""
    cols = {"cost": 6, "vip": 7}
    out = {}
    for r in rows:
        if r[0] is None:
            continue
        per = out.setdefault(r[0], {a: [] for a in cols})
        for a, i in cols.items():
            v = _number(r[i])
            if v is not None:
                per[a].append(v)
    feats = {}
    for case, per in out.items():
        f = {}
        for a, vals in per.items():
            f[f"{a}_sum"] = sum(vals) if vals else 0.0
            f[f"{a}_mean"] = sum(vals) / len(vals) if vals else 0.0
            f[f"{a}_min"] = min(vals) if vals else 0.0
            f[f"{a}_max"] = max(vals) if vals else 0.0
            f[f"{a}_std"] = statistics.stdev(vals) if len(vals) > 1 else 0.0
            f[f"{a}_count"] = float(len(vals))
        feats[case] = f
    return feats


def brute_presence(rows):
    idx = {"activity": 1, "org_resource": 4, "product": 5}
    out = {}
    for r in rows:
        if r[0] is None:
            continue
        s = out.setdefault(r[0], set())
        for a, i in idx.items():
            if r[i] is not None:
                s.add(f"{a}={r[i]}")
    return out


def test_presence_and_numeric_long_form(spark):
    log = event_log(spark)
    cat, num = enc.attribute_kinds(log)
    assert cat == CATEGORICAL and num == NUMERIC
    presence = {}
    for r in enc.encode_presence(log).collect():
        assert r["value"] == 1.0
        presence.setdefault(r["case_id"], set()).add(r["feature"])
    want = brute_presence(LOG_ROWS)
    assert presence == {c: s for c, s in want.items() if s}
    numeric = {(r["case_id"], r["attribute"]): r for r in enc.encode_numeric(log).collect()}
    for case, feats in brute_numeric(LOG_ROWS).items():
        for a in NUMERIC:
            r = numeric[(case, a)]
            for s in enc.NUMERIC_STATS:
                assert r[s] == pytest.approx(feats[f"{a}_{s}"]), (case, a, s)


def test_vectors_agree_with_long_form(spark):
    log = event_log(spark)
    model = enc.CaseEncoder().fit(log)
    vocab = model.vocabulary()
    fitted = {r["index"]: r["feature"] for r in enc.feature_vocabulary(log).collect()}
    assert [fitted[i] for i in range(len(fitted))] == vocab
    presence_part = vocab[: len(vocab) - len(NUMERIC) * len(enc.NUMERIC_STATS)]
    by_attr = {}
    for f in presence_part:
        by_attr.setdefault(f.split("=", 1)[0], []).append(f.split("=", 1)[1])
    assert list(by_attr) == [a for a in CATEGORICAL if a in by_attr]
    for values in by_attr.values():
        assert values == sorted(values, key=lambda v: v.encode())
    dense = {r["case_id"]: r["features"].toArray() for r in model.transform(log).collect()}
    long = {}
    for r in enc.encode_cases_long(log).collect():
        long.setdefault(r["case_id"], {})[r["feature"]] = r["value"]
    assert set(dense) == {r[0] for r in LOG_ROWS if r[0] is not None}
    for case, vec in dense.items():
        nonzero = {vocab[i]: v for i, v in enumerate(vec) if v != 0.0}
        assert nonzero == pytest.approx(long.get(case, {})), case


def test_encoder_ignores_values_unseen_in_training(spark):
    log = event_log(spark)
    model = enc.CaseEncoder().fit(log.where(F.col("case_id") == "c1"))
    vec = {r["case_id"]: r["features"] for r in model.transform(log).collect()}
    assert vec["c2"].size == model.size()
    names = model.vocabulary()
    assert "org_resource=r3" not in names
    assert vec["c2"].toArray()[names.index("activity=Accepted")] == 1.0


def brute_positions(rows):
    cases = {}
    for r in rows:
        if r[0] is not None:
            cases.setdefault(r[0], []).append(r)

    def key(r):
        return (r[2] is None, r[2].timestamp() if r[2] else 0, r[3] is None, r[3] or 0)

    return {c: sorted(v, key=key) for c, v in cases.items()}


@pytest.mark.parametrize("max_len", [1, 2, 20])
def test_prefix_events(spark, max_len):
    got = {}
    for r in seq.case_prefixes(event_log(spark), max_len).collect():
        got.setdefault((r["case_id"], r["prefix_len"]), []).append((r["pos"], r["activity"]))
    want = {}
    for case, events in brute_positions(LOG_ROWS).items():
        for k in range(1, min(len(events), max_len) + 1):
            want[(case, k)] = [(i + 1, e[1]) for i, e in enumerate(events[:k])]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_transitions_and_repeats(spark):
    log = event_log(spark)
    got = {(r["case_id"], r["feature"]): r["n"] for r in seq.transitions(log).collect()}
    want = {}
    for case, events in brute_positions(LOG_ROWS).items():
        for a, b in zip(events, events[1:]):
            name = f"{a[1] or 'null'}->{b[1] or 'null'}"
            want[(case, name)] = want.get((case, name), 0) + 1
    assert got == want
    reps = {(r["case_id"], r["feature"]): r["n"] for r in seq.repeat_counts(log).collect()}
    want_reps = {}
    for r in LOG_ROWS:
        if r[0] is not None and r[1] is not None:
            k = (r[0], f"activity#{r[1]}")
            want_reps[k] = want_reps.get(k, 0) + 1
    assert reps == want_reps


def _cases(spark, n_pos, n_neg):
    rows = [(f"p{i}", 1) for i in range(n_pos)] + [(f"n{i}", 0) for i in range(n_neg)]
    return rows, spark.createDataFrame(rows, "case_id string, outcome int")


def brute_stratified(rows, test_size, seed):
    n = len(rows)
    t = -(-int(test_size * 1000) * n // 1000)
    counts = {}
    for _, y in rows:
        counts[y] = counts.get(y, 0) + 1
    quota = {c: t * k // n for c, k in counts.items()}
    left = t - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(t * counts[c] % n), c))[:left]:
        quota[c] += 1
    out = {}
    for c in counts:
        members = sorted(
            (hashlib.md5(f"{seed}:{case}".encode()).hexdigest(), case) for case, y in rows if y == c
        )
        for i, (_, case) in enumerate(members):
            out[case] = "test" if i < quota[c] else "train"
    return out


@pytest.mark.parametrize("n_pos,n_neg", [(7, 5), (50, 3), (5, 5)])
def test_stratified_split_matches_rule(spark, n_pos, n_neg):
    rows, cases = _cases(spark, n_pos, n_neg)
    got = {r["case_id"]: r["split"] for r in spl.stratified_split(cases).collect()}
    assert got == brute_stratified(rows, 0.2, 42)
    again = {r["case_id"]: r["split"] for r in spl.stratified_split(cases).collect()}
    assert again == got


def test_three_way_split_sides(spark):
    rows, cases = _cases(spark, 40, 23)
    got = {r["case_id"]: r["split"] for r in spl.three_way_split(cases).collect()}
    two_way = brute_stratified(rows, 0.2, 42)
    assert {c for c, s in got.items() if s == "test"} == {c for c, s in two_way.items() if s == "test"}
    m = sum(1 for s in got.values() if s != "test")
    assert sum(1 for s in got.values() if s == "validation") == math.ceil(0.125 * m)
    for y in (0, 1):
        sides = {got[c] for c, yy in rows if yy == y}
        assert sides == {"train", "validation", "test"}


@pytest.mark.parametrize("n_pos,n_neg", [(5, 1), (2, 2)])
def test_split_refuses_sides_that_cannot_hold_every_class(spark, n_pos, n_neg):
    _, cases = _cases(spark, n_pos, n_neg)
    with pytest.raises(ValueError):
        spl.stratified_split(cases)


def test_time_ordered_split_holds_out_latest(spark):
    import datetime as dt

    rows = [(f"c{i}", dt.datetime(2024, 1, 1 + i % 9, i % 24)) for i in range(23)] + [("late", None)]
    cases = spark.createDataFrame(rows, "case_id string, case_start timestamp")
    got = {r["case_id"]: r["split"] for r in spl.time_ordered_split(cases).collect()}
    n_test = math.ceil(0.2 * len(rows))
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    assert {c for c, _ in order[-n_test:]} == {c for c, s in got.items() if s == "test"}


@pytest.mark.parametrize("max_len", [1, 3, 20])
def test_prefix_features_equal_encoding_of_copied_prefixes(spark, max_len):
    log = event_log(spark)
    copied = enc.encode_cases_long(
        seq.prefix_events(log, max_len), keys=("case_id", "prefix_len"), exclude=("pos", "n_events")
    )
    direct = seq.prefix_features_long(log, max_len)

    def rows(df):
        return sorted(
            (r["case_id"], int(r["prefix_len"]), r["feature"], round(r["value"], 9)) for r in df.collect()
        )

    assert rows(direct) == rows(copied)


def test_encoded_cases_equal_the_vectors(spark, sf0001):
    log = modelling.incident_log(spark, sf0001)
    vectors = {r["case_id"]: r["features"] for r in enc.CaseEncoder().fit(log).encode(log).collect()}
    got = modelling.encode_cases(spark, sf0001).collect()
    assert len(got) == len(vectors)
    for r in got:
        dense = vectors[r["case_id"]].toArray()
        assert r["size"] == len(dense) and r["indices"] == dense.nonzero()[0].tolist()
        assert r["values"] == pytest.approx(dense[r["indices"]].tolist())


def test_attribute_names_with_dots(spark):
    log = event_log(spark).withColumnsRenamed({"cost": "cost.total", "product": "product.code"})
    renamed = {(r["case_id"], r["feature"].replace(".total", "").replace(".code", ""), r["value"]) for r in enc.encode_cases_long(log).collect()}
    assert renamed == {tuple(r) for r in enc.encode_cases_long(event_log(spark)).collect()}
    assert enc.encode_numeric(log).where("attribute = 'cost.total'").count() > 0
    assert enc.CaseEncoder().fit(log).encode(log).count() == enc.encode_numeric(log).select("case_id").distinct().count()


def test_outcomes_join_cases_before_prefixes_are_listed(spark):
    log = event_log(spark)
    labels = duration_outcome_labels(log)
    got = prefix_features(log, labels, 3)
    want = seq.prefix_features_long(log, 3).join(labels.select("case_id", "outcome"), "case_id", "left")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))
    joins = []
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Join" in line:
            joins.append(line)
        assert "explode(sequence" not in line or not joins, plan


def test_prefix_vectors_hold_the_features_of_each_prefix(spark, monkeypatch):
    log = event_log(spark)
    split = duration_outcome_labels(log).select("case_id", "outcome", F.lit("train").alias("split"))
    names = {r["index"]: r["feature"] for r in enc.feature_vocabulary(log).collect()}
    want = {}
    for r in seq.prefix_features_long(log, 3).collect():
        want.setdefault((r["case_id"], r["prefix_len"]), {})[r["feature"]] = r["value"]
    # The vectors come straight from the cases, not from a row for each feature of each prefix.
    monkeypatch.setattr(seq, "prefix_features_long", None)
    got = {}
    for r in prefix_vectors(log, split, 3).collect():
        v = r["features"]
        assert list(v.indices) == sorted(v.indices) and v.size == len(names)
        got[r["case_id"], r["prefix_len"]] = {names[i]: x for i, x in zip(v.indices, v.values)}
    assert got == want


class Fits:
    """Stands in for the fits of three candidates and counts how many run at once."""

    def __init__(self):
        self.left, self.running, self.most = iter(range(3)), 0, 0

    def __next__(self):
        index = next(self.left)
        self.running += 1
        self.most = max(self.most, self.running)
        time.sleep(0.2)
        self.running -= 1
        return index, index


def test_many_training_vectors_are_held_by_one_fit_at_a_time(spark, monkeypatch):
    fits = Fits()
    monkeypatch.setattr(prefix_models, "white_box", lambda: SimpleNamespace(regParam="reg", fitMultiple=lambda train, maps: fits))
    monkeypatch.setattr(prefix_models, "_scored", lambda model, vectors: model)
    monkeypatch.setattr(prefix_models, "_accuracy", lambda model: (0.5, 0.9, 0.9)[model])
    monkeypatch.setattr(prefix_models, "SIDE_BY_SIDE_ROWS", 2)
    assert prefix_models.tune_penalty(spark.range(3), None) == 1
    assert fits.most == 1
