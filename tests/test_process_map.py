"""The process map, variants and workload against plain Python over the smallest log."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import pytest

from casewise.plans import process_map
from casewise.plans.incident import case_durations


@pytest.fixture(scope="module")
def cases(spark, sf0001):
    latest = {}
    for r in spark.read.parquet(f"{sf0001}/incident_events.parquet").selectExpr("*", "unix_micros(time_timestamp) as at").collect():
        if r.event_id not in latest or r.ingested_at > latest[r.event_id].ingested_at:
            latest[r.event_id] = r
    found = defaultdict(list)
    for r in sorted(latest.values(), key=lambda r: (r["at"] is None, r["at"] or 0, r.event_id)):
        if r.case_concept_name is not None:
            found[r.case_concept_name].append((r.concept_name, r["at"]))
    return found


def test_directly_follows_graph(spark, sf0001, cases):
    waits = defaultdict(list)
    for events in cases.values():
        for (a, t), (b, u) in zip(events, events[1:]):
            waits[a, b].append(None if t is None or u is None else u - t)
    expected = {k: (len(w), median(known) if (known := [x for x in w if x is not None]) else None) for k, w in waits.items()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in process_map.directly_follows_graph(spark, sf0001).collect()} == expected


def test_trace_variants(spark, sf0001, cases):
    expected = Counter(tuple(a for a, _ in events) for events in cases.values())
    found = process_map.trace_variants(spark, sf0001).collect()
    assert {tuple(r.activities): r.n_cases for r in found} == expected
    assert sum(r.percentage for r in found) == pytest.approx(100)


def test_duration_bands_and_open_cases(spark, sf0001):
    times = [r for r in case_durations(spark, sf0001).selectExpr("duration_us", "unix_micros(case_start) a", "unix_micros(case_end) b").collect() if r.duration_us is not None]
    bands = Counter(r.duration_us // 86_400_000_000 for r in times)
    found = sorted(process_map.case_duration_histogram(spark, sf0001).collect())
    assert [tuple(r) for r in found] == [(86400 * i, 86400 * (i + 1), bands[i]) for i in range(max(bands) + 1)]
    first, last = min(r.a for r in times) // process_map.DAY_US, max(r.b for r in times) // process_map.DAY_US
    open_ = {date(1970, 1, 1) + timedelta(d): sum(r.a < (d + 1) * process_map.DAY_US <= r.b for r in times) for d in range(first, last + 1)}
    assert {r.day: r.n_open for r in process_map.remaining_cases_by_day(spark, sf0001).collect()} == open_
