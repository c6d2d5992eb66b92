"""Outcomes kept up to date by deliveries equal those worked out from the whole log each time."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path
from casewise.streaming import outcomes
from tests.logs import brute_median, t


def brute_outcomes(events):
    """``events`` maps an id to (case, time)."""
    times = {}
    for case, ts in events.values():
        if case is not None:
            times.setdefault(case, []).extend([ts] * (ts is not None))
    spans = {case: (min(ts), max(ts), (max(ts) - min(ts)) // timedelta(microseconds=1)) if ts else (None, None, None) for case, ts in times.items()}
    median = brute_median([span[2] for span in spans.values()])
    return {case: (*span, int(span[2] is not None and span[2] <= median)) for case, span in spans.items()}


#: Deliveries made up for the test: a correction that moves an event, a case that loses its only event, one that comes back.
DELIVERIES = [
    [(1, "a", t(1), False), (2, "a", t(3), False), (3, "b", t(1), False), (4, "b", t(2), False), (5, "c", None, False), (6, None, t(1), False)],
    [(2, "b", t(9), False), (5, None, None, True), (77, None, None, True)],
    [(5, "c", t(4), False), (7, "c", t(4, 1), False), (1, None, None, True)],
]


def test_deliveries_survive_a_stop_and_a_repeat(spark, tmp_path):
    state, log = str(tmp_path), {}
    schema = "event_id bigint, case_id string, ts timestamp, withdrawn boolean"
    for number, rows in enumerate(DELIVERIES, 1):
        changes = spark.createDataFrame(rows, schema)
        outcomes.apply_delivery(spark, changes, state, number)
        if number == 2:  # as after a stop before the last table was written
            shutil.rmtree(Path(state, "bands", "v=2"))
            assert outcomes.deliveries(spark, state) == [1]
            outcomes.apply_delivery(spark, changes, state, number)
        outcomes.apply_delivery(spark, spark.createDataFrame(DELIVERIES[0], schema), state, number)
        for event, case, ts, withdrawn in rows:
            log.pop(event, None)
            if not withdrawn:
                log[event] = (case, ts and ts.replace(tzinfo=None))
        found = {r.case_id: tuple(r)[1:] for r in outcomes.outcomes_after(spark, state, number).collect()}
        assert found == brute_outcomes(log), number
    assert outcomes.outcomes_after(spark, state, 1).count() == 3


def test_without_events_there_are_no_outcomes(spark, tmp_path):
    none = spark.createDataFrame([], "event_id bigint, case_id string, ts timestamp, withdrawn boolean")
    outcomes.apply_delivery(spark, none, str(tmp_path), 1)
    assert outcomes.median_after(spark, str(tmp_path), 1) is None
    assert outcomes.outcomes_after(spark, str(tmp_path), 1).count() == 0
