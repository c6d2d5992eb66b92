"""XES and CSV readers on small files the tests write, odd lines included."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F
from casewise.sources.csv_log import ingest_csv_lines, parse_stamp, read_csv_lines

# A made-up XES log: two traces with events, a repeated event key, an offset
# time, a malformed time and a trace without events.
XES_TEXT = """<?xml version="1.0" encoding="UTF-8"?>
<log xes.version="1.0">
  <trace>
    <string key="concept:name" value="T-1"/>
    <string key="variant" value="v1"/>
    <int key="priority" value="3"/>
    <event>
      <string key="concept:name" value="Accepted"/>
      <date key="time:timestamp" value="2024-01-01T10:00:00+01:00"/>
      <string key="org:resource" value="alice"/>
      <string key="note" value="first"/>
      <string key="note" value="second"/>
    </event>
    <event>
      <string key="concept:name" value="Completed"/>
      <date key="time:timestamp" value="2024-01-01T12:30:00.250Z"/>
      <float key="cost" value="2.5"/>
    </event>
  </trace>
  <trace>
    <string key="concept:name" value="T-2"/>
    <event>
      <string key="concept:name" value="Queued"/>
      <date key="time:timestamp" value="not a time"/>
      <boolean key="urgent" value="true"/>
    </event>
  </trace>
  <trace>
    <string key="concept:name" value="T-3"/>
  </trace>
</log>
"""


def _utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


# Made up for the test: a namespace, comments that hold traces, a key of two kinds, and markup of several shapes.
ODD_XES = """<log xmlns="http://www.xes-standard.org/"><!-- <trace><event/></trace> <trace/> -->
<trace/><trace
 ><int key="k" value="1"/><string value=" R&amp;D --> &#233; " key="concept:name"/><string key="k" value="2"/>
<!-- old: <trace> --><event><string key="Note" value="A"/><string key="note" value="b"/></event></trace ><!-- <trace --></log>
 """


def xes_attributes(attrs):
    return [tuple(a) for a in attrs]


# Made-up export lines: good rows in the three time forms, a repeated header,
# blank case and activity, an impossible date and a comma decimal amount.
CSV_TEXT = """case_ref;step;stamp;actor;amount
A1;open;2024-03-01 08:00:00;ann;12,5
A1;close;2024-03-01T09:15:00+02:00;bob;
case_ref;step;stamp;actor;amount
 ;open;2024-03-01 08:00:00;ann;1
A2;  ;2024-03-01 08:00:00;ann;1
A2;open;31/02/2024 10:00;ann;1
A2;open;02/03/2024 10:00;cy;-
A3;open;yesterday;dee;3
"""


def test_stamps_at_the_edges_of_the_accepted_forms(spark):
    stamps = {
        "29/03/2026 01:59": _utc(2026, 3, 29, 0, 59), "29/03/2026 02:30": None, "29/03/2026 03:00": _utc(2026, 3, 29, 1),
        "25/10/2026 02:30": _utc(2026, 10, 25, 0, 30), "2026-03-29T02:30:00.250+01:00": _utc(2026, 3, 29, 1, 30, 0, 250000),
        "2026-03-29T02:30:00.25+01:00": None, "2026-03-29T02:30:00.2500+01:00": None, "29/02/2026 10:00": None, "": None, None: None,
    }
    df = spark.createDataFrame([(text,) for text in stamps], "text string")
    found = {r.text: r.ts and r.ts.astimezone(dt.timezone.utc) for r in df.select("text", parse_stamp(F.col("text")).alias("ts")).collect()}
    assert found == stamps


def test_csv_lines_split_into_events_and_quarantine(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "day1.csv").write_text(CSV_TEXT)
    lines = read_csv_lines(spark, str(tmp_path / "exports"))
    events, quarantine = ingest_csv_lines(lines)
    kept = sorted((r["line_no"], r["case_id"], r["activity"], r["amount"], r["event_seq"]) for r in events.collect())
    assert kept == [(2, "A1", "open", 12.5, 1), (3, "A1", "close", None, 2), (8, "A2", "open", None, 3)]
    times = {r["line_no"]: r["ts"].astimezone(dt.timezone.utc) for r in events.collect()}
    assert times[2] == _utc(2024, 3, 1, 8)
    assert times[3] == _utc(2024, 3, 1, 7, 15)
    assert times[8] == _utc(2024, 3, 2, 9)
    reasons = sorted((r["line_no"], r["reason"]) for r in quarantine.collect())
    assert reasons == [(4, "header"), (5, "no_case"), (6, "no_activity"), (7, "bad_time"), (9, "bad_time")]
    assert events.count() + quarantine.count() == lines.count() == len(CSV_TEXT.strip().splitlines()) - 1
