"""Line ingestion rules on small made-up lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

from clickflow.plans.feeds import feed_quarantine
from clickflow.sources.access_log import ingest_access_log
from clickflow.sources.feeds import ingest_feed

# Raw lines below are invented for the test; some are deliberately broken.
BEHAVIOR_LINES = [
    (1, "behavior", "7,301,4,pv,1704067200"),
    (2, "behavior", "7,301,4,pv,1704067200,extra,,"),
    (3, "behavior", "7,301,4,pv,1704067200\r"),
    (4, "behavior", "﻿7,301,4,pv,1704067200"),
    (5, "behavior", " 7,301,4,pv,1704067200"),
    (6, "behavior", "7,301,4,pv"),
    (7, "behavior", ""),
    (8, "behavior", "   "),
    (9, "behavior", "7,x,4,pv,1704067200"),
    (10, "behavior", "7,301,4,pv,1704067200000000"),
    (11, "behavior", "7,301,99999999999,pv,1704067200"),
    (12, "behavior", "-7,301,4,,1704067200"),
    (13, "behavior", "7,301,4,pv,,"),
]


def test_behavior_lines(spark):
    df = spark.createDataFrame(BEHAVIOR_LINES, "line_id long, feed string, line string")
    good, bad = ingest_feed(df, "behavior")
    assert sorted(r.seq for r in good.collect()) == [1, 2, 12]
    assert sorted(r.line_id for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9, 10, 11, 13]
    row = {r.seq: r for r in good.collect()}[12]
    assert row.user_id == -7 and row.behavior == "" and row.ts == dt.datetime(2024, 1, 1)


def test_order_and_keyed_lines(spark):
    lines = [
        (1, "order", "90,create,,1704067200"),
        (2, "order", "90,pay,tx90,1704067203"),
        (3, "keyed", "a,3"),
        (4, "keyed", "a,3,"),
        (5, "keyed", "a,3,4"),
        (6, "keyed", "a, 3"),
        (7, "keyed", "\t "),
        (8, "keyed", "a,2147483648"),
        (9, "keyed", "A ,-2147483648"),
    ]
    df = spark.createDataFrame(lines, "line_id long, feed string, line string")
    orders = {r.seq: r for r in ingest_feed(df, "order")[0].collect()}
    assert orders[1].tx_id is None and orders[2].tx_id == "tx90"
    keyed = {r.seq: (r.key, r.value) for r in ingest_feed(df, "keyed")[0].collect()}
    assert keyed == {3: ("a", 3), 4: ("a", 3), 9: ("A ", -2147483648)}


def test_access_lines(spark):
    lines = [
        (1, "192.0.2.9 - - 01/01/2024:05:30:05 +0530 GET /docs/a.html"),
        (2, "192.0.2.9 - - 31/02/2024:00:00:05 +0000 GET /x"),
        (3, "192.0.2.9 - - 2024-01-01T00:00:05 +0000 GET /x"),
        (4, "192.0.2.9 - - 01/01/2024:00:00:05 +0000 GET"),
        (5, ""),
        (6, "2001:db8::1 - - 31/12/2023:19:00:05 -0500 get /y HTTP/1.1"),
    ]
    df = spark.createDataFrame(lines, "seq long, line string")
    good, bad = ingest_access_log(df)
    rows = {r.seq: r for r in good.collect()}
    assert set(rows) == {1, 6}
    assert rows[1].ts == dt.datetime(2024, 1, 1, 0, 0, 5) and rows[1].tz_offset == "+0530"
    assert rows[6].ts == dt.datetime(2024, 1, 1, 0, 0, 5) and rows[6].method == "get"
    assert sorted(r.seq for r in bad.collect()) == [2, 3, 4, 5]


def test_every_line_is_ingested_or_quarantined(spark):
    df = spark.createDataFrame(BEHAVIOR_LINES, "line_id long, feed string, line string")
    access = spark.createDataFrame([(1, "bad line")], "seq long, line string")
    quarantined = {(r.source, r.line_id) for r in feed_quarantine(df, access).collect()}
    good = {r.seq for r in ingest_feed(df, "behavior")[0].collect()}
    assert quarantined == {("behavior", i) for i in range(1, 14) if i not in good} | {("access", 1)}
