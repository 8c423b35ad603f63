"""Boundary cases of each rule, on small rows built here. Times are seconds from an
aligned origin; parameters are the defaults unless stated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickflow.operators.lateness import classify_lateness, with_frontier
from clickflow.operators.matching import reconcile
from clickflow.operators.sequences import (
    consecutive_failures,
    failure_bursts,
    followed_by,
    order_status,
    pair_values,
    screen_clicks,
)
from clickflow.plans.behavior import hot_items, page_view_traffic
from clickflow.plans.web import page_requests

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(seconds=seconds)


def test_static_asset_suffixes_are_exact(spark):
    urls = ["/a.png", "/a.PNG", "/a.js?v=1", "/a.json", "/b.css", "/c.ico", "/d.js"]
    df = spark.createDataFrame([(u, "GET") for u in urls], "url string, method string")
    kept = {r.url for r in page_requests(df).collect()}
    assert kept == {"/a.PNG", "/a.js?v=1", "/a.json"}


def test_tumbling_windows_are_half_open(spark):
    df = spark.createDataFrame([(1, "pv", at(599)), (2, "pv", at(600)), (3, "PV", at(601))], "seq long, behavior string, ts timestamp")
    rows = sorted((r.window_start, r.cnt) for r in page_view_traffic(df).collect())
    assert [c for _, c in rows] == [1, 1]


def test_top_five_ties_go_to_smaller_ids(spark):
    rows = [(i, 1, item, 1, "pv", at(10)) for i, item in enumerate([16, 15, 14, 13, 12, 11])]
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp")
    out = hot_items(df).where(F.col("window_end") == at(300)).orderBy("rank").collect()
    assert [(r.rank, r.item_id) for r in out] == [(1, 11), (2, 12), (3, 13), (4, 14), (5, 15)]


def _logins(spark, rows):
    return spark.createDataFrame(
        [(seq, user, "192.0.2.1", outcome, at(t)) for seq, (user, outcome, t) in enumerate(rows)],
        "seq long, user_id long, ip string, outcome string, ts timestamp",
    )


def test_gap_of_exactly_two_seconds(spark):
    df = _logins(spark, [(1, "fail", 0), (1, "fail", 2)])
    assert consecutive_failures(df, inclusive=True).count() == 1
    assert consecutive_failures(df, inclusive=False).count() == 0


def test_chain_breaks_on_success_and_other_users(spark):
    df = _logins(spark, [(1, "fail", 0), (1, "success", 0.5), (1, "fail", 1), (2, "fail", 1.2), (3, "FAIL", 1), (3, "fail", 1.5)])
    assert consecutive_failures(df).count() == 0


def test_three_quick_failures_give_two_pairs(spark):
    df = _logins(spark, [(1, "fail", 2), (1, "fail", 0), (1, "fail", 1)])
    pairs = sorted((r.first_seq, r.second_seq) for r in consecutive_failures(df).collect())
    assert pairs == [(1, 2), (2, 0)]


def test_bursts_keep_their_first_deadline(spark):
    df = _logins(spark, [(1, "fail", t) for t in (0, 1, 2, 3, 4)])
    out = sorted((r.first_ts, r.last_ts, r.n_failures) for r in failure_bursts(df).collect())
    naive = [(a.replace(tzinfo=None), b.replace(tzinfo=None), n) for a, b, n in [(at(0), at(2), 3), (at(3), at(4), 2)]]
    assert out == naive


def test_success_inside_deadline_cancels_burst(spark):
    df = _logins(spark, [(1, "fail", 0), (1, "fail", 1), (1, "success", 2)])
    assert failure_bursts(df).count() == 0
    df = _logins(spark, [(1, "fail", 0), (1, "fail", 1), (1, "success", 2.5)])
    assert failure_bursts(df).count() == 1


def test_thirteen_clicks_at_one_instant(spark):
    rows = [(seq, 7, 55, "p", "c", at(0)) for seq in range(13)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, ts timestamp")
    flagged = sorted(r.seq for r in screen_clicks(df).where("status = 'flagged'").collect())
    assert flagged == [5, 11]


def test_click_counter_restarts_after_horizon(spark):
    # Python loop with a counter and a reset timer per click, as the rule describes.
    import random

    rng = random.Random(3)
    times = sorted(rng.choice([0, 0.5, 1, 1, 2, 4, 6, 7, 7, 7, 12, 12.5, 13]) + k * 0.01 for k in range(60))
    rows = [(seq, 1, 2, None, None, at(t)) for seq, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, ts timestamp")
    got = {r.seq: (r.status, r.prior_clicks) for r in screen_clicks(df).collect()}
    count, resets, expect = 0, [], {}
    for seq, t in enumerate(times):
        if any(r < t for r in resets):
            count = 0
            resets = [r for r in resets if r >= t]
        if count >= 5:
            expect[seq] = ("flagged", count)
            count = 0
        else:
            expect[seq] = ("accepted", count)
            count += 1
        resets.append(t + 5)
    assert got == expect


def _orders(spark, rows):
    return spark.createDataFrame(
        [(seq, 90, kind, tx, at(t)) for seq, (kind, tx, t) in enumerate(rows)],
        "seq long, order_id long, event_type string, tx_id string, ts timestamp",
    )


def test_pay_at_exactly_fifteen_minutes(spark):
    df = _orders(spark, [("create", None, 0), ("pay", "tx1", 900)])
    assert [r.status for r in followed_by(df).collect()] == ["timeout"]
    assert sorted(r.status for r in order_status(df).collect()) == ["paid"]


def test_two_creates_share_a_pay(spark):
    df = _orders(spark, [("create", None, 0), ("create", None, 10), ("pay", "tx1", 20)])
    assert [r.status for r in followed_by(df).collect()] == ["paid", "paid"]
    assert sorted((r.seq, r.status) for r in order_status(df).collect()) == [(0, "superseded"), (1, "paid")]


def test_pay_without_create_and_late_pay(spark):
    df = _orders(spark, [("pay", "tx0", 0), ("create", None, 100), ("pay", "tx1", 100 + 1072), ("PAY", "tx9", 5)])
    out = sorted((r.seq, r.status) for r in order_status(df).collect())
    assert out == [(0, "pay_without_create"), (1, "paid_late")]


def test_receipt_bounds(spark):
    pays = spark.createDataFrame([(f"t{i}", i, at(10)) for i in range(4)], "tx_id string, order_id long, pay_ts timestamp")
    receipts = spark.createDataFrame(
        [("t0", "card", at(6)), ("t1", "card", at(7)), ("t2", "wallet", at(15)), ("t3", None, at(16))],
        "tx_id string, pay_channel string, receipt_ts timestamp",
    )
    out = sorted((r.tx_id, r.status) for r in reconcile(pays, receipts).collect())
    assert out == [
        ("t0", "missing_payment"), ("t0", "missing_receipt"), ("t1", "matched"), ("t2", "matched"),
        ("t3", "missing_payment"), ("t3", "missing_receipt"),
    ]


def test_pairing_replaces_and_expires(spark):
    rows = [(0, "left", "k", 1, at(0)), (1, "left", "k", 2, at(1)), (2, "right", "k", 5, at(2)), (3, "left", "k", 9, at(3))]
    df = spark.createDataFrame(rows, "seq long, side string, key string, value long, ts timestamp")
    out = sorted((r.first_seq, r.status, r.value_sum) for r in pair_values(df).collect())
    assert out == [(0, "replaced", 1), (1, "matched", 7), (3, "expired", 9)]


def test_lateness_classes(spark):
    rows = [(i, at(t)) for i, t in enumerate([1000, 1000, 990, 900, 300])]
    df = spark.createDataFrame(rows, "seq long, ts timestamp")
    out = classify_lateness(with_frontier(df), "10 minutes", "5 seconds", "1 second", "1 minute").orderBy("seq")
    assert [r.status for r in out.collect()] == ["on_time", "on_time", "late_update", "partly_dropped", "dropped"]


def _bursts_by_loop(rows):
    """Burst rule as a plain loop over one user's (outcome, time) rows in order."""
    found, burst = [], []
    for outcome, t in rows:
        in_time = bool(burst) and t <= burst[0] + 2
        if outcome == "fail" and in_time:
            burst.append(t)
            continue
        if burst and not in_time:
            found.append(burst)
        burst = [t] if outcome == "fail" else []
    return [(b[0], b[-1], len(b)) for b in found + [burst] if len(b) > 1]


def test_bursts_across_many_buckets_match_a_loop(spark):
    import random

    rng = random.Random(21)
    rows, times = [], {1: 0.0, 2: 0.0, 3: 0.0}
    for _ in range(1500):
        # user 3 fails without any pause, so its bursts depend on the very first row
        user = rng.choice([1, 2, 3])
        times[user] += rng.choice([0, 0.5, 1.0, 1.5, 2.0] if user == 3 else [0, 0.5, 0.75, 1.0, 2.0, 2.5])
        rows.append((user, "fail" if user == 3 else rng.choice(["fail"] * 9 + ["success"]), times[user]))
    expected = sorted(
        (user, at(a).replace(tzinfo=None), at(b).replace(tzinfo=None), n)
        for user in times
        for a, b, n in _bursts_by_loop([(o, t) for u, o, t in rows if u == user])
    )
    df = _logins(spark, rows)
    for bucket in ("2 seconds", "7 seconds", "10 minutes"):
        assert sorted(tuple(r) for r in failure_bursts(df, bucket=bucket).collect()) == expected
    assert len(expected) > 100


def test_utc_labels_ignore_the_session_zone(spark):
    from clickflow.functions.expressions import utc_text, window_label

    df = spark.createDataFrame([(at(3725), at(4325))], "a timestamp, b timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc_text("a").alias("t"), utc_text("a", "yyyy/MM/dd").alias("u"),
                        window_label("a", "b").alias("w")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == "2024-01-01 01:02:05"
    assert row.u == "2024/01/01 01:02:05"
    assert row.w == "[2024-01-01 01:02:05--2024-01-01 01:12:05]"


def test_pairing_matches_a_pending_value_loop(spark):
    import random

    rng = random.Random(17)
    rows, t = [], 0.0
    for seq in range(900):
        t += rng.choice([0, 0.5, 2, 6, 9.9, 10, 10.1, 30])
        rows.append((seq, rng.choice(["left", "right"]), rng.choice(["k1", "k2", "K1", "k1 "]), rng.randint(-3, 9), t))
    df = spark.createDataFrame([(s, side, k, v, at(ts)) for s, side, k, v, ts in rows],
                               "seq long, side string, key string, value long, ts timestamp")
    got = sorted((r.first_seq, r.second_seq, r.value_sum, r.status) for r in pair_values(df).collect())

    expect, pending = [], {}
    for seq, side, key, value, ts in sorted(rows, key=lambda r: (r[4], r[0])):
        held = pending.get(key)
        if held is not None and ts - held[3] > 10:
            expect.append((held[0], None, held[2], "expired"))
            held = None
        if held is None:
            pending[key] = (seq, side, value, ts)
        elif held[1] != side:
            expect.append((held[0], seq, held[2] + value, "matched"))
            pending[key] = None
        else:
            expect.append((held[0], None, held[2], "replaced"))
            pending[key] = (seq, side, value, ts)
    expect += [(h[0], None, h[2], "expired") for h in pending.values() if h is not None]
    assert got == sorted(expect, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2], r[3]))


def test_order_status_matches_a_next_event_loop(spark):
    import random

    rng = random.Random(23)
    rows = []
    for seq in range(700):
        order = rng.randint(1, 40)
        kind = rng.choice(["create", "create", "pay", "pay", "PAY", "refund"])
        rows.append((seq, order, kind, f"tx{seq}" if kind != "create" else None, rng.choice(range(0, 20000, 300))))
    df = spark.createDataFrame([(s, o, k, tx, at(t)) for s, o, k, tx, t in rows],
                               "seq long, order_id long, event_type string, tx_id string, ts timestamp")
    got = sorted((r.seq, r.status, r.tx_id) for r in order_status(df).collect())

    expect, by_order = [], {}
    for r in rows:
        if r[2] in ("create", "pay"):
            by_order.setdefault(r[1], []).append(r)
    for events in by_order.values():
        events.sort(key=lambda r: (r[4], 0 if r[2] == "create" else 1, r[0]))
        claimed = set()
        for i, (seq, _, kind, tx, t) in enumerate(events):
            if kind != "create":
                continue
            nxt = events[i + 1] if i + 1 < len(events) else None
            gap = nxt[4] - t if nxt else None
            if nxt and nxt[2] == "pay" and gap <= 900:
                expect.append((seq, "paid", nxt[3]))
                claimed.add(nxt[0])
            elif nxt and nxt[2] == "pay" and gap <= 4500:
                expect.append((seq, "paid_late", nxt[3]))
                claimed.add(nxt[0])
            elif nxt and nxt[2] == "create" and gap <= 900:
                expect.append((seq, "superseded", None))
            else:
                expect.append((seq, "timeout", None))
        expect += [(seq, "pay_without_create", tx) for seq, _, kind, tx, _ in events
                   if kind == "pay" and seq not in claimed]
    assert got == sorted(expect)


def test_followed_by_matches_a_first_later_pay_loop(spark):
    import random

    rng = random.Random(29)
    rows = []
    for seq in range(600):
        kind = rng.choice(["create", "pay", "refund"])
        rows.append((seq, rng.randint(1, 30), kind, f"tx{seq}" if kind == "pay" else None,
                     rng.choice(range(0, 6000, 60))))
    df = spark.createDataFrame([(s, o, k, tx, at(t)) for s, o, k, tx, t in rows],
                               "seq long, order_id long, event_type string, tx_id string, ts timestamp")
    got = sorted((r.create_seq, r.pay_seq, r.status) for r in followed_by(df).collect())
    expect = []
    for seq, order, kind, _, t in rows:
        if kind != "create":
            continue
        later = [r for r in rows if r[1] == order and r[2] == "pay" and (r[4], 1, r[0]) > (t, 0, seq)]
        first = min(later, key=lambda r: (r[4], r[0])) if later else None
        if first is not None and first[4] - t < 900:
            expect.append((seq, first[0], "paid"))
        else:
            expect.append((seq, None, "timeout"))
    assert got == sorted(expect, key=lambda r: r[0])


def test_results_do_not_depend_on_the_session_zone(spark, data_root):
    import os

    from pyspark.sql import types as T

    from clickflow.plans import behavior, web

    folder = os.path.join(data_root, "sf0.001")

    def stable(df):
        cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                else F.unix_date(f.name).alias(f.name) if isinstance(f.dataType, T.DateType)
                else F.col(f.name) for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    queries = [behavior.item_funnel_daily_query, web.ingest_access_log_query, web.top_pages_daily_query]
    before = [stable(q(spark, folder)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [stable(q(spark, folder)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_two_step_rule_with_its_own_second_condition(spark):
    from clickflow.operators.sequences import consecutive_failures

    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    steps = [("fail", 0), ("success", 1), ("success", 2), ("fail", 10), ("success", 13), (None, 14), ("fail", 15), ("fail", 16), ("success", 17)]
    rows = [(seq, 1, outcome, start + dt.timedelta(seconds=s)) for seq, (outcome, s) in enumerate(steps)]
    logins = spark.createDataFrame(rows, "seq long, user_id long, outcome string, ts timestamp")
    found = consecutive_failures(logins, then=F.col("outcome") == "success").collect()
    assert sorted((r.first_seq, r.second_seq) for r in found) == [(0, 1), (7, 8)]
