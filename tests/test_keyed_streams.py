"""Streams whose state and timers Spark keeps: results equal the batch jobs however the input is cut, late rows are set aside."""

from __future__ import annotations

import datetime as dt
import random
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.operators.sequences import failure_bursts, screen_clicks
from clickflow.plans import ads, logins, orders, web
from clickflow.sources.access_log import ingest_access_log
from clickflow.sources.tables import SCHEMAS
from clickflow.streaming import jobs, keyed, live, native, rules, stateful
from clickflow.streaming.micro import read_state, run_until_stopped

from conftest import assert_same_rows, spark_rows

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ORIGIN_US = int(ORIGIN.timestamp()) * 1_000_000


def at(seconds):
    return ORIGIN + dt.timedelta(seconds=seconds)


def add(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def sign_ins(seed, n=400):
    """Made-up sign-ins that arrive up to 20 seconds late."""
    rng, t, rows = random.Random(seed), 0, []
    for _ in range(n):
        t += rng.choice([0, 0, 1, 1, 2, 3, 9])
        rows.append((t + rng.randint(0, 20), rng.choice([1, 2, 3]), rng.choice(["fail"] * 5 + ["success", "FAIL", None]), t))
    return [(seq, user, "192.0.2.1", outcome, at(t)) for seq, (_, user, outcome, t) in enumerate(sorted(rows, key=lambda r: r[0]))]


@pytest.mark.parametrize("cuts", [[150], [60, 200, 330]])
def test_bursts_fire_from_timers_before_the_end(spark, tmp_path, cuts):
    rows = sign_ins(1)
    expected = spark_rows(logins.login_burst_alerts(spark.createDataFrame(rows, SCHEMAS["login_log"])))
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        add(spark, rows[low:high], "login_log", source)
        found = stateful.login_burst_alerts_stream(spark, source, work, max_delay="30 seconds", finish=high == len(rows))
        if high < len(rows):  # what is published is never taken back
            published = set(spark_rows(found))
            assert published and published <= set(expected)
    assert_same_rows(spark_rows(found), expected)


def test_rows_behind_the_watermark_are_set_aside(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    first = [(k, 1, "192.0.2.1", "fail", at(s)) for k, s in enumerate([0, 1, 100])]
    add(spark, first, "login_log", source)
    stateful.login_burst_alerts_stream(spark, source, work, max_delay="10 seconds")
    add(spark, [(3, 1, "192.0.2.1", "fail", at(2)), (4, 1, "192.0.2.1", "fail", at(101))], "login_log", source)
    found = stateful.login_burst_alerts_stream(spark, source, work, max_delay="10 seconds", finish=True)
    assert sorted((r.first_ts.second, r.n_failures) for r in found.collect()) == [(0, 2), (40, 2)]
    assert [r.seq for r in keyed.late_rows(spark, work, rules.BURST_ROWS).collect()] == [3]


def test_every_sign_in_is_released_or_late(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    rows = sign_ins(7, 200)
    for part in (rows[:120], rows[120:], [(1000, 0, None, None, at(90_000))]):  # the last row closes all windows
        add(spark, part, "login_log", source)
        found = native.login_events_by_window_stream(spark, source, work, delay="5 seconds")
    late, latest = set(), None
    for seq, *_, ts in rows:
        if latest and ts < latest - dt.timedelta(seconds=5):
            late.add(seq)
        latest = max(ts, latest or ts)
    assert late and {r.seq for r in spark.read.parquet(f"{work}/late_rows").collect()} == late
    released = [r.seq for r in found.where("seq < 1000").collect()]
    assert sorted(released) == [row[0] for row in rows if row[0] not in late]


def test_a_job_takes_rows_while_it_runs_and_repeats_none_after_a_stop(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    rows = sign_ins(3, 150)
    expected = spark_rows(logins.login_burst_alerts(spark.createDataFrame(rows, SCHEMAS["login_log"])))
    parts = [rows[:40], rows[40:80], rows[80:]]
    add(spark, parts.pop(0), "login_log", source)
    for last_part in (1, 0):  # two starts; each is stopped when all its rows are there
        stop = threading.Event()

        def job():
            found = stateful.login_burst_alerts_stream(spark, source, work, max_delay="30 seconds", finish=stop.is_set())
            if len(parts) > last_part:
                add(spark, parts.pop(0), "login_log", source)
            else:
                stop.set()
            return found

        found = run_until_stopped(job, stop, 0.1)
    assert_same_rows(spark_rows(found), expected)


def test_others_can_open_the_current_tables(spark, tmp_path):
    start = int(ORIGIN.timestamp())
    lines = [(seq, f"192.0.2.1 - - {dt.datetime.fromtimestamp(start + t, dt.timezone.utc):%d/%m/%Y:%H:%M:%S} +0000 GET /{url}") for seq, (t, url) in enumerate([(0, "a"), (3, "b"), (4, "b"), (20, "a"), (2, "a"), (5000, "c"), (5001, "c")])]
    source, work = str(tmp_path / "pages"), str(tmp_path / "pages_work")
    kept = None
    for part in (lines[:3], lines[3:5], lines[5:]):
        add(spark, part, "access_log", source)
        stateful.hot_pages_stream(spark, source, work)
        table = spark.read.parquet(f"{work}/pages")
        assert table.count() == table.select("window_end", "rank").distinct().count()
        if part == lines[5:]:  # windows without new lines stay as they are
            assert {p.name for p in (tmp_path / "pages_work" / "pages").glob("part=*/*.parquet")} > kept
        kept = {p.name for p in (tmp_path / "pages_work" / "pages").glob("part=*/*.parquet")}
    good, _ = ingest_access_log(spark.createDataFrame(lines, SCHEMAS["access_log"]))
    assert_same_rows(spark_rows(table.select("window_end", "rank", "url", "cnt")), spark_rows(web.hot_pages(good)))

    clicks = [(seq, user, 5, "north", "city", at(seq // 8 + 20 * (seq // 40))) for seq in range(160) for user in (seq % 2,)]
    source, work = str(tmp_path / "clicks"), str(tmp_path / "clicks_work")
    for part in (clicks[:70], clicks[70:]):
        add(spark, part, "ad_click_log", source)
        stateful.click_screening_stream(spark, source, work, max_delay="10 seconds", finish=True)
    table = spark.read.parquet(f"{work}/blacklist").drop("part")
    expected = ads.click_fraud_blacklist(screen_clicks(spark.createDataFrame(clicks, SCHEMAS["ad_click_log"])))
    assert_same_rows(spark_rows(table), spark_rows(expected.select(table.columns)))
    assert table.count() == 2


@pytest.mark.parametrize("cuts", [[200], [50, 120, 390]])
def test_order_timeouts_fire_from_timers(spark, tmp_path, cuts):
    rng, t, rows = random.Random(2), 0, []
    for seq in range(500):
        t += rng.choice([0, 5, 30, 60])
        kind = rng.choice(["create", "pay", "pay", "refund"])
        rows.append((seq, rng.randint(1, 60), kind, f"tx{seq}" if kind == "pay" else None, at(t)))
    expected = spark_rows(orders.order_pay_matches(spark.createDataFrame(rows, SCHEMAS["order_log"])))
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        add(spark, rows[low:high], "order_log", source)
        found = stateful.order_timeout_stream(spark, source, work, finish=high == len(rows))
        if high < len(rows):
            published = spark_rows(found)
            assert {row[-1] for row in published} == {"paid", "timeout"} and set(published) <= set(expected)
    assert_same_rows(spark_rows(found), expected)


def test_reconciliation_ignores_repeats_of_decided_transactions(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("orders", "receipts", "work")]
    pays = [[(1, 1, "pay", "a", at(0)), (2, 2, "pay", "b", at(0)), (9, 9, "pay", "z", at(500))], [(10, 1, "pay", "a", at(600)), (11, 3, "pay", "y", at(2000))]]
    receipts = [[("a", "card", at(5)), ("c", None, at(1)), ("z", "card", at(506))], [("b", "card", at(700)), ("a", "card", at(601)), ("y", None, at(1997))]]
    for k in (0, 1):
        add(spark, pays[k], "order_log", paths[0])
        add(spark, receipts[k], "receipt_log", paths[1])
        found = stateful.receipt_reconcile_stream(spark, *paths, max_delay="1 minute", finish=k == 1)
        if k == 0:
            assert sorted((r.tx_id, r.status) for r in found.collect()) == [("a", "matched"), ("b", "missing_receipt"), ("c", "missing_payment")]
    every = [spark.createDataFrame(sum(x, []), SCHEMAS[table]) for x, table in ((pays, "order_log"), (receipts, "receipt_log"))]
    assert_same_rows(spark_rows(found), spark_rows(orders.payment_reconciliation(*every)))


def record(seq, partition, offset, item, seconds, line=None):
    line = line or f"1,{item},7,pv,{ORIGIN_US // 1_000_000 + seconds}".encode()
    return seq, partition, offset, at(seconds), line


def test_topic_records_count_once_and_bad_ones_are_set_aside(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    first = [record(1, 0, 5, 10, 0), record(2, 1, 5, 10, 1), record(3, 0, 5, 10, 0), record(4, 1, 6, 20, 2), record(5, 0, 6, 0, 3, b"\xff\xfe,1,2,pv,3")]
    again = [record(6, 1, 6, 20, 2), record(7, 0, 7, 20, 4), record(8, 0, 6, 0, 3, b"\xff\xfe,1,2,pv,3"), record(9, 1, 7, 0, 5, b"only,two"), (10, 1, 8, at(6), None)]
    for rows in (first, again):
        add(spark, rows, "topic_records", source)
        found = jobs.hot_items_from_topic(spark, source, work, finish=True)
    assert Counter((r.rank, r.item_id, r.cnt) for r in found.collect()) == {(1, 10, 2): 12, (2, 20, 2): 12}
    bad = spark.read.parquet(f"{work}/quarantine").select("partition", "offset", "reason").collect()
    assert sorted(map(tuple, bad)) == [(0, 6, "not_text"), (1, 7, "too_few_fields"), (1, 8, "not_text")]


@pytest.mark.parametrize("job", [jobs.page_view_traffic_stream, jobs.hot_items_stream, jobs.marketing_by_channel_stream, stateful.login_burst_alerts_stream, stateful.order_timeout_stream])
def test_an_empty_source_gives_an_empty_table(spark, tmp_path, job):
    (tmp_path / "source").mkdir()
    assert job(spark, str(tmp_path / "source"), str(tmp_path / "work"), finish=True).count() == 0


def test_window_streams_equal_a_loop(spark, tmp_path):
    """Every window counts what arrives before the latest time seen reaches its end, and is published once."""
    rng, t, rows = random.Random(5), 0, []
    for seq in range(600):
        t += rng.choice([0, 5, 20, 60])
        rows.append((seq, 1, rng.choice([1, 2, 3]), 1, rng.choice(["pv", "pv", "cart"]), at(t - rng.choice([0, 0, 0, 700]))))
    expected, latest = Counter(), None
    for *_, behavior, ts in rows:
        start = ts - dt.timedelta(seconds=(ts - ORIGIN).total_seconds() % 600)
        if behavior == "pv" and (latest is None or start + dt.timedelta(seconds=600) > latest):
            expected[start.replace(tzinfo=None)] += 1
        latest = max(ts, latest or ts)
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for low in (0, 250):
        add(spark, rows[low : low + 250 if low == 0 else None], "behavior_log", source)
        found = jobs.page_view_traffic_stream(spark, source, work, finish=low > 0)
    assert {r.window_start: r.cnt for r in found.select(F.col("window_start").cast("timestamp_ntz"), "cnt").collect()} == dict(expected)


def test_bursts_of_a_very_busy_user(spark):
    rng = random.Random(8)
    events = [(ORIGIN_US + k * 6000, k, rng.random() < 0.999, 1) for k in range(100_000)]  # ten minutes
    table = spark.createDataFrame([(user, seq, "fail" if fail else "success", t) for t, seq, fail, user in events], "user_id long, seq long, outcome string, t long")
    found = failure_bursts(table.withColumn("ts", F.timestamp_micros("t"))).select("user_id", F.unix_micros("first_ts"), F.unix_micros("last_ts"), "n_failures")
    expected, _, _ = rules.burst_rule(2_000_000, 2)(events, 1 << 62)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_a_lone_value_expires_while_the_sources_are_silent(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    rows = [(1, "left", "a", 1, at(0)), (2, "right", "a", 2, at(900)), (3, "left", "b", 5, at(1)), (4, "left", "b", 6, at(1)), (5, "right", "c", 7, at(2))]
    add(spark, rows, "keyed_values", source)

    def told(n):
        return lambda results: results.count() >= n

    first = live.paired_totals_live(spark, source, work, told(2), timeout="1 hour")
    assert sorted((r.key, r.first_seq, r.second_seq, r.value_sum, r.status) for r in first.collect()) == [("a", 1, 2, 3, "matched"), ("b", 3, None, 5, "replaced")]
    add(spark, [(6, "right", "d", 8, at(3))], "keyed_values", source)
    second = live.paired_totals_live(spark, source, work, told(3), timeout="2 seconds")  # nothing else arrives
    assert [(r.key, r.value_sum) for r in second.where("status = 'expired'").collect()] == [("d", 8)]


def test_state_entries_do_not_grow_with_the_number_of_keys(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    add(spark, [(k, k, "192.0.2.1", "fail", at(k % 2)) for k in range(6000)] + [(6000, 7, "192.0.2.1", "fail", at(2))], "login_log", source)
    found = stateful.login_fail_alerts_stream(spark, source, work, finish=True)
    assert [(row.first_seq, row.second_seq) for row in found.collect()] == [(7, 6000)]
    held = read_state(spark, f"{work}/checkpoint", "rows")
    assert held.count() == 6001 and held.select("key").distinct().count() <= keyed.GROUPS


def test_live_pairing_stops_when_micro_batches_follow_without_a_pause(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    add(spark, [(1, "left", "a", 1, at(0)), (2, "right", "a", 2, at(1))], "keyed_values", source)
    found = []

    def run():
        found.extend(live.paired_totals_live(spark, source, work, lambda results: results.count() == 1, every="1 millisecond").collect())

    job = threading.Thread(target=run, daemon=True)
    job.start()
    job.join(90)
    for query in spark.streams.active:
        query.stop()
    assert not job.is_alive() and [row.value_sum for row in found] == [3]


def late_orders(seed, n=400):
    """Made-up order events that arrive up to ten minutes late."""
    rng, t, rows = random.Random(seed), 0, []
    for k in range(n):
        t += rng.choice([0, 20, 120, 900])
        kind = rng.choice(["create", "create", "pay", "refund"])
        rows.append((t + rng.randint(0, 600), rng.randint(1, 40), kind, f"tx{k}" if kind == "pay" else None, at(t)))
    return [(seq, *row[1:]) for seq, row in enumerate(sorted(rows, key=lambda r: r[0]))]


@pytest.mark.parametrize(
    "stream,batch,table,rows,delay",
    [
        (stateful.login_fail_alerts_stream, logins.login_fail_alerts, "login_log", sign_ins(6), "30 seconds"),
        (stateful.order_monitor_stream, orders.order_monitor, "order_log", late_orders(6), "11 minutes"),
    ],
)
def test_late_rows_take_their_place_and_results_come_before_the_end(spark, tmp_path, stream, batch, table, rows, delay):
    expected = spark_rows(batch(spark.createDataFrame(rows, SCHEMAS[table])))
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for low, high in [(0, 130), (130, len(rows))]:
        add(spark, rows[low:high], table, source)
        found = spark_rows(stream(spark, source, work, max_delay=delay, finish=high == len(rows)))
        if high < len(rows):
            assert found and set(found) <= set(expected)
    assert_same_rows(found, expected)


def test_waiting_rows_share_blocks_of_the_state_store(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    add(spark, [(k, 1, None, "fail", at(k)) for k in range(500)], "login_log", source)
    found = stateful.login_fail_alerts_stream(spark, source, work, finish=True)
    assert found.count() == 499
    stored = spark.read.format("statestore").option("stateVarName", "rows").load(f"{work}/checkpoint")
    assert stored.count() == 1 and read_state(spark, f"{work}/checkpoint", "rows").count() == 500
