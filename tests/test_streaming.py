"""Streaming jobs: stopping and resuming from the checkpoint, and cutting the input into
batches differently, must give the same final output."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow.operators.sequences import screen_clicks
from clickflow.plans import ads, logins, orders
from clickflow.plans.pairs import paired_totals
from clickflow.sources.tables import SCHEMAS
from clickflow.streaming import stateful
from clickflow.streaming.jobs import hot_items_stream
from clickflow.streaming.micro import read_state
from clickflow.streaming.stateful import login_fail_alerts_stream, paired_totals_stream

from conftest import assert_same_rows, spark_rows

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write_chunks(spark, rows, schema, folder, chunks):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size : (i + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _behavior_rows(n=1500):
    rng = random.Random(5)
    rows, t = [], 0
    for seq in range(n):
        t += rng.randint(0, 20)
        late = rng.random() < 0.05
        ts = ORIGIN + dt.timedelta(seconds=max(0, t - (rng.randint(1, 900) if late else 0)))
        item = rng.choice([1, 2, 3, 4, 5, 6, 7]) if rng.random() < 0.6 else rng.randint(10, 60)
        behavior = rng.choice(["pv", "pv", "pv", "cart", "PV", None])
        rows.append((seq, 1, item, 1, behavior, ts))
    return rows


BEHAVIOR = "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp"


def test_hot_items_stream_resumes_and_ignores_cuts(spark):
    rows = _behavior_rows()
    one_go = tempfile.mkdtemp(prefix="stream-a-")
    _write_chunks(spark, rows, BEHAVIOR, f"{one_go}/source", 5)
    expected = spark_rows(hot_items_stream(spark, f"{one_go}/source", one_go, files_per_batch=2, finish=True))

    resumed = tempfile.mkdtemp(prefix="stream-b-")
    half = len(rows) // 2
    _write_chunks(spark, rows[:half], BEHAVIOR, f"{resumed}/source", 3)
    hot_items_stream(spark, f"{resumed}/source", resumed, finish=False)
    _write_chunks(spark, rows[half:], BEHAVIOR, f"{resumed}/source", 4)
    actual = spark_rows(hot_items_stream(spark, f"{resumed}/source", resumed, finish=True))
    assert_same_rows(actual, expected)


def test_paired_totals_stream_equals_batch_after_resume(spark):
    rng = random.Random(9)
    rows, t = [], 0.0
    for seq in range(800):
        t += rng.choice([0.5, 1, 3, 9, 11, 25])
        rows.append((seq, rng.choice(["left", "right"]), rng.choice(["a", "b", "A", "a "]), rng.randint(-5, 50),
                     ORIGIN + dt.timedelta(seconds=t)))
    schema = "seq long, side string, key string, value long, ts timestamp"
    work = tempfile.mkdtemp(prefix="stream-c-")
    _write_chunks(spark, rows[:300], schema, f"{work}/source", 2)
    paired_totals_stream(spark, f"{work}/source", work, finish=False)
    _write_chunks(spark, rows[300:], schema, f"{work}/source", 3)
    actual = spark_rows(paired_totals_stream(spark, f"{work}/source", work, finish=True))
    expected = spark_rows(paired_totals(spark.createDataFrame(rows, schema)))
    assert_same_rows(actual, expected)


def test_failure_alerts_stream_waits_for_late_rows(spark):
    # Rows arrive up to 30 s late; with a 1 minute horizon every alert is final and exact.
    rng = random.Random(4)
    events, t = [], 0
    for _ in range(600):
        t += rng.choice([0, 1, 1, 2, 3, 7])
        events.append((rng.choice([1, 2, 3]), rng.choice(["fail", "fail", "success", "FAIL"]), t))
    order = sorted(range(len(events)), key=lambda i: events[i][2] + rng.randint(0, 30))
    rows = [(seq, events[i][0], "192.0.2.1", events[i][1], ORIGIN + dt.timedelta(seconds=events[i][2]))
            for seq, i in enumerate(order)]
    schema = "seq long, user_id long, ip string, outcome string, ts timestamp"
    work = tempfile.mkdtemp(prefix="stream-d-")
    _write_chunks(spark, rows, schema, f"{work}/source", 4)
    actual = spark_rows(login_fail_alerts_stream(spark, f"{work}/source", work, max_delay="1 minute", finish=True))
    from clickflow.plans.logins import login_fail_alerts

    expected = spark_rows(login_fail_alerts(spark.createDataFrame(rows, schema)))
    assert_same_rows(actual, expected)


def test_batch_output_is_replaced_on_replay(spark):
    from clickflow.streaming.micro import read_output, write_batch_output

    out = tempfile.mkdtemp(prefix="stream-e-") + "/out"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, status string")
    write_batch_output(first, out, 0, route="status")
    write_batch_output(spark.createDataFrame([(3, "a")], "k long, status string"), out, 1, route="status")
    # the same batch written again, as after a restart, replaces its rows
    write_batch_output(first, out, 0, route="status")
    rows = sorted(tuple(r) for r in read_output(spark, out, "k long, status string").select("k", "status").collect())
    assert rows == [(1, "a"), (2, "b"), (3, "a")]


def test_order_settlement_stream_resumes(spark):
    from clickflow.plans.orders import order_settlement
    from clickflow.streaming.stateful import order_settlement_stream

    rng = random.Random(13)
    orders, receipts, seq, t = [], [], 0, 0
    for order in range(120):
        t += rng.randint(0, 40)
        orders.append((seq, order, "create", None, ORIGIN + dt.timedelta(seconds=t)))
        seq += 1
        if rng.random() < 0.8:
            pay_t = t + rng.choice([5, 60, 899, 900, 2000])
            tx = f"tx{order}"
            orders.append((seq, order, "pay", tx, ORIGIN + dt.timedelta(seconds=pay_t)))
            seq += 1
            if rng.random() < 0.8:
                receipts.append((tx, rng.choice(["card", "wallet", None]),
                                 ORIGIN + dt.timedelta(seconds=pay_t + rng.choice([-4, -3, 0, 5, 6]))))
    receipts.append(("tx-unknown", "card", ORIGIN + dt.timedelta(seconds=100)))
    orders.sort(key=lambda r: r[4])
    orders = [(i, *r[1:]) for i, r in enumerate(orders)]
    receipts.sort(key=lambda r: r[2])
    o_schema = "seq long, order_id long, event_type string, tx_id string, ts timestamp"
    r_schema = "tx_id string, pay_channel string, ts timestamp"
    work = tempfile.mkdtemp(prefix="stream-f-")
    _write_chunks(spark, orders[: len(orders) // 2], o_schema, f"{work}/orders", 2)
    _write_chunks(spark, receipts[: len(receipts) // 2], r_schema, f"{work}/receipts", 2)
    order_settlement_stream(spark, f"{work}/orders", f"{work}/receipts", work, finish=False)
    _write_chunks(spark, orders[len(orders) // 2 :], o_schema, f"{work}/orders", 2)
    _write_chunks(spark, receipts[len(receipts) // 2 :], r_schema, f"{work}/receipts", 2)
    actual = spark_rows(order_settlement_stream(spark, f"{work}/orders", f"{work}/receipts", work, finish=True)["settlement"])
    settled, _ = order_settlement(spark.createDataFrame(orders, o_schema), spark.createDataFrame(receipts, r_schema))
    assert_same_rows(actual, spark_rows(settled))


def _run_to_parquet(stream, folder):
    query = (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ckpt")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def test_watermarked_streams_equal_batch_when_nothing_is_late(spark):
    from clickflow.operators.windows import tumbling_count
    from clickflow.plans.logins import login_events_by_window
    from clickflow.streaming.native import release_by_window, windowed_counts_stream

    rows = [(seq, seq % 4, "fail" if seq % 3 else "success", ORIGIN + dt.timedelta(seconds=seq * 0.7))
            for seq in range(300)]
    # A far-future row moves the watermark past every real window; it is removed after.
    sentinel = (10_000, 0, "success", ORIGIN + dt.timedelta(days=1))
    schema = "seq long, user_id long, outcome string, ts timestamp"
    folder = tempfile.mkdtemp(prefix="stream-g-")
    _write_chunks(spark, rows + [sentinel], schema, f"{folder}/source", 3)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/source")

    _run_to_parquet(windowed_counts_stream(source, "ts", "10 seconds", keys=["outcome"]), f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts/out").where("window_end < '2024-01-01 12:00:00'")
    expected = tumbling_count(spark.createDataFrame(rows, schema), "ts", "10 seconds", keys=["outcome"],
                              start_col="window_start", end_col="window_end")
    assert_same_rows(spark_rows(counted.select("window_start", "window_end", "outcome", "cnt")), spark_rows(expected))

    _run_to_parquet(release_by_window(source, "ts", "5 seconds"), f"{folder}/released")
    released = spark.read.parquet(f"{folder}/released/out").where("seq < 10000")
    expected = login_events_by_window(spark.createDataFrame(rows, schema).withColumn("ip", F.lit(None)))
    assert_same_rows(
        spark_rows(released.select("seq", "user_id", "outcome", "ts", "window_end")), spark_rows(expected)
    )


def test_row_behind_the_horizon_stops_the_job(spark):
    import pytest

    from clickflow.streaming.stateful import LateRowError, click_screening_stream

    rows = [(seq, 1, 2, "p", "c", ORIGIN + dt.timedelta(seconds=seq * 10)) for seq in range(40)]
    # the last click arrives ten minutes behind the others, beyond a one-minute horizon
    rows.append((40, 1, 2, "p", "c", ORIGIN + dt.timedelta(seconds=-600)))
    schema = "seq long, user_id long, ad_id long, province string, city string, ts timestamp"
    work = tempfile.mkdtemp(prefix="stream-h-")
    _write_chunks(spark, rows[:40], schema, f"{work}/source", 2)
    _write_chunks(spark, rows[40:], schema, f"{work}/source", 1)
    with pytest.raises(Exception) as caught:
        click_screening_stream(spark, f"{work}/source", work, max_delay="1 minute")
    assert "horizon" in str(caught.value) or isinstance(caught.value, LateRowError)


def test_reconciliation_waits_for_both_sides(spark, tmp_path):
    """A receipt that arrives a batch before its payment is matched, and a later copy changes nothing."""
    import datetime as dt

    from clickflow.streaming.stateful import receipt_reconcile_stream

    at = dt.datetime(2026, 4, 6, 12)
    work, orders, receipts = (str(tmp_path / name) for name in ("work", "orders", "receipts"))
    pay = spark.createDataFrame([(1, 10, "pay", "t1", at)], "seq long, order_id long, event_type string, tx_id string, ts timestamp")
    receipt = spark.createDataFrame([("t1", "card", at + dt.timedelta(seconds=1))], "tx_id string, pay_channel string, ts timestamp")
    pay.where("seq < 0").write.parquet(orders)
    receipt.write.parquet(receipts)
    assert receipt_reconcile_stream(spark, orders, receipts, work).count() == 0
    pay.write.mode("append").parquet(orders)
    rows = receipt_reconcile_stream(spark, orders, receipts, work, finish=True).collect()
    assert [r.status for r in rows] == ["matched"]


def test_clean_feed_and_unclosed_windows(spark, tmp_path):
    """Outputs without rows are read with their columns; lines of an unknown feed are set aside."""
    import datetime as dt

    from clickflow.streaming.jobs import feed_ingest_stream

    lines = spark.createDataFrame([(1, "keyed", "k,1")], "line_id long, feed string, line string")
    lines.write.parquet(str(tmp_path / "lines"))
    assert [tuple(r) for r in feed_ingest_stream(spark, str(tmp_path / "lines"), str(tmp_path / "a")).collect()] == [("keyed", "ingested", 1)]
    odd = spark.createDataFrame([(2, "refund", "x"), (3, None, "y")], lines.schema)
    odd.write.mode("append").parquet(str(tmp_path / "lines"))
    counts = {(r.feed, r.outcome): r.n_lines for r in feed_ingest_stream(spark, str(tmp_path / "lines"), str(tmp_path / "a")).collect()}
    assert counts == {("keyed", "ingested"): 1, ("refund", "quarantined"): 1, (None, "quarantined"): 1}
    views = spark.createDataFrame([(1, 1, 2, 3, "pv", dt.datetime(2026, 4, 6, 12))], "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp")
    views.write.parquet(str(tmp_path / "views"))
    assert hot_items_stream(spark, str(tmp_path / "views"), str(tmp_path / "b")).count() == 0


def _sign_ins(rng):
    t = 0
    for seq in range(300):
        t += rng.choice([0, 1, 1, 2, 3])
        outcome = rng.choice(["fail", "fail", "fail", "success"])
        yield seq, rng.choice([1, 2]), "192.0.2.1", outcome, ORIGIN + dt.timedelta(seconds=t)


def _clicks(rng):
    t = 0
    for seq in range(300):
        t += rng.choice([0, 0, 1, 1, 9])
        yield seq, rng.choice([1, 2]), 5, rng.choice(["north", None]), "city", ORIGIN + dt.timedelta(seconds=t)


def _order_events(rng):
    for seq in range(200):
        kind = rng.choice(["create", "pay"])
        tx = f"tx{seq}" if kind == "pay" else None
        yield seq, rng.randint(1, 30), kind, tx, ORIGIN + dt.timedelta(seconds=40 * seq)


def _values(rng):
    t = 0
    for seq in range(300):
        t += rng.choice([1, 3, 9, 11])
        yield seq, rng.choice(["left", "right"]), rng.choice("ab"), seq, ORIGIN + dt.timedelta(seconds=t)


STREAMS = {
    "failures": (stateful.login_fail_alerts_stream, logins.login_fail_alerts, "login_log", _sign_ins),
    "bursts": (stateful.login_burst_alerts_stream, logins.login_burst_alerts, "login_log", _sign_ins),
    "pairs": (stateful.paired_totals_stream, paired_totals, "keyed_values", _values),
    "orders": (stateful.order_monitor_stream, orders.order_monitor, "order_log", _order_events),
    "blacklist": (
        lambda *args, **more: stateful.click_screening_stream(*args, **more)["blacklist"],
        lambda clicks: ads.click_fraud_blacklist(screen_clicks(clicks)),
        "ad_click_log",
        _clicks,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_that_goes_on_after_its_end_repeats_nothing(spark, name):
    stream, batch, table, make = STREAMS[name]
    rows, schema = list(make(random.Random(12))), SCHEMAS[table]
    work = tempfile.mkdtemp(prefix="stream-end-")
    _write_chunks(spark, rows[:120], schema, f"{work}/source", 1)
    first = spark_rows(stream(spark, f"{work}/source", work, finish=True))
    assert_same_rows(first, spark_rows(batch(spark.createDataFrame(rows[:120], schema))))
    _write_chunks(spark, rows[120:], schema, f"{work}/source", 1)
    both = spark_rows(stream(spark, f"{work}/source", work, finish=True))
    assert_same_rows(both, spark_rows(batch(spark.createDataFrame(rows, schema))))


def _failures(seconds, first_seq=0):
    return [(first_seq + k, 1, "192.0.2.1", "fail", ORIGIN + dt.timedelta(seconds=s)) for k, s in enumerate(seconds)]


def test_a_longer_delay_repeats_nothing_and_late_rows_can_be_set_aside(spark):
    schema = SCHEMAS["login_log"]
    work = tempfile.mkdtemp(prefix="stream-delay-")
    _write_chunks(spark, _failures([0, 1, 100]), schema, f"{work}/source", 1)
    assert login_fail_alerts_stream(spark, f"{work}/source", work, max_delay="10 seconds").count() == 1
    _write_chunks(spark, _failures([200, 201, 400], 3), schema, f"{work}/source", 1)
    assert login_fail_alerts_stream(spark, f"{work}/source", work, max_delay="1 hour").count() == 1
    _write_chunks(spark, _failures([2, 401], 6), schema, f"{work}/source", 1)  # the first is behind what is published
    with pytest.raises(Exception, match="set_aside"):
        login_fail_alerts_stream(spark, f"{work}/source", work)
    alerts = login_fail_alerts_stream(spark, f"{work}/source", work, finish=True, late_rows="set_aside")
    assert sorted((r.first_seq, r.second_seq) for r in alerts.collect()) == [(0, 1), (3, 4), (5, 7)]
    assert [r.seq for r in spark.read.parquet(f"{work}/late_rows").collect()] == [6]


def test_a_job_reads_any_stream_and_keeps_little_state(spark):
    schema = SCHEMAS["keyed_values"]
    rows = list(_values(random.Random(3)))
    work = tempfile.mkdtemp(prefix="stream-any-")
    _write_chunks(spark, rows, schema, f"{work}/source", 5)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/source")
    tagged = stream.withColumn("offset", F.lit(1))  # a column that the job does not know
    assert_same_rows(spark_rows(paired_totals_stream(spark, tagged, work, finish=True)),
                     spark_rows(paired_totals(spark.createDataFrame(rows, schema))))
    waiting = read_state(spark, f"{work}/checkpoint", "rows").groupBy("key").count().collect()
    assert all(row["count"] <= 2 for row in waiting)  # the waiting value, and one that came at the latest time
    assert not Path(f"{work}/state").exists()
