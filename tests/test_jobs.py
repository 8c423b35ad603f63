"""Jobs write their main and side outputs to the places they promise."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from clickflow.plans.jobs import run_job
from clickflow.sources.tables import SCHEMAS


def _feed_tables(spark, folder):
    lines = [
        (1, "keyed", "a,1"),
        (2, "keyed", "b,2"),
        (3, "receipt", "tx1,card,1775000000"),
        (4, "receipt", "tx2,card,soon"),
        (5, "refund", "tx3"),
    ]
    spark.createDataFrame(lines, "line_id long, feed string, line string").write.parquet(f"{folder}/feed_lines.parquet")


def test_strict_load_writes_only_feeds_without_invalid_lines(spark, tmp_path):
    _feed_tables(spark, tmp_path)
    out = f"{tmp_path}/out"
    run_job(spark, "strict_feed_load", str(tmp_path), out)
    report = {r.feed: (r.status, r.n_lines, r.first_bad_line_id) for r in spark.read.parquet(f"{out}/report").collect()}
    assert report == {"keyed": ("loaded", 2, None), "receipt": ("refused", 2, 4), "refund": ("refused", 1, 5)}
    assert sorted(r.key for r in spark.read.parquet(f"{out}/keyed").collect()) == ["a", "b"]
    assert sorted(os.listdir(out)) == ["keyed", "report"]


def test_ingestion_writes_rows_and_quarantine_and_overwrites_nothing(spark, tmp_path):
    _feed_tables(spark, tmp_path)
    out = f"{tmp_path}/out"
    run_job(spark, "ingest_receipt_lines", str(tmp_path), out)
    assert [r.tx_id for r in spark.read.parquet(f"{out}/receipt").collect()] == ["tx1"]
    assert [r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [4]
    with pytest.raises(AnalysisException):
        run_job(spark, "ingest_receipt_lines", str(tmp_path), out)


def test_settlement_writes_every_output(spark, tmp_path):
    # Made-up orders: paid, paid without a transaction id (delivered twice), late, never paid.
    at = [dt.datetime(2026, 4, 6, 12) + dt.timedelta(minutes=m) for m in range(60)]
    events = [(1, 1, "create", None, at[0]), (2, 1, "pay", "a", at[1]), (3, 2, "create", None, at[0]), (4, 2, "create", None, at[1]), (5, 2, "pay", None, at[2])]
    events += [(6, 3, "create", None, at[0]), (7, 3, "pay", "c", at[30]), (8, 4, "create", None, at[0])]
    receipts = [("a", "card", at[1]), ("x", "wallet", at[5])]
    spark.createDataFrame(events, SCHEMAS["order_log"]).write.parquet(f"{tmp_path}/order_log.parquet")
    spark.createDataFrame(receipts, SCHEMAS["receipt_log"]).write.parquet(f"{tmp_path}/receipt_log.parquet")
    out = f"{tmp_path}/out"
    run_job(spark, "order_settlement", str(tmp_path), out)
    assert sorted(r.order_id for r in spark.read.parquet(f"{out}/timeouts").collect()) == [3, 4]
    assert [(r.order_id, r.pay_seq) for r in spark.read.parquet(f"{out}/payments_without_id").collect()] == [(2, 5)]
    for route, expected in (("matched", ["a"]), ("unmatched", ["x"])):
        assert [r.tx_id for r in spark.read.parquet(f"{out}/settlement/route={route}").collect()] == expected
    run_job(spark, "payment_reconciliation", str(tmp_path), f"{tmp_path}/all")
    statuses = {r.tx_id: r.status for r in spark.read.parquet(f"{tmp_path}/all/route=unmatched").collect()}
    assert statuses == {"c": "missing_receipt", "x": "missing_payment"}


def test_each_status_lands_in_its_own_folder(spark, tmp_path):
    clicks = [(seq, 1, 2, "north", None, dt.datetime(2026, 4, 6, 12)) for seq in range(7)]
    spark.createDataFrame(clicks, SCHEMAS["ad_click_log"]).write.parquet(f"{tmp_path}/ad_click_log.parquet")
    run_job(spark, "ad_click_screening", str(tmp_path), f"{tmp_path}/out")
    found = {status: sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/out/status={status}").collect()) for status in ("accepted", "flagged")}
    assert found == {"accepted": [0, 1, 2, 3, 4, 6], "flagged": [5]}
