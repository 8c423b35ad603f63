"""Matching of two event sides: payments against provider receipts, and tagged unions.

Both sides are first reduced to one row per transaction with map-side partial
aggregation, so repeated deliveries neither multiply join rows nor skew the join. The
reconciliation itself is one full outer equi-join on ``tx_id`` (a sort-merge join on a
unique key at scale) and a single projection that emits the matched row or the
leftovers of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, micros

RESULT_COLUMNS = ["tx_id", "order_id", "pay_channel", "pay_ts", "receipt_ts", "status"]


def dedupe_pays(pays: DataFrame) -> DataFrame:
    """One pay per ``tx_id``: the earliest by ``(pay_ts, seq)``. Input: tx_id, order_id, pay_ts, seq."""
    first = F.min(F.struct(F.col("pay_ts").alias("pay_ts"), F.col("seq").alias("seq"), F.col("order_id").alias("order_id")))
    return pays.groupBy("tx_id").agg(first.alias("p")).select("tx_id", "p.order_id", "p.pay_ts")


def dedupe_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per ``tx_id``: the earliest, ties to the smaller channel, NULL channel last."""
    first = F.min(
        F.struct(
            F.col("ts").alias("ts"),
            F.col("pay_channel").isNull().alias("no_channel"),
            F.col("pay_channel").alias("pay_channel"),
        )
    )
    return receipts.groupBy("tx_id").agg(first.alias("r")).select(
        "tx_id", "r.pay_channel", F.col("r.ts").alias("receipt_ts")
    )


def join_sides(pays: DataFrame, receipts: DataFrame, before="3 seconds", after="5 seconds") -> DataFrame:
    """One row per ``tx_id`` with both times, ``has_pay``, ``has_receipt`` and whether they are ``matched``.

    A pair is matched when ``pay_ts - before <= receipt_ts <= pay_ts + after``; with
    ``before=None, after=None`` the key alone decides. Both inputs must hold one row per ``tx_id``.
    """
    p = pays.select("tx_id", "order_id", "pay_ts", F.lit(True).alias("__has_p"))
    r = receipts.select("tx_id", "pay_channel", "receipt_ts", F.lit(True).alias("__has_r"))
    joined = p.join(r, "tx_id", "full_outer")
    has_p = F.coalesce(F.col("__has_p"), F.lit(False))
    has_r = F.coalesce(F.col("__has_r"), F.lit(False))
    if before is None and after is None:
        in_bounds = F.lit(True)
    else:
        gap = micros("receipt_ts") - micros("pay_ts")
        in_bounds = (gap >= -F.lit(duration_micros(before))) & (gap <= F.lit(duration_micros(after)))
    return joined.select(
        "tx_id", "order_id", "pay_channel", "pay_ts", "receipt_ts",
        has_p.alias("has_pay"), has_r.alias("has_receipt"), (has_p & has_r & in_bounds).alias("matched"),
    )


def reconcile(pays: DataFrame, receipts: DataFrame, before="3 seconds", after="5 seconds") -> DataFrame:
    """Pays against receipts by ``join_sides``, with a row for each ``matched`` pair.

    Otherwise the pay gives a ``missing_receipt`` row and the receipt a ``missing_payment`` row, so an out-of-bounds
    pair gives both.
    """
    joined = join_sides(pays, receipts, before, after)
    has_p, has_r, ok = F.col("has_pay"), F.col("has_receipt"), F.col("matched")

    def row(order_id, channel, pay_ts, receipt_ts, status):
        return F.struct(
            order_id.cast("bigint").alias("order_id"),
            channel.cast("string").alias("pay_channel"),
            pay_ts.cast("timestamp").alias("pay_ts"),
            receipt_ts.cast("timestamp").alias("receipt_ts"),
            F.lit(status).alias("status"),
        )

    null = F.lit(None)
    out = F.array(
        F.when(ok, row(F.col("order_id"), F.col("pay_channel"), F.col("pay_ts"), F.col("receipt_ts"), "matched")),
        F.when(has_p & ~ok, row(F.col("order_id"), null, F.col("pay_ts"), null, "missing_receipt")),
        F.when(has_r & ~ok, row(null, F.col("pay_channel"), null, F.col("receipt_ts"), "missing_payment")),
    )
    exploded = joined.select("tx_id", F.explode(F.filter(out, lambda x: x.isNotNull())).alias("o"))
    return exploded.select("tx_id", "o.order_id", "o.pay_channel", "o.pay_ts", "o.receipt_ts", "o.status")


def tagged_union(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """Feed two inputs to one operator while keeping their origin in ``side``."""
    return left.withColumn(side, F.lit("left")).unionByName(
        right.withColumn(side, F.lit("right")), allowMissingColumns=True
    )
