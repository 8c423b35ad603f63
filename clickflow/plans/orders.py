"""Jobs over order events and payment receipts: timeouts, settlement and reconciliation.

Only event types of exactly ``'create'`` and ``'pay'`` take part (``'PAY'`` and
``'refund'`` are ignored). Events of an order are ordered by time, a create before a pay
at the same time, then arrival number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, micros, window_start
from clickflow.operators.matching import dedupe_pays, dedupe_receipts, join_sides, reconcile
from clickflow.operators.sequences import followed_by, order_status
from clickflow.sources.tables import read_table

TIMEOUT = "15 minutes"
LATE_HORIZON = "1 hour"


def order_pay_matches(orders: DataFrame, within=TIMEOUT) -> DataFrame:
    """Each create with the first later pay of its order; ``paid`` if under ``within``."""
    return followed_by(orders, within)


def order_timeouts(orders: DataFrame, within=TIMEOUT) -> DataFrame:
    """Creates without a pay of the same order less than ``within`` later."""
    matched = order_pay_matches(orders, within).where(F.col("status") == "timeout")
    deadline = F.timestamp_micros(micros("create_ts") + F.lit(duration_micros(within)))
    return matched.select("order_id", "create_seq", "create_ts", deadline.alias("deadline"))


def all_pays(orders: DataFrame) -> DataFrame:
    """Pay events with a transaction id, one per ``tx_id`` (earliest ``(ts, seq)``)."""
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull())
    return dedupe_pays(pays.select("tx_id", "order_id", F.col("ts").alias("pay_ts"), "seq"))


def payment_reconciliation(orders: DataFrame, receipts: DataFrame, before="3 seconds", after="5 seconds") -> DataFrame:
    """Pays against receipts by ``tx_id`` within ``[pay_ts - before, pay_ts + after]``."""
    return reconcile(all_pays(orders), dedupe_receipts(receipts), before, after)


def payment_reconciliation_by_key(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays against receipts on ``tx_id`` alone, whatever their times."""
    return reconcile(all_pays(orders), dedupe_receipts(receipts), None, None)


def missing_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays with no receipt in bounds; ``receipt_ts`` of an out-of-bounds receipt if any."""
    sides = join_sides(all_pays(orders), dedupe_receipts(receipts))
    return sides.where(F.col("has_pay") & ~F.col("matched")).select("tx_id", "order_id", "pay_ts", "receipt_ts")


def missing_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts with no pay in bounds; ``pay_ts`` of an out-of-bounds pay if any."""
    sides = join_sides(all_pays(orders), dedupe_receipts(receipts))
    return sides.where(F.col("has_receipt") & ~F.col("matched")).select("tx_id", "pay_channel", "receipt_ts", "pay_ts")


def order_settlement(orders: DataFrame, receipts: DataFrame, within=TIMEOUT) -> tuple[DataFrame, DataFrame]:
    """Reconcile the payments of orders paid in time; returns ``(settlement, timeouts)``."""
    matches = order_pay_matches(orders, within)
    return settle_matches(matches, receipts), timed_out(matches)


def settle_matches(matches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconcile the payments in ``matches``.

    Creates matched to the same pay share it, so repeated payments are removed (one per
    ``tx_id``) before the reconciliation; a pay without a transaction id cannot be
    reconciled, see ``payments_without_id``.
    """
    paid = matches.where((F.col("status") == "paid") & F.col("tx_id").isNotNull()).select(
        "tx_id", "order_id", "pay_ts", F.col("pay_seq").alias("seq")
    )
    return reconcile(dedupe_pays(paid), dedupe_receipts(receipts))


def timed_out(matches: DataFrame) -> DataFrame:
    """Creates that were not paid in time."""
    return matches.where(F.col("status") == "timeout").select("order_id", "create_seq", "create_ts")


def payments_without_id(matches: DataFrame) -> DataFrame:
    """Timely payments that name no transaction, once each, for someone to look into."""
    unnamed = matches.where((F.col("status") == "paid") & F.col("tx_id").isNull())
    return unnamed.select("order_id", "pay_seq", "pay_ts").distinct()


def settlement_channel_summary(settlement: DataFrame) -> DataFrame:
    return settlement.groupBy("pay_channel", "status").agg(F.count(F.lit(1)).alias("n_rows"))


def order_monitor(orders: DataFrame, timeout=TIMEOUT, late_horizon=LATE_HORIZON) -> DataFrame:
    return order_status(orders, timeout, late_horizon)


def order_outcomes_hourly(monitor: DataFrame) -> DataFrame:
    creates = monitor.where(F.col("status") != "pay_without_create")
    return creates.groupBy(window_start("create_ts", "1 hour").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("n_creates")
    )


def _orders(spark, d):
    return read_table(spark, d, "order_log")


def _receipts(spark, d):
    return read_table(spark, d, "receipt_log")


def order_pay_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_pay_matches(_orders(spark, tables_dir))


def order_timeouts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_timeouts(_orders(spark, tables_dir))


def order_settlement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_settlement(_orders(spark, tables_dir), _receipts(spark, tables_dir))[0]


def settlement_channel_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_channel_summary(order_settlement_query(spark, tables_dir))


def order_monitor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_monitor(_orders(spark, tables_dir))


def order_outcomes_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes_hourly(order_monitor_query(spark, tables_dir))


def payment_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_reconciliation(_orders(spark, tables_dir), _receipts(spark, tables_dir))


def payment_reconciliation_by_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_reconciliation_by_key(_orders(spark, tables_dir), _receipts(spark, tables_dir))


def missing_receipts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_receipts(_orders(spark, tables_dir), _receipts(spark, tables_dir))


def missing_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_payments(_orders(spark, tables_dir), _receipts(spark, tables_dir))


# Reference SQL (DuckDB).
_EVENTS = """
ev AS (
  SELECT *, CASE event_type WHEN 'create' THEN 0 ELSE 1 END AS kind, epoch_us(ts) AS us
  FROM order_log WHERE event_type IN ('create', 'pay')
)"""

ORDER_PAY_MATCHES_SQL = f"""
WITH {_EVENTS}, m AS (
  SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts, c.us AS cus,
    (SELECT min({{'us': p.us, 'seq': p.seq, 'tx': p.tx_id, 'ts': p.ts}}) FROM ev p
     WHERE p.order_id = c.order_id AND p.kind = 1 AND (p.us > c.us OR (p.us = c.us))) AS p
  FROM ev c WHERE c.kind = 0
)
SELECT order_id, create_seq, create_ts,
  CASE WHEN p.us - cus < 900000000 THEN p.seq END AS pay_seq,
  CASE WHEN p.us - cus < 900000000 THEN p.ts END AS pay_ts,
  CASE WHEN p.us - cus < 900000000 THEN p.tx END AS tx_id,
  CASE WHEN p.us - cus < 900000000 THEN 'paid' ELSE 'timeout' END AS status
FROM m
"""

ORDER_TIMEOUTS_SQL = f"""
WITH t AS ({ORDER_PAY_MATCHES_SQL})
SELECT order_id, create_seq, create_ts, create_ts + INTERVAL 15 MINUTE AS deadline FROM t WHERE status = 'timeout'
"""

_RECEIPTS = """
rc AS (
  SELECT tx_id, min({'ts': ts, 'nul': pay_channel IS NULL, 'ch': pay_channel}) AS r FROM receipt_log GROUP BY tx_id
), rcpt AS (SELECT tx_id, r.ch AS pay_channel, r.ts AS receipt_ts FROM rc)"""

_RECONCILE = """
j AS (
  SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts,
         p.tx_id IS NOT NULL AS has_p, r.tx_id IS NOT NULL AS has_r,
         (p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL
          AND epoch_us(r.receipt_ts) BETWEEN epoch_us(p.pay_ts) - {before} AND epoch_us(p.pay_ts) + {after}) AS ok
  FROM pays p FULL OUTER JOIN rcpt r ON p.tx_id = r.tx_id
)
SELECT tx_id, order_id, pay_channel, pay_ts, receipt_ts, 'matched' AS status FROM j WHERE ok
UNION ALL
SELECT tx_id, order_id, NULL, pay_ts, NULL, 'missing_receipt' FROM j WHERE has_p AND NOT ok
UNION ALL
SELECT tx_id, NULL, pay_channel, NULL, receipt_ts, 'missing_payment' FROM j WHERE has_r AND NOT ok
"""

_ALL_PAYS = """
pp AS (
  SELECT tx_id, min({'us': epoch_us(ts), 'seq': seq, 'order_id': order_id, 'ts': ts}) AS p
  FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL GROUP BY tx_id
), pays AS (SELECT tx_id, p.order_id AS order_id, p.ts AS pay_ts FROM pp)"""

PAYMENT_RECONCILIATION_SQL = f"WITH {_ALL_PAYS}, {_RECEIPTS}, " + _RECONCILE.format(before=3000000, after=5000000)

PAYMENT_RECONCILIATION_BY_KEY_SQL = f"WITH {_ALL_PAYS}, {_RECEIPTS}, " + _RECONCILE.format(
    before=999999999999999, after=999999999999999
)

MISSING_RECEIPTS_SQL = f"""
WITH rec AS ({PAYMENT_RECONCILIATION_SQL})
SELECT a.tx_id, a.order_id, a.pay_ts, b.receipt_ts
FROM rec a LEFT JOIN rec b ON a.tx_id = b.tx_id AND b.status = 'missing_payment'
WHERE a.status = 'missing_receipt'
"""

MISSING_PAYMENTS_SQL = f"""
WITH rec AS ({PAYMENT_RECONCILIATION_SQL})
SELECT a.tx_id, a.pay_channel, a.receipt_ts, b.pay_ts
FROM rec a LEFT JOIN rec b ON a.tx_id = b.tx_id AND b.status = 'missing_receipt'
WHERE a.status = 'missing_payment'
"""

ORDER_SETTLEMENT_SQL = f"""
WITH m AS ({ORDER_PAY_MATCHES_SQL}),
pp AS (
  SELECT tx_id, min({{'us': epoch_us(pay_ts), 'seq': pay_seq, 'order_id': order_id, 'ts': pay_ts}}) AS p
  FROM m WHERE status = 'paid' AND tx_id IS NOT NULL GROUP BY tx_id
), pays AS (SELECT tx_id, p.order_id AS order_id, p.ts AS pay_ts FROM pp), {_RECEIPTS},
""" + _RECONCILE.format(before=3000000, after=5000000)

SETTLEMENT_CHANNEL_SUMMARY_SQL = f"""
WITH s AS ({ORDER_SETTLEMENT_SQL}) SELECT pay_channel, status, count(*) AS n_rows FROM s GROUP BY ALL
"""

ORDER_MONITOR_SQL = f"""
WITH {_EVENTS}, o AS (
  SELECT *, lead(kind) OVER w AS nk, lead(us) OVER w AS nus, lead(ts) OVER w AS nts, lead(tx_id) OVER w AS ntx,
            lag(kind) OVER w AS pk, lag(us) OVER w AS pus
  FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY us, kind, seq)
), s AS (
  SELECT *, CASE
      WHEN kind = 0 AND nk = 1 AND nus - us <= 900000000 THEN 'paid'
      WHEN kind = 0 AND nk = 1 AND nus - us <= 4500000000 THEN 'paid_late'
      WHEN kind = 0 AND nk = 0 AND nus - us <= 900000000 THEN 'superseded'
      WHEN kind = 0 THEN 'timeout'
      WHEN pk = 0 AND us - pus <= 4500000000 THEN NULL
      ELSE 'pay_without_create' END AS status
  FROM o
)
SELECT order_id, seq, CASE WHEN kind = 0 THEN ts END AS create_ts,
  CASE WHEN kind = 1 THEN ts WHEN status IN ('paid', 'paid_late') THEN nts END AS pay_ts,
  CASE WHEN kind = 1 THEN tx_id WHEN status IN ('paid', 'paid_late') THEN ntx END AS tx_id,
  status
FROM s WHERE status IS NOT NULL
"""

ORDER_OUTCOMES_HOURLY_SQL = f"""
WITH m AS ({ORDER_MONITOR_SQL})
SELECT make_timestamptz(floor(epoch_us(create_ts) / 3600000000)::BIGINT * 3600000000) AS window_start, status,
       count(*) AS n_creates
FROM m WHERE status <> 'pay_without_create' GROUP BY ALL
"""
