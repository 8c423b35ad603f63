"""Jobs over the sign-in log: alerts on quick repeated failures.

A failure is an outcome of exactly ``'fail'``; ``'FAIL'``, ``'fail '`` and NULL are not
failures and break a chain. Events of a user are ordered by ``(ts, seq)``, so the order
of arrival does not matter; the address plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, equals_exactly, floor_div, from_micros, micros, utc_day
from clickflow.operators.scan import BUCKET, RECENT, with_recent
from clickflow.operators.sequences import consecutive_failures, failure_bursts
from clickflow.sources.tables import read_table

WITHIN = "2 seconds"


def login_fail_alerts(logins: DataFrame, within=WITHIN) -> DataFrame:
    """Adjacent failures of a user at most ``within`` apart (exactly 2 s alerts)."""
    return consecutive_failures(logins, within, inclusive=True)


def login_pattern_alerts(logins: DataFrame, within=WITHIN) -> DataFrame:
    """Adjacent failures of a user strictly less than ``within`` apart."""
    return consecutive_failures(logins, within, inclusive=False)


def login_burst_alerts(logins: DataFrame, within=WITHIN, min_count: int = 2) -> DataFrame:
    """One alert per uncancelled burst of failures within ``within`` of its first."""
    return failure_bursts(logins, within, min_count)


def login_takeover_alerts(logins: DataFrame, within="10 minutes", min_count: int = 3, bucket="1 hour") -> DataFrame:
    """Sign-ins that succeed right after ``min_count`` or more failures no more than ``within`` older.

    Only the unbroken run of failures directly before the success counts: any other outcome ends it.
    """
    fail = equals_exactly("outcome", "fail")
    slot = ["user_id", BUCKET]
    earlier = Window.partitionBy(*slot).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    # rows with the same number of non-failures before them: a run of failures and the row that ends it
    run = F.count(F.when(~fail, 1)).over(earlier)
    in_time = Window.partitionBy(*slot, "__run").orderBy("__t").rangeBetween(-duration_micros(within), 0)
    counted = (
        with_recent(logins, within, bucket)
        .withColumn("__t", micros("ts"))
        .withColumn("__run", run)
        .withColumn("first_fail_ts", F.min(F.when(fail, F.col("ts"))).over(in_time))
        .withColumn("n_failures", F.count(F.when(fail, 1)).over(in_time))
    )
    alerts = ~F.col(RECENT) & equals_exactly("outcome", "success") & (F.col("n_failures") >= min_count)
    return counted.where(alerts).select("seq", "user_id", "ip", "ts", "first_fail_ts", "n_failures")


def login_events_by_window(logins: DataFrame, size="5 seconds") -> DataFrame:
    """Every sign-in event tagged with the end of the tumbling window that holds it.

    In a batch every window is already closed, so releasing the rows is a projection; the
    streaming form holds rows until the watermark passes the window end.
    """
    size_us = duration_micros(size)
    end = from_micros((floor_div(micros("ts"), size_us) + 1) * F.lit(size_us))
    return logins.select("seq", "user_id", "outcome", "ts", end.alias("window_end"))


def attacking_addresses(logins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` addresses per day whose failed sign-ins hit the most accounts, and how many of these they then got into."""
    fail, at = equals_exactly("outcome", "fail"), F.struct("ts", "seq")
    known = logins.where(F.col("ip").isNotNull() & F.col("outcome").isin("fail", "success"))
    accounts = known.groupBy(utc_day("ts").alias("day"), "ip", "user_id").agg(
        F.count(F.when(fail, 1)).alias("n"), F.min(F.when(fail, at)).alias("failed"), F.max(F.when(~fail, at)).alias("entered")
    )
    addresses = accounts.where("n > 0").groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_failures"), F.count(F.when(F.col("entered") > F.col("failed"), 1)).alias("n_entered")
    )
    order = Window.partitionBy("day").orderBy(F.desc("n_users"), F.desc("n_failures"), "ip")
    ranked = addresses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "ip", "n_users", "n_failures", "n_entered")


def attacking_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacking_addresses(read_table(spark, tables_dir, "login_log"))


def login_fail_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_fail_alerts(read_table(spark, tables_dir, "login_log"))


def login_pattern_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_pattern_alerts(read_table(spark, tables_dir, "login_log"))


def login_burst_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_burst_alerts(read_table(spark, tables_dir, "login_log"))


def login_takeover_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_takeover_alerts(read_table(spark, tables_dir, "login_log"))


def login_events_by_window_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_events_by_window(read_table(spark, tables_dir, "login_log"))


_PAIRS = """
WITH o AS (
  SELECT user_id, seq, ts, coalesce(outcome = 'fail', false) AS f,
         lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts, lag(coalesce(outcome = 'fail', false)) OVER w AS pf
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_ts, ts AS last_ts
FROM o WHERE f AND pf AND epoch_us(ts) - epoch_us(pts) {op} 2000000
"""

# Reference SQL (DuckDB).
LOGIN_FAIL_ALERTS_SQL = _PAIRS.format(op="<=")
LOGIN_PATTERN_ALERTS_SQL = _PAIRS.format(op="<")

LOGIN_TAKEOVER_ALERTS_SQL = """
WITH o AS (
  SELECT *, coalesce(outcome = 'fail', false) AS f, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
  FROM login_log
), s AS (
  SELECT *, coalesce(max(CASE WHEN NOT f THEN i END)
                       OVER (PARTITION BY user_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS broken
  FROM o
)
SELECT s.seq, s.user_id, s.ip, s.ts, min(o.ts) AS first_fail_ts, count(*) AS n_failures
FROM s JOIN o ON o.user_id = s.user_id AND o.i > s.broken AND o.i < s.i AND epoch_us(s.ts) - epoch_us(o.ts) <= 600000000
WHERE s.outcome = 'success' GROUP BY ALL HAVING count(*) >= 3
"""

LOGIN_EVENTS_BY_WINDOW_SQL = """
SELECT seq, user_id, outcome, ts, make_timestamptz((floor(epoch_us(ts) / 5000000)::BIGINT + 1) * 5000000) AS window_end
FROM login_log
"""

# Bursts follow a state machine, so their SQL form is a recursive walk over each
# user's rows in (ts, seq) order carrying the open burst.
LOGIN_BURST_ALERTS_SQL = """
WITH RECURSIVE o AS (
  SELECT user_id, epoch_us(ts) AS us, coalesce(outcome = 'fail', false) AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
  FROM login_log
), walk AS (
  SELECT user_id, i,
         CASE WHEN f THEN us END AS first_us, CASE WHEN f THEN us END AS last_us,
         CASE WHEN f THEN 1 ELSE 0 END AS n, NULL::BIGINT AS out_first, NULL::BIGINT AS out_last,
         NULL::BIGINT AS out_n
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.user_id, o.i,
    CASE WHEN o.f AND w.first_us IS NOT NULL AND o.us <= w.first_us + 2000000 THEN w.first_us
         WHEN o.f THEN o.us
         WHEN w.first_us IS NOT NULL AND o.us <= w.first_us + 2000000 THEN NULL
         ELSE NULL END,
    CASE WHEN o.f AND w.first_us IS NOT NULL AND o.us <= w.first_us + 2000000 THEN o.us
         WHEN o.f THEN o.us ELSE NULL END,
    CASE WHEN o.f AND w.first_us IS NOT NULL AND o.us <= w.first_us + 2000000 THEN w.n + 1
         WHEN o.f THEN 1 ELSE 0 END,
    CASE WHEN w.first_us IS NOT NULL AND o.us > w.first_us + 2000000 THEN w.first_us END,
    CASE WHEN w.first_us IS NOT NULL AND o.us > w.first_us + 2000000 THEN w.last_us END,
    CASE WHEN w.first_us IS NOT NULL AND o.us > w.first_us + 2000000 THEN w.n END
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.i = w.i + 1
), closed AS (
  SELECT user_id, out_first AS first_us, out_last AS last_us, out_n AS n FROM walk WHERE out_first IS NOT NULL
  UNION ALL
  SELECT w.user_id, w.first_us, w.last_us, w.n FROM walk w
  WHERE w.first_us IS NOT NULL AND w.i = (SELECT max(i) FROM o WHERE o.user_id = w.user_id)
)
SELECT user_id, make_timestamptz(first_us) AS first_ts, make_timestamptz(last_us) AS last_ts, CAST(n AS BIGINT) AS n_failures
FROM closed WHERE n >= 2
"""

ATTACKING_ADDRESSES_SQL = """
WITH accounts AS (
  SELECT CAST(ts AS DATE) AS day, ip, user_id, count(*) FILTER (outcome = 'fail') AS n,
         min((epoch_us(ts), seq)) FILTER (outcome = 'fail') AS failed, max((epoch_us(ts), seq)) FILTER (outcome = 'success') AS entered
  FROM login_log WHERE ip IS NOT NULL AND outcome IN ('fail', 'success') GROUP BY ALL
), addresses AS (
  SELECT day, ip, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_failures, count(*) FILTER (entered > failed) AS n_entered
  FROM accounts WHERE n > 0 GROUP BY day, ip
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_users DESC, n_failures DESC, ip) AS rank FROM addresses
)
SELECT day, CAST(rank AS INTEGER) AS rank, ip, n_users, n_failures, n_entered FROM ranked WHERE rank <= 10
"""
