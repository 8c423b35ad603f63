"""Ingestion jobs: raw feed lines and access-log lines to typed tables plus one quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.access_log import parse_access_log
from clickflow.sources.feeds import FEEDS, feed_reasons, ingest_feed
from clickflow.sources.tables import read_table

QUARANTINE_COLUMNS = ["source", "line_id", "line", "reason"]


def feed_quarantine(feed_lines: DataFrame, access_log: DataFrame) -> DataFrame:
    """Every rejected line: ``source`` is the feed name, or ``'access'`` for the access log."""
    feeds = feed_reasons(feed_lines).where(F.col("reason").isNotNull()).select(
        F.col("feed").alias("source"), "line_id", "line", "reason"
    )
    access = parse_access_log(access_log).where(F.col("reason").isNotNull()).select(
        F.lit("access").alias("source"), F.col("seq").alias("line_id"), "line", "reason"
    )
    return feeds.unionByName(access)


def feed_load_report(feed_lines: DataFrame) -> DataFrame:
    """Whether each feed can be loaded whole: one invalid line refuses it, and the first is named."""
    bad = F.min(F.when(F.col("reason").isNotNull(), F.col("line_id")))
    return feed_reasons(feed_lines).groupBy("feed").agg(
        F.when(bad.isNull(), "loaded").otherwise("refused").alias("status"),
        F.count(F.lit(1)).alias("n_lines"),
        bad.alias("first_bad_line_id"),
    )


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def ingest_behavior_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_feed(_lines(spark, tables_dir), "behavior")[0]


def ingest_ad_click_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_feed(_lines(spark, tables_dir), "ad_click")[0]


def ingest_login_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_feed(_lines(spark, tables_dir), "login")[0]


def ingest_order_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_feed(_lines(spark, tables_dir), "order")[0]


def ingest_receipt_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_feed(_lines(spark, tables_dir), "receipt")[0]


def ingest_keyed_value_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = ingest_feed(_lines(spark, tables_dir), "keyed")[0]
    return good.select("seq", "key", F.col("value").cast("bigint").alias("value"))


def strict_feed_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_load_report(_lines(spark, tables_dir))


def feed_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_quarantine(_lines(spark, tables_dir), read_table(spark, tables_dir, "access_log"))


FEED_NAMES = tuple(FEEDS)

# Reference SQL (DuckDB). Fields follow String.split: trailing empty fields are dropped.
_SPLIT = """
f AS (
  SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n
  FROM feed_lines WHERE feed = '{feed}'
)"""

_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {t}) END"
_SECS = ("CASE WHEN regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) BETWEEN -62135596800 AND 253402300799 "
         "THEN to_timestamp(TRY_CAST({x} AS BIGINT)) END")

INGEST_BEHAVIOR_LINES_SQL = f"""
WITH {_SPLIT.format(feed='behavior')}, t AS (
  SELECT line_id AS seq, {_INT.format(x='p[1]', t='BIGINT')} AS user_id, {_INT.format(x='p[2]', t='BIGINT')} AS item_id,
         {_INT.format(x='p[3]', t='INTEGER')} AS category_id, p[4] AS behavior, {_SECS.format(x='p[5]')} AS ts
  FROM f WHERE n >= 5
)
SELECT * FROM t WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
"""

INGEST_AD_CLICK_LINES_SQL = f"""
WITH {_SPLIT.format(feed='ad_click')}, t AS (
  SELECT line_id AS seq, {_INT.format(x='p[1]', t='BIGINT')} AS user_id, {_INT.format(x='p[2]', t='BIGINT')} AS ad_id,
         p[3] AS province, p[4] AS city, {_SECS.format(x='p[5]')} AS ts
  FROM f WHERE n >= 5
)
SELECT * FROM t WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
"""

INGEST_LOGIN_LINES_SQL = f"""
WITH {_SPLIT.format(feed='login')}, t AS (
  SELECT line_id AS seq, {_INT.format(x='p[1]', t='BIGINT')} AS user_id, p[2] AS ip, p[3] AS outcome,
         {_SECS.format(x='p[4]')} AS ts
  FROM f WHERE n >= 4
)
SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""

INGEST_ORDER_LINES_SQL = f"""
WITH {_SPLIT.format(feed='order')}, t AS (
  SELECT line_id AS seq, {_INT.format(x='p[1]', t='BIGINT')} AS order_id, p[2] AS event_type,
         CASE WHEN p[3] = '' THEN NULL ELSE p[3] END AS tx_id, {_SECS.format(x='p[4]')} AS ts
  FROM f WHERE n >= 4
)
SELECT * FROM t WHERE order_id IS NOT NULL AND ts IS NOT NULL
"""

INGEST_RECEIPT_LINES_SQL = f"""
WITH {_SPLIT.format(feed='receipt')}, t AS (
  SELECT line_id AS seq, p[1] AS tx_id, p[2] AS pay_channel, {_SECS.format(x='p[3]')} AS ts
  FROM f WHERE n >= 3
)
SELECT * FROM t WHERE ts IS NOT NULL
"""

INGEST_KEYED_VALUE_LINES_SQL = f"""
WITH {_SPLIT.format(feed='keyed')}, t AS (
  SELECT line_id AS seq, p[1] AS key, CAST({_INT.format(x='p[2]', t='INTEGER')} AS BIGINT) AS value
  FROM f WHERE n = 2 AND NOT regexp_full_match(line, '\\s*')
)
SELECT * FROM t WHERE value IS NOT NULL
"""

STRICT_FEED_LOAD_SQL = f"""
WITH valid AS (
  SELECT seq FROM ({INGEST_BEHAVIOR_LINES_SQL}) UNION ALL SELECT seq FROM ({INGEST_AD_CLICK_LINES_SQL})
  UNION ALL SELECT seq FROM ({INGEST_LOGIN_LINES_SQL}) UNION ALL SELECT seq FROM ({INGEST_ORDER_LINES_SQL})
  UNION ALL SELECT seq FROM ({INGEST_RECEIPT_LINES_SQL}) UNION ALL SELECT seq FROM ({INGEST_KEYED_VALUE_LINES_SQL})
)
SELECT feed, CASE WHEN count(*) = count(v.seq) THEN 'loaded' ELSE 'refused' END AS status, count(*) AS n_lines,
       min(line_id) FILTER (WHERE v.seq IS NULL) AS first_bad_line_id
FROM feed_lines LEFT JOIN valid v ON v.seq = line_id GROUP BY feed
"""
