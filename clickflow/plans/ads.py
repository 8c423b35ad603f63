"""Jobs over the ad-click log: click-fraud screening and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import utc_day
from clickflow.operators.sequences import screen_clicks
from clickflow.operators.windows import tumbling_count
from clickflow.sources.tables import read_table

LIMIT = 5
HORIZON = "5 seconds"

CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]


def ad_click_screening(clicks: DataFrame, limit: int = LIMIT, horizon=HORIZON) -> DataFrame:
    """Every click with ``status`` (accepted or flagged) and ``prior_clicks``, per user and ad."""
    return screen_clicks(clicks.select(*CLICK_COLUMNS), ("user_id", "ad_id"), limit, horizon)


def click_fraud_blacklist(screened: DataFrame) -> DataFrame:
    """User and ad pairs flagged at least once, with click and flag totals."""
    flagged = F.col("status") == "flagged"
    totals = screened.groupBy("user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.count(F.when(flagged, 1)).alias("n_flagged"),
        F.min(F.when(flagged, F.col("ts"))).alias("first_flag_ts"),
        F.max(F.when(flagged, F.col("ts"))).alias("last_flag_ts"),
    )
    return totals.where(F.col("n_flagged") > 0)


def flagged_clicks_by_province(screened: DataFrame) -> DataFrame:
    """Daily clicks and flagged clicks per province (exact values, NULL its own group)."""
    return screened.groupBy(utc_day("ts").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count(F.when(F.col("status") == "flagged", 1)).alias("n_flagged")
    )


def province_ad_counts(screened: DataFrame, size="1 hour") -> DataFrame:
    """Accepted clicks per province in tumbling windows."""
    accepted = screened.where(F.col("status") == "accepted").select("province", "ts")
    return tumbling_count(accepted, "ts", size, keys=["province"], start_col=None, end_col="window_end")


def _screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_click_screening(read_table(spark, tables_dir, "ad_click_log"))


def ad_click_screening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _screened(spark, tables_dir)


def click_fraud_blacklist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_fraud_blacklist(_screened(spark, tables_dir))


def flagged_clicks_by_province_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_clicks_by_province(_screened(spark, tables_dir))


def province_ad_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_ad_counts(_screened(spark, tables_dir))


# Reference SQL (DuckDB) of the screening rule, written with a self-join count:
# epoch = clicks of the same user and ad more than 5 s older, n = position within epoch.
AD_CLICK_SCREENING_SQL = """
WITH c AS (
  SELECT *, epoch_us(ts) AS us FROM ad_click_log
), e AS (
  SELECT c.*, (SELECT count(*) FROM c AS o
               WHERE o.user_id = c.user_id AND o.ad_id = c.ad_id AND o.us < c.us - 5000000) AS epoch
  FROM c
), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch ORDER BY us, seq) AS n FROM e
)
SELECT seq, user_id, ad_id, province, city, ts,
       CASE WHEN n % 6 = 0 THEN 'flagged' ELSE 'accepted' END AS status,
       CAST((n - 1) % 6 AS INTEGER) AS prior_clicks
FROM n
"""

CLICK_FRAUD_BLACKLIST_SQL = f"""
WITH s AS ({AD_CLICK_SCREENING_SQL})
SELECT user_id, ad_id, count(*) AS n_clicks, count(*) FILTER (WHERE status = 'flagged') AS n_flagged,
       min(ts) FILTER (WHERE status = 'flagged') AS first_flag_ts,
       max(ts) FILTER (WHERE status = 'flagged') AS last_flag_ts
FROM s GROUP BY user_id, ad_id HAVING count(*) FILTER (WHERE status = 'flagged') > 0
"""

FLAGGED_CLICKS_BY_PROVINCE_SQL = f"""
WITH s AS ({AD_CLICK_SCREENING_SQL})
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, province, count(*) AS n_clicks,
       count(*) FILTER (WHERE status = 'flagged') AS n_flagged
FROM s GROUP BY ALL
"""

PROVINCE_AD_COUNTS_SQL = f"""
WITH s AS ({AD_CLICK_SCREENING_SQL})
SELECT make_timestamptz((floor(epoch_us(ts) / 3600000000)::BIGINT + 1) * 3600000000) AS window_end,
       province, count(*) AS cnt
FROM s WHERE status = 'accepted' GROUP BY ALL
"""
