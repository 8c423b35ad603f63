"""Jobs that follow shop visitors: visits, what they view next, carts left behind, new visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, from_micros, micros, utc_day
from clickflow.operators.scan import BUCKET, RECENT, Running, keyed_scan, with_recent
from clickflow.operators.windows import top_n
from clickflow.plans.behavior import only_views
from clickflow.plans.web import INGEST_ACCESS_LOG_SQL, page_requests
from clickflow.sources.access_log import usable_requests
from clickflow.sources.tables import read_table


def _with_visit(rows: DataFrame, key: str, idle, first: Column, bucket="6 hours") -> DataFrame:
    """Add ``__visit``, the value of ``first`` in the row that begins each visit; it must rise with ``ts``.

    A visit of a ``key`` ends when more than ``idle`` passes without a row."""
    idle_us = duration_micros(idle)
    recent = with_recent(rows, idle, bucket)
    previous = F.lag(micros("ts")).over(Window.partitionBy(key, BUCKET).orderBy("ts", "seq"))
    starts = previous.isNull() | (micros("ts") - previous > F.lit(idle_us))
    return keyed_scan(
        recent.withColumn("__starts", starts).where(~F.col(RECENT)).drop(BUCKET, RECENT),
        [key],
        order=[F.col("ts"), F.col("seq")],
        bucket=floor_div(micros("ts"), duration_micros(bucket)),
        running=[Running("__visit", "max", F.when(F.col("__starts"), first))],
    )


def user_sessions(behavior: DataFrame, idle="30 minutes", bucket="6 hours") -> DataFrame:
    """One row per visit of a user; a visit ends when more than ``idle`` passes without activity."""
    rows = behavior.select("seq", "user_id", "item_id", "behavior", "ts")
    visits = _with_visit(rows, "user_id", idle, F.col("ts"), bucket)
    return visits.groupBy("user_id", F.col("__visit").alias("session_start")).agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("n_views"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("n_purchases"),
    )


def landing_pages(requests: DataFrame, idle="30 minutes") -> DataFrame:
    """Where visits to the website begin: visits per day and first page, how many end there, and their mean length.

    A visitor is an address. Only page requests count; a visit ends when more than ``idle`` passes without one."""
    pages = page_requests(requests).select("seq", "ip", "url", "ts")
    visits = _with_visit(pages, "ip", idle, F.struct("ts", "seq", "url")).groupBy("ip", "__visit").agg(F.count(F.lit(1)).alias("n"))
    return visits.groupBy(utc_day(F.col("__visit.ts")).alias("day"), F.col("__visit.url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count(F.when(F.col("n") == 1, 1)).alias("n_bounces"), F.avg("n").alias("avg_requests")
    )


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Of the visitors first seen on ``cohort_day``, how many view items again ``days_later``."""
    days = only_views(behavior).select("user_id", utc_day("ts").alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("n_visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("n_visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("n_visitors") / cohort)


def next_viewed_items(behavior: DataFrame, n: int = 3, within="30 minutes", bucket="6 hours") -> DataFrame:
    """The ``n`` items that users most often view right after each item, at most ``within`` later."""
    views = with_recent(only_views(behavior).select("seq", "user_id", "item_id", "ts"), within, bucket)
    order = Window.partitionBy("user_id", BUCKET).orderBy("ts", "seq")
    before = F.lag(F.struct("item_id", "ts")).over(order)
    steps = views.withColumn("__before", before).where(
        ~F.col(RECENT)
        & (F.col("__before.item_id") != F.col("item_id"))
        & (micros("ts") - micros(F.col("__before.ts")) <= F.lit(duration_micros(within)))
    )
    counts = steps.groupBy(F.col("__before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return top_n(counts, ["item_id"], "next_item_id", n).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "next_item_id", "cnt"
    )


def cart_abandonment(behavior: DataFrame, within="24 hours", bucket="1 day") -> DataFrame:
    """Every cart add with the user's next purchase of that item, at most ``within`` later.

    A cart add without one is ``abandoned``, or still ``open`` when the log ends before its
    time is up. Purchases at the time of a cart add count as later.
    """
    within_us = duration_micros(within)
    t, buys = micros("ts"), F.col("behavior") == "buy"
    scanned = keyed_scan(
        behavior.where(F.col("behavior").isin("cart", "buy")).select("seq", "user_id", "item_id", "behavior", "ts"),
        ["user_id", "item_id"],
        order=[-t, F.when(buys, 0).otherwise(1), -F.col("seq")],
        bucket=floor_div(-t, duration_micros(bucket)),
        running=[Running("__buy", "min", F.when(buys, F.struct("ts", "seq")))],
    )
    log_end = behavior.agg(F.max(micros("ts"))).scalar()
    bought = F.coalesce(micros(F.col("__buy.ts")) - t <= F.lit(within_us), F.lit(False))
    return scanned.where(~buys).select(
        F.col("seq").alias("cart_seq"),
        "user_id",
        "item_id",
        F.col("ts").alias("cart_ts"),
        F.when(bought, F.col("__buy.seq")).alias("buy_seq"),
        F.when(bought, F.col("__buy.ts")).alias("buy_ts"),
        F.when(bought, "bought").when(t + F.lit(within_us) > log_end, "open").otherwise("abandoned").alias("status"),
    )


def unique_visitors(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Distinct visitors per tumbling window, and those among them who had never come before."""
    size_us = duration_micros(size)
    window = floor_div(micros("ts"), size_us).alias("__window")
    visits = only_views(behavior).select("user_id", window).distinct()
    first = F.min("__window").over(Window.partitionBy("user_id"))
    counted = visits.withColumn("__new", F.col("__window") == first).groupBy("__window").agg(
        F.count(F.lit(1)).alias("n_visitors"), F.count(F.when(F.col("__new"), 1)).alias("n_new")
    )
    return counted.select(
        from_micros((F.col("__window") + 1) * F.lit(size_us)).alias("window_end"), "n_visitors", "n_new"
    )


def landing_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_pages(usable_requests(read_table(spark, tables_dir, "access_log")))


def visitor_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention(read_table(spark, tables_dir, "behavior_log"))


def user_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, tables_dir, "behavior_log"))


def next_viewed_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_viewed_items(read_table(spark, tables_dir, "behavior_log"))


def cart_abandonment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_abandonment(read_table(spark, tables_dir, "behavior_log"))


def unique_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors(read_table(spark, tables_dir, "behavior_log"))


# Reference SQL (DuckDB).
USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800000000, true) AS s
  FROM behavior_log
), visits AS (
  SELECT *, sum(s::INT) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT item_id) AS n_items, count(*) FILTER (WHERE behavior = 'pv') AS n_views,
       count(*) FILTER (WHERE behavior = 'buy') AS n_purchases
FROM visits GROUP BY user_id, visit
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH steps AS (
  SELECT item_id, lead(item_id) OVER w AS next_item_id, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap
  FROM behavior_log WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), counts AS (
  SELECT item_id, next_item_id, count(*) AS cnt FROM steps
  WHERE next_item_id <> item_id AND gap <= 1800000000 GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER r AS INTEGER) AS rank, next_item_id, cnt
FROM counts WINDOW r AS (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) QUALIFY row_number() OVER r <= 3
"""

CART_ABANDONMENT_SQL = """
WITH matched AS (
  SELECT c.seq AS cart_seq, c.user_id, c.item_id, c.ts AS cart_ts,
         min({'ts': b.ts, 'seq': b.seq}) FILTER (WHERE b.seq IS NOT NULL) AS buy
  FROM behavior_log c LEFT JOIN behavior_log b
    ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.ts >= c.ts
  WHERE c.behavior = 'cart' GROUP BY ALL
), timed AS (
  SELECT *, coalesce(epoch_us(buy.ts) - epoch_us(cart_ts) <= 86400000000, false) AS bought FROM matched
)
SELECT cart_seq, user_id, item_id, cart_ts, CASE WHEN bought THEN buy.seq END AS buy_seq,
       CASE WHEN bought THEN buy.ts END AS buy_ts,
       CASE WHEN bought THEN 'bought'
            WHEN epoch_us(cart_ts) + 86400000000 > (SELECT max(epoch_us(ts)) FROM behavior_log) THEN 'open'
            ELSE 'abandoned' END AS status
FROM timed
"""

UNIQUE_VISITORS_SQL = """
WITH views AS (
  SELECT user_id, floor(epoch_us(ts) / 3600000000)::BIGINT AS w FROM behavior_log WHERE behavior = 'pv'
), firsts AS (
  SELECT user_id, min(w) AS w FROM views GROUP BY user_id
)
SELECT make_timestamptz((v.w + 1) * 3600000000) AS window_end, count(DISTINCT v.user_id) AS n_visitors,
       count(DISTINCT f.user_id) AS n_new
FROM views v LEFT JOIN firsts f ON f.user_id = v.user_id AND f.w = v.w GROUP BY v.w
"""

LANDING_PAGES_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}), pages AS (
  SELECT *, ts - lag(ts) OVER w > INTERVAL 30 MINUTES OR lag(ts) OVER w IS NULL AS starts FROM requests WHERE method = 'GET'
    AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
  WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY ip ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM pages
), visits AS (
  SELECT CAST(min(ts) AS DATE) AS day, arg_min(url, (epoch_us(ts), seq)) AS url, count(*) AS n FROM numbered GROUP BY ip, visit
)
SELECT day, url, count(*) AS n_visits, count(*) FILTER (n = 1) AS n_bounces, avg(n) AS avg_requests FROM visits GROUP BY day, url
"""

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_log WHERE behavior = 'pv'),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS n_visitors, count(*) / any_value(size) AS share
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
"""
