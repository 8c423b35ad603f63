"""Jobs over the web-server access log: hot pages, URL counts, lateness and daily tops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, from_micros, is_static_asset, micros, utc_day
from clickflow.operators.heavy_hitters import approx_top_k
from clickflow.operators.lateness import DROPPED, classify_lateness, with_frontier
from clickflow.operators.windows import range_counts, sliding_count, top_n, window_end_range
from clickflow.sources.access_log import ingest_access_log, usable_requests
from clickflow.sources.tables import read_table

SIZE = "10 minutes"
SLIDE = "5 seconds"
DELAY = "1 second"
LATENESS = "1 minute"


def page_requests(requests: DataFrame, method: str = "GET") -> DataFrame:
    """Requests of one exact method for pages, static assets (.css .js .png .ico) left out."""
    return requests.where((F.col("method") == method) & ~is_static_asset("url"))


def lateness_classes(requests: DataFrame, size=SIZE, slide=SLIDE, delay=DELAY, lateness=LATENESS) -> DataFrame:
    """Every usable request with its lateness status, frontier and lag, judged in arrival order."""
    framed = with_frontier(requests)
    return classify_lateness(framed, size, slide, delay, lateness)


def access_lateness_classes(requests: DataFrame) -> DataFrame:
    classes = lateness_classes(requests)
    lag = F.floor((F.col("frontier_us") - micros("ts")) / F.lit(1_000_000)).cast("long")
    return classes.select("seq", "ts", "status", lag.alias("lag"))


def late_access_rows(requests: DataFrame) -> DataFrame:
    """Page requests too late for every window they belong to (the hot-pages side output)."""
    classes = lateness_classes(requests)
    return page_requests(classes).where(F.col("status") == DROPPED).select("seq", "ts", "url")


def hot_pages(requests: DataFrame, n: int = 3, size=SIZE, slide=SLIDE, delay=DELAY, lateness=LATENESS) -> DataFrame:
    """Top ``n`` page URLs per sliding window, counting each request only in windows still open."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    classes = page_requests(lateness_classes(requests, size, slide, delay, lateness))
    _, last_end = window_end_range(micros("ts"), size_us, slide_us)
    counts = range_counts(classes, ["url"], F.col("first_open_end"), last_end, point_col="__end")
    ranked = top_n(counts, ["__end"], "url", n)
    return ranked.select(
        from_micros(F.col("__end") * F.lit(slide_us)).alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        "url",
        "cnt",
    )


def url_view_counts(requests: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """Page requests per URL in every sliding window, however late they arrived."""
    pages = page_requests(requests).select("url", "ts")
    return sliding_count(pages, "ts", size, slide, keys=["url"]).select("window_end", "url", "cnt")


def approx_hot_pages(requests: DataFrame, n: int = 3, size=SIZE, slide=SLIDE, epsilon: float = 0.001) -> DataFrame:
    """Approximate top ``n`` page URLs per sliding window over all kept lines, bounded memory."""
    pages = page_requests(requests).select("url", "ts")
    return approx_top_k(pages, "url", "ts", size, slide, n, epsilon)


def top_pages_daily(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested page URLs per UTC day."""
    counts = page_requests(requests).groupBy(utc_day("ts").alias("day"), "url").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["day"], "url", n).select("day", F.col("rank").cast("int").alias("rank"), "url", "cnt")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_requests(read_table(spark, tables_dir, "access_log"))


def ingest_access_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _requests(spark, tables_dir)


def access_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_access_log(read_table(spark, tables_dir, "access_log"))[1]


def hot_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_pages(_requests(spark, tables_dir))


def url_view_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_view_counts(_requests(spark, tables_dir))


def access_lateness_classes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_lateness_classes(_requests(spark, tables_dir))


def late_access_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_access_rows(_requests(spark, tables_dir))


def approx_hot_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_hot_pages(_requests(spark, tables_dir))


def top_pages_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pages_daily(_requests(spark, tables_dir))


# Reference SQL (DuckDB). Usable lines: at least 7 space-separated fields, a real
# dd/MM/yyyy:HH:mm:ss local time and a +hhmm/-hhmm offset; UTC = local - offset.
INGEST_ACCESS_LOG_SQL = """
WITH f AS (
  SELECT seq, string_split(line, ' ') AS p FROM access_log
), t AS (
  SELECT seq, p, len(p) AS n,
         regexp_matches(p[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') AS time_ok,
         regexp_matches(p[5], '^[+-][0-9]{4}$') AS off_ok
  FROM f
), parsed AS (
  SELECT seq, p[1] AS ip, p[5] AS tz_offset, p[6] AS method, p[7] AS url,
         try_strptime(p[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') AS local_ts,
         (CASE WHEN substr(p[5], 1, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(p[5], 2, 2) AS INTEGER) * 3600 + CAST(substr(p[5], 4, 2) AS INTEGER) * 60) AS off_s
  FROM t WHERE n >= 7 AND time_ok AND off_ok
)
SELECT seq, ip, local_ts - to_seconds(off_s) AS ts, tz_offset, method, url
FROM parsed WHERE local_ts IS NOT NULL
"""

_PAGES = """
pages AS (
  SELECT * FROM requests WHERE method = 'GET'
    AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
)"""

_FRONTIER = """
framed AS (
  SELECT *, epoch_us(ts) AS us,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM requests
), classed AS (
  SELECT *, floor(us / 5000000)::BIGINT AS pane,
    CASE WHEN m IS NULL OR (floor(us / 5000000)::BIGINT + 1) * 5000000 + 1000000 > m THEN 'on_time'
         WHEN (floor(us / 5000000)::BIGINT + 120) * 5000000 + 61000000 <= m THEN 'dropped'
         WHEN (floor(us / 5000000)::BIGINT + 1) * 5000000 + 61000000 <= m THEN 'partly_dropped'
         ELSE 'late_update' END AS status
  FROM framed
)"""

ACCESS_LATENESS_CLASSES_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}), {_FRONTIER}
SELECT seq, ts, status, CAST(floor((m - us) / 1000000) AS BIGINT) AS lag FROM classed
"""

LATE_ACCESS_ROWS_SQL = f"""
WITH requests0 AS ({INGEST_ACCESS_LOG_SQL}), requests AS (SELECT * FROM requests0), {_FRONTIER},
pages AS (
  SELECT * FROM classed WHERE method = 'GET'
    AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
)
SELECT seq, ts, url FROM pages WHERE status = 'dropped'
"""

HOT_PAGES_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}), {_FRONTIER},
pages AS (
  SELECT * FROM classed WHERE method = 'GET'
    AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
), ends AS (
  SELECT url, pane + g.i AS e, m FROM pages, range(1, 121) AS g(i)
), counted AS (
  SELECT e, url, count(*) AS cnt FROM ends WHERE m IS NULL OR e * 5000000 + 61000000 > m GROUP BY e, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rank FROM counted
)
SELECT make_timestamptz(e * 5000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM ranked WHERE rank <= 3
"""

URL_VIEW_COUNTS_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}), {_PAGES},
ends AS (SELECT url, floor(epoch_us(ts) / 5000000)::BIGINT + g.i AS e FROM pages, range(1, 121) AS g(i))
SELECT make_timestamptz(e * 5000000) AS window_end, url, count(*) AS cnt FROM ends GROUP BY e, url
"""

TOP_PAGES_DAILY_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}), {_PAGES},
counted AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, url, count(*) AS cnt FROM pages GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, url) AS rank FROM counted)
SELECT day, CAST(rank AS INTEGER) AS rank, url, cnt FROM ranked WHERE rank <= 10
"""
