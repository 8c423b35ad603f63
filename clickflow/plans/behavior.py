"""Jobs over the behaviour log: hot items, page-view traffic and related reports.

Every function named ``*_query`` takes ``(spark, tables_dir)`` and returns a DataFrame;
the others take and return DataFrames so they also run on other inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, from_micros, micros, utc_day
from clickflow.operators.heavy_hitters import approx_top_k
from clickflow.operators.windows import sliding_count, top_n, top_n_of_many, tumbling_count
from clickflow.sources.tables import read_table

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"
TEN_MINUTES = "10 minutes"


def only_views(behavior: DataFrame) -> DataFrame:
    """Keep page views (``behavior`` exactly ``'pv'``).

    Written as a plain equality so the Parquet scan receives it as a pushed filter.
    """
    return behavior.where(F.col("behavior") == "pv")


def item_view_counts(behavior: DataFrame, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Views per item in every sliding window, tagged with the window end."""
    views = only_views(behavior).select("item_id", "ts")
    return sliding_count(views, "ts", size, slide, keys=["item_id"]).select("window_end", "item_id", "cnt")


def hot_items(behavior: DataFrame, n: int = 5, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Top ``n`` viewed items per sliding window; ties go to the smaller item id."""
    counts = item_view_counts(behavior, size, slide)
    return top_n_of_many(counts, "window_end", "item_id", n).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "item_id", "cnt"
    )


def approx_hot_items(behavior: DataFrame, n: int = 5, size=HOUR, slide=FIVE_MINUTES, epsilon: float = 0.001) -> DataFrame:
    """Approximate top ``n`` items per sliding window with at most ``1/epsilon`` counters per window."""
    views = only_views(behavior).select("item_id", "ts")
    return approx_top_k(views, "item_id", "ts", size, slide, n, epsilon)


def hot_categories(behavior: DataFrame, n: int = 5, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Top ``n`` viewed categories per sliding window; views without a category are left out."""
    views = only_views(behavior).where(F.col("category_id").isNotNull()).select("category_id", "ts")
    counts = sliding_count(views, "ts", size, slide, keys=["category_id"])
    return top_n(counts, ["window_end"], "category_id", n).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "category_id", "cnt"
    )


def hot_items_by_category(behavior: DataFrame, n: int = 3, size=HOUR) -> DataFrame:
    """Top ``n`` viewed items of each category in every tumbling window."""
    views = only_views(behavior).where(F.col("category_id").isNotNull()).select("category_id", "item_id", "ts")
    counts = tumbling_count(views, "ts", size, keys=["category_id", "item_id"], start_col=None, end_col="window_end")
    return top_n(counts, ["window_end", "category_id"], "item_id", n).select(
        "window_end", "category_id", F.col("rank").cast("int").alias("rank"), "item_id", "cnt"
    )


def page_view_traffic(behavior: DataFrame, size=TEN_MINUTES) -> DataFrame:
    """Page views per tumbling window."""
    views = only_views(behavior).select("ts")
    return tumbling_count(views, "ts", size, start_col="window_start", end_col="window_end")


def behavior_counts_hourly(behavior: DataFrame, size=HOUR) -> DataFrame:
    """Rows per exact behaviour value (dirty values and NULL kept apart) per tumbling window."""
    return tumbling_count(behavior.select("behavior", "ts"), "ts", size, keys=["behavior"])


def item_funnel_daily(behavior: DataFrame) -> DataFrame:
    """Daily views, cart adds, favourites and purchases per item (exact values only)."""
    steps = ("pv", "cart", "fav", "buy")
    counted = behavior.where(F.col("behavior").isin(*steps)).groupBy(utc_day("ts").alias("day"), "item_id")
    return counted.agg(
        *[F.count(F.when(F.col("behavior") == step, 1)).alias(f"n_{step}") for step in steps]
    )


def category_conversion_daily(behavior: DataFrame) -> DataFrame:
    """Per UTC day and category: distinct viewers, distinct buyers and their ratio.

    A buyer counts only with an exact ``'buy'`` row, a viewer with an exact ``'pv'`` row;
    rows without a category are left out. ``conversion`` is buyers / viewers, NULL when
    the category had buys but no views that day.
    """
    rows = behavior.where(F.col("behavior").isin("pv", "buy") & F.col("category_id").isNotNull())
    # one row per (day, category, user, behavior) first, so the distinct counts below
    # aggregate small partial states instead of every event
    per_user = rows.select(utc_day("ts").alias("day"), "category_id", "user_id", "behavior").distinct()
    counted = per_user.groupBy("day", "category_id").agg(
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("viewers"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("buyers"),
    )
    ratio = F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers"))
    return counted.withColumn("conversion", ratio)


def hot_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items(read_table(spark, tables_dir, "behavior_log"))


def approx_hot_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_hot_items(read_table(spark, tables_dir, "behavior_log"))


def item_view_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_view_counts(read_table(spark, tables_dir, "behavior_log"))


def hot_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_categories(read_table(spark, tables_dir, "behavior_log"))


def hot_items_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_by_category(read_table(spark, tables_dir, "behavior_log"))


def traffic_alarms(behavior: DataFrame, size="10 minutes", tolerance: float = 3.0) -> DataFrame:
    """Views per window against the mean of the same time on the two days before: ``drop``, ``spike`` or ``normal``.

    A difference of up to ``tolerance`` standard deviations of a Poisson count is normal. Windows without views are judged too, if any were
    expected. Judging begins two days after the first view."""
    size_us = duration_micros(size)
    day = duration_micros("1 day") // size_us
    counts = only_views(behavior).groupBy(floor_div(micros("ts"), size_us).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    uses = F.array(
        F.struct(F.col("at").alias("window"), F.col("n").alias("cnt"), none.alias("before")),
        *(F.struct((F.col("at") + k * day).alias("window"), none.alias("cnt"), F.col("n").alias("before")) for k in (1, 2)),
    )
    first, last = counts.agg(F.min("at")).scalar(), counts.agg(F.max("at")).scalar()
    judged = counts.select(F.inline(uses)).groupBy("window").agg(F.sum("cnt").alias("cnt"), (F.sum("before") / 2).alias("expected"))
    off = F.col("cnt") - F.col("expected")
    status = F.when(off * off <= tolerance**2 * F.col("expected"), "normal").when(off < 0, "drop").otherwise("spike")
    return judged.where((F.col("window") >= first + 2 * day) & (F.col("window") <= last)).select(
        from_micros(F.col("window") * F.lit(size_us)).alias("window_start"), "cnt", "expected", status.alias("status")
    )


def traffic_alarms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_alarms(read_table(spark, tables_dir, "behavior_log"))


def page_view_traffic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_view_traffic(read_table(spark, tables_dir, "behavior_log"))


def behavior_counts_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_counts_hourly(read_table(spark, tables_dir, "behavior_log"))


def category_conversion_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_conversion_daily(read_table(spark, tables_dir, "behavior_log"))


def item_funnel_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_funnel_daily(read_table(spark, tables_dir, "behavior_log"))


# Reference SQL (DuckDB) for the reports above, over tables registered under their names.
# A view lies in the 12 hourly windows whose end index (in 5-minute steps) runs from
# floor(ts / 5 min) + 1 to floor(ts / 5 min) + 12.
HOT_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, epoch_us(ts) AS us FROM behavior_log WHERE behavior = 'pv'
), ends AS (
  SELECT item_id, (floor(us / 300000000)::BIGINT + g.i) AS e
  FROM views, range(1, 13) AS g(i)
), counts AS (
  SELECT e, item_id, count(*) AS cnt FROM ends GROUP BY e, item_id
), ranked AS (
  SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank FROM counts
)
SELECT make_timestamptz(e * 300000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rank <= 5
"""

ITEM_VIEW_COUNTS_SQL = """
WITH views AS (
  SELECT item_id, epoch_us(ts) AS us FROM behavior_log WHERE behavior = 'pv'
), ends AS (
  SELECT item_id, (floor(us / 300000000)::BIGINT + g.i) AS e FROM views, range(1, 13) AS g(i)
)
SELECT make_timestamptz(e * 300000000) AS window_end, item_id, count(*) AS cnt FROM ends GROUP BY e, item_id
"""

HOT_CATEGORIES_SQL = """
WITH views AS (
  SELECT category_id, epoch_us(ts) AS us FROM behavior_log WHERE behavior = 'pv' AND category_id IS NOT NULL
), ends AS (
  SELECT category_id, (floor(us / 300000000)::BIGINT + g.i) AS e FROM views, range(1, 13) AS g(i)
), counts AS (
  SELECT e, category_id, count(*) AS cnt FROM ends GROUP BY e, category_id
), ranked AS (
  SELECT e, category_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rank FROM counts
)
SELECT make_timestamptz(e * 300000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, cnt
FROM ranked WHERE rank <= 5
"""

HOT_ITEMS_BY_CATEGORY_SQL = """
WITH counts AS (
  SELECT floor(epoch_us(ts) / 3600000000)::BIGINT + 1 AS e, category_id, item_id, count(*) AS cnt
  FROM behavior_log WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e, category_id ORDER BY cnt DESC, item_id) AS rank FROM counts
)
SELECT make_timestamptz(e * 3600000000) AS window_end, category_id, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rank <= 3
"""

PAGE_VIEW_TRAFFIC_SQL = """
SELECT make_timestamptz(p * 600000000) AS window_start, make_timestamptz((p + 1) * 600000000) AS window_end,
       count(*) AS cnt
FROM (SELECT floor(epoch_us(ts) / 600000000)::BIGINT AS p FROM behavior_log WHERE behavior = 'pv')
GROUP BY p
"""

BEHAVIOR_COUNTS_HOURLY_SQL = """
SELECT make_timestamptz(p * 3600000000) AS window_start, behavior, count(*) AS cnt
FROM (SELECT floor(epoch_us(ts) / 3600000000)::BIGINT AS p, behavior FROM behavior_log)
GROUP BY p, behavior
"""

ITEM_FUNNEL_DAILY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS n_pv,
       count(*) FILTER (WHERE behavior = 'cart') AS n_cart,
       count(*) FILTER (WHERE behavior = 'fav') AS n_fav,
       count(*) FILTER (WHERE behavior = 'buy') AS n_buy
FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
"""

CATEGORY_CONVERSION_DAILY_SQL = """
WITH u AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, category_id, user_id, behavior
  FROM behavior_log WHERE behavior IN ('pv', 'buy') AND category_id IS NOT NULL
), c AS (
  SELECT day, category_id, count(*) FILTER (WHERE behavior = 'pv') AS viewers,
         count(*) FILTER (WHERE behavior = 'buy') AS buyers
  FROM u GROUP BY day, category_id
)
SELECT day, category_id, viewers, buyers,
       CASE WHEN viewers > 0 THEN CAST(buyers AS DOUBLE) / viewers END AS conversion
FROM c
"""

TRAFFIC_ALARMS_SQL = """
WITH counts AS (
  SELECT floor(epoch_us(ts) / 600000000)::BIGINT AS w, count(*) AS n FROM behavior_log WHERE behavior = 'pv' GROUP BY w
), windows AS (
  SELECT unnest(range((SELECT min(w) + 288 FROM counts), (SELECT max(w) + 1 FROM counts))) AS w
), judged AS (
  SELECT w, coalesce(a.n, 0) AS cnt, (coalesce(b.n, 0) + coalesce(c.n, 0)) / 2 AS expected
  FROM windows LEFT JOIN counts a USING (w) LEFT JOIN counts b ON b.w = windows.w - 144 LEFT JOIN counts c ON c.w = windows.w - 288
)
SELECT make_timestamptz(w * 600000000) AS window_start, cnt, expected,
  CASE WHEN (cnt - expected) * (cnt - expected) <= 9 * expected THEN 'normal' WHEN cnt < expected THEN 'drop' ELSE 'spike' END AS status
FROM judged WHERE cnt > 0 OR expected > 0
"""
