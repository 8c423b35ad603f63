"""Jobs over the app marketing log: actions per channel and behaviour in time windows.

Values are compared as stored: ``'click'`` and ``'CLICK'`` are different behaviours and
NULL channel or behaviour is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, micros, utc_day
from clickflow.operators.scan import BUCKET, RECENT, with_recent
from clickflow.operators.windows import sliding_count
from clickflow.sources.tables import read_table

SIZE = "1 hour"
SLIDE = "5 seconds"


def drop_behaviors(actions: DataFrame, behaviors=("UNINSTALL",)) -> DataFrame:
    """Leave out rows whose behaviour is exactly one of ``behaviors``; NULL stays.

    Written as ``IS NULL OR NOT IN`` so the Parquet scan receives it as a pushed filter.
    """
    behavior = F.col("behavior")
    return actions.where(behavior.isNull() | ~behavior.isin(*behaviors))


def marketing_by_channel(actions: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """Actions per (channel, behaviour) in every sliding window, uninstalls excluded."""
    kept = drop_behaviors(actions).select("channel", "behavior", "ts")
    return sliding_count(kept, "ts", size, slide, keys=["channel", "behavior"]).select(
        "window_end", "channel", "behavior", "cnt"
    )


def marketing_totals(actions: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """All actions but uninstalls in every sliding window."""
    kept = drop_behaviors(actions).select("ts")
    return sliding_count(kept, "ts", size, slide).select("window_end", "cnt")


def channel_daily_totals(actions: DataFrame) -> DataFrame:
    """Actions per UTC day, channel and behaviour, uninstalls and dirty values included."""
    return actions.groupBy(utc_day("ts").alias("day"), "channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def channel_funnel(actions: DataFrame) -> DataFrame:
    """Users per channel who click, then download, then install, by the UTC day of their first click.

    Each step is the user's first of its kind after the step before, in ``(ts, seq)`` order.
    """
    at = F.struct("ts", "seq")
    user = ["user_id", "channel"]
    steps = actions.where(F.col("behavior").isin("CLICK", "DOWNLOAD", "INSTALL"))
    entered = steps.groupBy(*user).agg(
        F.min(F.when(F.col("behavior") == "CLICK", at)).alias("clicked"),
        F.max(F.when(F.col("behavior") == "INSTALL", at)).alias("last_install"),
    ).where(F.col("clicked").isNotNull())
    downloads = steps.where(F.col("behavior") == "DOWNLOAD").select(
        F.col("user_id").alias("__user"), F.col("channel").alias("__channel"), at.alias("download")
    )
    later = (
        (F.col("user_id") == F.col("__user"))
        & F.col("channel").eqNullSafe(F.col("__channel"))
        & (F.col("download") > F.col("clicked"))
    )
    reached = entered.join(downloads, later, "left").groupBy(*user, "clicked", "last_install").agg(
        F.min("download").alias("downloaded")
    )
    return reached.groupBy(utc_day("clicked.ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("n_clicked"),
        F.count("downloaded").alias("n_downloaded"),
        F.count(F.when(F.col("last_install") > F.col("downloaded"), 1)).alias("n_installed"),
    )


def install_attribution(actions: DataFrame) -> DataFrame:
    """Installs credited to the channels whose clicks of the same user came up to 24 hours before, by UTC day.

    ``last_click`` gives an install to its latest click, ``shared_credit`` an equal part to each of its clicks. Installs without
    a click credit nobody. Rows are shuffled once, by user and day, and each is read in a fixed number of running sums.
    """
    day_us = duration_micros("1 day")
    click, install = F.col("behavior") == "CLICK", F.col("behavior") == "INSTALL"
    steps = with_recent(actions.where(F.col("behavior").isin("CLICK", "INSTALL")), day_us, day_us).withColumn("__t", micros("ts"))
    user_day = Window.partitionBy("user_id", BUCKET)
    before = user_day.orderBy("__t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    after = user_day.orderBy(F.desc("__t"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    too_old = user_day.orderBy("__t").rangeBetween(Window.unboundedPreceding, -day_us - 1)
    in_reach = user_day.orderBy("__t").rangeBetween(Window.unboundedPreceding, day_us)
    touched = (
        steps.where(click | ~F.col(RECENT))
        .withColumn("__touches", F.when(install, F.count_if(click).over(before) - F.count_if(click).over(too_old)))
        .withColumn("__last", F.last(F.when(click, F.struct("channel")), ignorenulls=True).over(before))
        .withColumn("__part", F.when(F.col("__touches") > 0, 1 / F.col("__touches")))
    )
    # All installs here are of one day: a click of that day serves those after it, one of the day before those within reach.
    served = F.when(F.col(RECENT), F.sum("__part").over(in_reach)).otherwise(F.sum("__part").over(after))
    credits = touched.select(
        F.date_from_unix_date(F.col(BUCKET).cast("int")).alias("day"),
        F.when(install, F.col("__last.channel")).otherwise(F.col("channel")).alias("channel"),
        F.when(install & (F.col("__touches") > 0), 1).alias("last"),
        F.when(click, served).alias("shared"),
    )
    return credits.where("last is not null or shared is not null").groupBy("day", "channel").agg(
        F.count("last").alias("last_click"), F.sum("shared").alias("shared_credit")
    )


def marketing_by_channel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_by_channel(read_table(spark, tables_dir, "marketing_log"))


def marketing_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_totals(read_table(spark, tables_dir, "marketing_log"))


def channel_daily_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_daily_totals(read_table(spark, tables_dir, "marketing_log"))


def install_attribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return install_attribution(read_table(spark, tables_dir, "marketing_log"))


def channel_funnel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_funnel(read_table(spark, tables_dir, "marketing_log"))


# Reference SQL (DuckDB): each row lies in the 720 windows whose end index (in 5 s steps)
# runs from floor(ts / 5 s) + 1 to floor(ts / 5 s) + 720.
MARKETING_BY_CHANNEL_SQL = """
WITH kept AS (
  SELECT channel, behavior, floor(epoch_us(ts) / 5000000)::BIGINT AS pane
  FROM marketing_log WHERE behavior IS DISTINCT FROM 'UNINSTALL'
), panes AS (
  SELECT channel, behavior, pane, count(*) AS c FROM kept GROUP BY ALL
), ends AS (
  SELECT channel, behavior, pane + g.i AS e, c FROM panes, range(1, 721) AS g(i)
)
SELECT make_timestamptz(e * 5000000) AS window_end, channel, behavior, sum(c)::BIGINT AS cnt
FROM ends GROUP BY e, channel, behavior
"""

MARKETING_TOTALS_SQL = """
WITH panes AS (
  SELECT floor(epoch_us(ts) / 5000000)::BIGINT AS pane, count(*) AS c
  FROM marketing_log WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1
), ends AS (
  SELECT pane + g.i AS e, c FROM panes, range(1, 721) AS g(i)
)
SELECT make_timestamptz(e * 5000000) AS window_end, sum(c)::BIGINT AS cnt FROM ends GROUP BY e
"""

CHANNEL_DAILY_TOTALS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, channel, behavior, count(*) AS cnt
FROM marketing_log GROUP BY ALL
"""

CHANNEL_FUNNEL_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel ORDER BY ts, seq) AS i FROM marketing_log
), c AS (
  SELECT user_id, channel, min(i) AS i, min(ts) AS ts FROM o WHERE behavior = 'CLICK' GROUP BY ALL
), d AS (
  SELECT c.user_id, c.channel, c.ts, min(o.i) AS i FROM c LEFT JOIN o
    ON o.user_id = c.user_id AND o.channel IS NOT DISTINCT FROM c.channel AND o.behavior = 'DOWNLOAD' AND o.i > c.i
  GROUP BY ALL
), n AS (
  SELECT d.user_id, d.channel, d.ts, d.i AS downloaded, min(o.i) AS installed FROM d LEFT JOIN o
    ON o.user_id = d.user_id AND o.channel IS NOT DISTINCT FROM d.channel AND o.behavior = 'INSTALL' AND o.i > d.i
  GROUP BY ALL
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, channel, count(*) AS n_clicked, count(downloaded) AS n_downloaded,
       count(installed) AS n_installed
FROM n GROUP BY ALL
"""

INSTALL_ATTRIBUTION_SQL = """
WITH touches AS (
  SELECT i.seq, CAST(timezone('UTC', i.ts) AS DATE) AS day, c.channel,
         row_number() OVER (PARTITION BY i.seq ORDER BY c.ts DESC, c.seq DESC) AS back, count(*) OVER (PARTITION BY i.seq) AS n
  FROM marketing_log i JOIN marketing_log c
    ON c.user_id = i.user_id AND (c.ts, c.seq) < (i.ts, i.seq) AND epoch_us(i.ts) - epoch_us(c.ts) <= 86400000000
  WHERE i.behavior = 'INSTALL' AND c.behavior = 'CLICK'
)
SELECT day, channel, count(*) FILTER (back = 1) AS last_click, sum(1 / n) AS shared_credit FROM touches GROUP BY ALL
"""
