"""Items to recommend to each shop user, learned from what all users viewed before.

An item is worth its number of distinct viewers, times how much more the user views its category than others do. Only the
best items that a user hasn't viewed are looked up, by their place in rankings that all users share, so no list of
users times items is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import floor_div, utc_day
from clickflow.operators.scan import Running, keyed_scan
from clickflow.operators.windows import top_n
from clickflow.plans.behavior import only_views
from clickflow.sources.tables import read_table

_PLACES = 10_000


def _places(items: DataFrame, group: list[str]) -> DataFrame:
    """Number the items of each group from 1, most viewers first; ties go to the smaller item id."""
    bucket = F.struct(-F.col("viewers"), floor_div(F.col("item_id"), 1_000_000))
    return keyed_scan(items, group, [-F.col("viewers"), F.col("item_id")], bucket, [Running("place", "sum", F.lit(1))])


def _best_unseen(seen: DataFrame, items: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` best items of each group that a user with views in it has not viewed.

    If ``d`` unseen items are ahead of a viewed one, it moves every unseen item after the first ``d`` down by a place. Counting these moves gives
    the places of the unseen items without listing any others."""
    user = ["user_id", *group]
    viewed = keyed_scan(seen, user, [F.col("place")], floor_div(F.col("place"), _PLACES), [Running("__k", "sum", F.lit(1))])
    ahead = F.col("place") - F.col("__k")
    places: list[Column] = [F.count_if(ahead < j) + j for j in range(1, n + 1)]
    wanted = viewed.groupBy(*user).agg(F.array(*places).alias("__places"))
    return wanted.select(*user, F.explode("__places").alias("place")).join(items, [*group, "place"]).select("user_id", "item_id")


def _taste(known: DataFrame, share: DataFrame) -> Column:
    """How much more users keep to their own categories than chance explains: 0 if not at all.

    Two items of one user are of the same category more often than two of anybody's by a share that tells how much
    users differ; one over the result is the number of own items that count as much as everybody's habits."""
    twice = F.sum(F.col("own") * (F.col("own") - 1)) / F.sum(F.col("own") * (F.col("all_own") - 1))
    own, anybody = known.agg(twice).scalar(), share.agg(F.sum(F.pow("part", F.lit(2)))).scalar()
    return F.greatest(F.coalesce((own - anybody) / F.greatest(1 - own, F.lit(1e-6)), F.lit(0.0)), F.lit(0.0))


def item_recommendations(views: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` items for every user in ``views``, none of which the user has viewed; fewer only if no more exist.

    An item belongs to the smallest category it was viewed under, or to none (-1)."""
    pairs = views.groupBy("user_id", "item_id").agg(F.min("category_id").alias("category"))
    items = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.coalesce(F.min("category"), F.lit(-1)).alias("category"))
    overall = _places(items.select("item_id", "viewers"), [])
    within = _places(items, ["category"]).select("item_id", "category", "place")

    seen = pairs.select("user_id", "item_id").join(within, "item_id")
    totals = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_own"))
    known = seen.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("own"))
    part = F.sum("viewers") / items.agg(F.sum("viewers")).scalar()
    share = items.groupBy("category").agg(part.alias("part"))

    # A category the user never views changes all its items alike, so the best overall and the best of each viewed category suffice.
    placed = overall.select("item_id", "place")
    unseen = _best_unseen(pairs.select("user_id", "item_id").join(placed, "item_id"), placed, [], n)
    found = unseen.union(_best_unseen(seen, within, ["category"], n)).distinct().join(items, "item_id")
    own = F.coalesce("own", F.lit(0)) / F.col("part")
    taste = _taste(known.join(totals, "user_id"), share)
    scored = found.join(known, ["user_id", "category"], "left").join(totals, "user_id").join(share, "category").select(
        "user_id", "item_id", (F.col("viewers") * (1 + taste * own) / (1 + taste * F.col("all_own"))).alias("worth")
    )
    return top_n(scored, ["user_id"], "item_id", n, "worth").select("user_id", F.col("rank").cast("int").alias("rank"), "item_id")


def views_before_last_day(behavior: DataFrame) -> DataFrame:
    """All views but those of the latest UTC day that has one."""
    views = only_views(behavior)
    return views.where(utc_day("ts") < views.agg(F.max(utc_day("ts"))).scalar())


def item_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_recommendations(views_before_last_day(read_table(spark, tables_dir, "behavior_log")))
