"""Event-time window counts and per-window rankings.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch; a window that
holds no row produces no output.

Sliding windows are counted with *panes* (Li et al., "No Pane, No Gain", 2005). When
the slide divides the size, every row falls into a run of consecutive window ends.
Instead of copying each row once per window (12, 120 or 720 copies with the built-in
``window()`` function), each row becomes a range ``[first_end, last_end]`` of window-end
indices. Equal ranges are pre-aggregated on the map side, every range contributes
``+n`` where it starts and ``-n`` after it ends, and a running sum over the window-end
axis gives the count of every window. Work before the output is proportional to the
number of distinct ``(key, pane)`` pairs, not to rows times windows; the running sum
uses ``keyed_scan`` so a key with a long history is still split into buckets.

Where a window is only a few slides long, the ends of one window size form a block, and one row of sums
per key and block holds all its counts. That needs no sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, from_micros, micros
from clickflow.operators.scan import Neighbor, Running, keyed_scan

_LO = "__range_lo"
_HI = "__range_hi"
_W = "__range_weight"
#: Sliding counts with at most this many slides in a window keep one sum per window end of a block.
_MOST_ENDS = 24
#: Parts into which ``top_n_of_many`` deals the keys of a group to find its bound.
_PARTS = 256


def tumbling_count(
    df: DataFrame,
    ts: str,
    size,
    keys: list[str] = (),
    start_col: str | None = "window_start",
    end_col: str | None = None,
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key in back-to-back windows of ``size``; one partial/final aggregation."""
    size_us = duration_micros(size)
    idx = floor_div(micros(ts), size_us).alias("__pane")
    counted = df.groupBy(idx, *keys).agg(F.count(F.lit(1)).alias(count_col))
    cols = []
    if start_col:
        cols.append(from_micros(F.col("__pane") * F.lit(size_us)).alias(start_col))
    if end_col:
        cols.append(from_micros((F.col("__pane") + 1) * F.lit(size_us)).alias(end_col))
    return counted.select(*cols, *keys, count_col)


def window_end_range(ts_micros: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """First and last window-end index (in slides) of the windows holding a time."""
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    pane = floor_div(ts_micros, slide_us)
    return pane + 1, pane + F.lit(size_us // slide_us)


def range_counts(
    df: DataFrame,
    keys: list[str],
    lo: Column,
    hi: Column,
    weight: Column | None = None,
    bucket_points: int = 4096,
    point_col: str = "point",
    count_col: str = "cnt",
) -> DataFrame:
    """For every key and integer point, the total weight of rows whose ``[lo, hi]`` holds it.

    Rows with ``lo > hi`` or NULL bounds contribute nothing. Only points with a positive
    total are returned. ``bucket_points`` is how many consecutive points one scan bucket
    covers; a key sorts at most twice that many delta rows in one task.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    ranged = df.select(*keys, lo.cast("long").alias(_LO), hi.cast("long").alias(_HI), w.alias(_W)).where(
        F.col(_LO) <= F.col(_HI)
    )
    deltas = ranged.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(_LO).alias("p"), F.col(_W).alias("d")),
                F.struct((F.col(_HI) + 1).alias("p"), (-F.col(_W)).alias("d")),
            )
        ).alias("__e"),
    )
    points = deltas.groupBy(*keys, F.col("__e.p").alias("__p")).agg(F.sum("__e.d").alias("__d"))
    scanned = keyed_scan(
        points,
        keys,
        order=[F.col("__p")],
        bucket=floor_div(F.col("__p"), bucket_points),
        running=[Running("__level", "sum", F.col("__d"))],
        neighbors=[Neighbor("__next", "next", F.col("__p"))],
    )
    segments = scanned.where(F.col("__level") > 0)
    return segments.select(
        *keys,
        F.explode(F.sequence(F.col("__p"), F.col("__next") - 1)).alias(point_col),
        F.col("__level").alias(count_col),
    )


def _block_counts(df: DataFrame, keys: list[str], first_end: Column, ends: int, point_col: str, count_col: str) -> DataFrame:
    """For every key and integer point, the rows that count in it: each one counts in ``ends`` points from ``first_end`` on.

    Points lie in blocks of ``ends``. A row enters its first block at some place and leaves the next one at the same place."""
    block, at, change = F.col("__e.block"), F.col("__e.at"), F.col("__e.change")
    own = floor_div("__first", ends)
    place = F.col("__first") - own * F.lit(ends)
    enters = F.struct(own.alias("block"), place.alias("at"), F.lit(1).alias("change"))
    leaves = F.struct((own + 1).alias("block"), place.alias("at"), F.lit(-1).alias("change"))
    moves = F.explode(F.when(place > 0, F.array(enters, leaves)).otherwise(F.array(enters))).alias("__e")
    rows = df.select(*keys, first_end.alias("__first")).where(F.col("__first").isNotNull()).select(*keys, moves)
    sums = rows.groupBy(*keys, block.alias("__block")).agg(
        F.count(F.when(change < 0, 1)).alias("__before"), *[F.sum(F.when(at == k, change).otherwise(0)).alias(f"__{k}") for k in range(ends)]
    )
    level, points = F.col("__before"), []
    for k in range(ends):
        level = level + F.col(f"__{k}")
        points.append(F.struct((F.col("__block") * F.lit(ends) + k).alias(point_col), level.alias(count_col)))
    return sums.select(*keys, F.inline(F.array(*points))).where(F.col(count_col) > 0)


def sliding_count(
    df: DataFrame,
    ts: str,
    size,
    slide,
    keys: list[str] = (),
    end_col: str = "window_end",
    count_col: str = "cnt",
    method: str = "panes",
) -> DataFrame:
    """Rows per key in every sliding window that holds at least one row.

    ``method='panes'`` (default) uses ``range_counts``; ``method='native'`` uses Spark's
    ``window()`` with one copy of each row per window, as a cross-check.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if method == "native" or size_us % slide_us:
        win = F.window(ts, f"{size_us} microseconds", f"{slide_us} microseconds")
        counted = df.groupBy(win.alias("__win"), *keys).agg(F.count(F.lit(1)).alias(count_col))
        return counted.select(F.col("__win.end").alias(end_col), *keys, count_col)
    lo, hi = window_end_range(micros(ts), size_us, slide_us)
    if size_us // slide_us <= _MOST_ENDS:
        counted = _block_counts(df, list(keys), lo, size_us // slide_us, "__end", count_col)
    else:
        counted = range_counts(df, list(keys), lo, hi, point_col="__end", count_col=count_col)
    return counted.select(from_micros(F.col("__end") * F.lit(slide_us)).alias(end_col), *keys, count_col)


def top_n(
    counts: DataFrame,
    group: list[str],
    key: str,
    n: int,
    count_col: str = "cnt",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` largest counts per group, ranked from 1; ties go to the smaller key.

    This is ``row_number``, not ``rank``, so a group never has more than ``n`` rows. Spark
    plans it as a ``WindowGroupLimit`` that trims each partition before the shuffle.
    """
    order = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(order))
    return ranked.where(F.col(rank_col) <= n)


def top_n_of_many(counts: DataFrame, group: str, key: str, n: int, count_col: str = "cnt") -> DataFrame:
    """``top_n`` for few groups with very many keys each: only rows that can be among the ``n`` best are sorted.

    The keys of a group are dealt into parts. The ``n``-th best of the parts' leaders is a bound that all ``n`` best rows reach."""
    part = F.pmod(F.xxhash64(key), F.lit(_PARTS)).alias("__part")
    leaders = counts.groupBy(group, part).agg(F.max_by(key, count_col).alias(key), F.max(count_col).alias(count_col))
    bounds = top_n(leaders, [group], key, n, count_col).where(F.col("rank") == n)
    bounds = bounds.select(F.col(group).alias("__group"), F.col(key).alias("__key"), F.col(count_col).alias("__count"))
    ahead = F.col(key).isNull() | F.coalesce(F.col(key) <= F.col("__key"), F.lit(False))
    reaches = F.col("__count").isNull() | (F.col(count_col) > F.col("__count")) | ((F.col(count_col) == F.col("__count")) & ahead)
    bounded = counts.join(F.broadcast(bounds), F.col(group) == F.col("__group"), "left").where(reaches)
    return top_n(bounded.select(*counts.columns), [group], key, n, count_col)
