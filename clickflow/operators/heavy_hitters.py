"""Approximate top-k per sliding window with bounded memory, on Spark's mergeable frequent-item sketches.

Exact rankings keep one counter per (window, key), which grows with the number of
distinct keys. Here each pane (a tumbling slice of ``slide``) gets one sketch with a bounded number of counters. The
sketches can be stored and merged in any order: a window's sketch is that of its panes together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, from_micros, micros

#: A sketch with ``m`` counters is off by at most this number over ``m``, as a share of its rows.
_ERROR_COUNTERS = 3.5


def pane_sketches(df: DataFrame, key: str, ts: str, slide, epsilon: float = 0.001) -> DataFrame:
    """``pane, sketch``: the most frequent keys of every slice of time, in a form that can be stored and merged later."""
    counters = F.lit(math.ceil(_ERROR_COUNTERS / epsilon))
    pane = floor_div(micros(ts), duration_micros(slide)).alias("pane")
    return df.groupBy(pane).agg(F.call_function("approx_top_k_accumulate", F.col(key), counters).alias("sketch"))


def top_k_of_sketches(sketches: DataFrame, key: str, size, slide, k: int) -> DataFrame:
    """Top ``k`` keys of every sliding window from the sketches of its panes: ``window_end, rank, key, cnt``."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    ends = F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + F.lit(size_us // slide_us))).alias("__end")
    merged = sketches.select(ends, "sketch").groupBy("__end").agg(F.call_function("approx_top_k_combine", "sketch").alias("sketch"))
    found = merged.select("__end", F.explode(F.call_function("approx_top_k_estimate", "sketch", F.lit(k))).alias("f"))
    order = Window.partitionBy("__end").orderBy(F.desc("f.count"), "f.item")
    return found.select(
        from_micros(F.col("__end") * F.lit(slide_us)).alias("window_end"),
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("f.item").alias(key),
        F.col("f.count").alias("cnt"),
    )


def approx_top_k(df: DataFrame, key: str, ts: str, size, slide, k: int, epsilon: float = 0.001) -> DataFrame:
    """Approximate top ``k`` keys per sliding window: ``window_end, rank, key, cnt``.

    Counts are within ``epsilon * N`` of the truth (``N`` rows in the window); ranks follow reported counts, ties to the smaller key.
    """
    return top_k_of_sketches(pane_sketches(df, key, ts, slide, epsilon), key, size, slide, k)
