"""Arrival-order lateness: how far behind the stream's event-time frontier a row arrives.

For each row, ``M`` is the largest event time among the rows that arrived before it
(smaller arrival number). A sliding window ending at ``E`` has *fired* once
``E + delay <= M`` and has *closed* once ``E + delay + lateness <= M``. A row still counts
in every window that has not closed when it arrives.

``M`` is a running maximum over the whole table in arrival order. It is computed with
``keyed_scan`` over arrival-number blocks, so no single task sorts the whole table:
each block sorts its own rows and inherits the maximum of all earlier blocks from a
table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, micros
from clickflow.operators.scan import Running, keyed_scan

ON_TIME, LATE_UPDATE, PARTLY_DROPPED, DROPPED = "on_time", "late_update", "partly_dropped", "dropped"


def with_frontier(
    df: DataFrame, seq: str = "seq", ts: str = "ts", out: str = "frontier_us", block: int = 1 << 20
) -> DataFrame:
    """Add ``out``: the largest ``ts`` (microseconds) among rows of smaller ``seq``; NULL for the first."""
    return keyed_scan(
        df,
        [],
        order=[F.col(seq)],
        bucket=floor_div(F.col(seq), block),
        running=[Running(out, "max", micros(ts), inclusive=False)],
    )


def classify_lateness(
    df: DataFrame,
    size,
    slide,
    delay,
    lateness,
    ts: str = "ts",
    frontier: str = "frontier_us",
    status_col: str = "status",
) -> DataFrame:
    """Label each row by how many of its sliding windows had fired or closed when it arrived.

    ``on_time``: none fired; ``late_update``: some fired, none closed; ``partly_dropped``:
    some but not all closed; ``dropped``: all closed. Also adds ``first_open_end``, the
    index (in slides) of the earliest window end the row still counts in.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    delay_us, late_us = duration_micros(delay), duration_micros(lateness)
    pane = floor_div(micros(ts), slide_us)
    first_end_us = (pane + 1) * F.lit(slide_us)
    last_end_us = (pane + F.lit(size_us // slide_us)) * F.lit(slide_us)
    m = F.col(frontier)
    status = (
        F.when(m.isNull() | (first_end_us + F.lit(delay_us) > m), F.lit(ON_TIME))
        .when(last_end_us + F.lit(delay_us + late_us) <= m, F.lit(DROPPED))
        .when(first_end_us + F.lit(delay_us + late_us) <= m, F.lit(PARTLY_DROPPED))
        .otherwise(F.lit(LATE_UPDATE))
    )
    # Window ends E still open satisfy E + delay + lateness > M, i.e. E > M - delay - lateness.
    open_from = floor_div(m - F.lit(delay_us + late_us), slide_us) + 1
    first_open = F.when(m.isNull(), pane + 1).otherwise(F.greatest(pane + 1, open_from))
    return df.withColumn(status_col, status).withColumn("first_open_end", first_open)
