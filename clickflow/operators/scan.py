"""Ordered scans per key that stay parallel when one key holds a large share of rows.

Many jobs need, for each event, something about the events of the same key that
come before or after it: the previous row (``lag``), the next row (``lead``), a running
count or a running maximum. The plain Spark form is a window partitioned by the key,
which sends every row of a key to one task. A key that holds a third of the data
would then be sorted by one core.

``keyed_scan`` splits each key into ordered buckets (normally event-time ranges) and
works in two levels:

1. A small summary per ``(key, bucket)`` (sums, maxima, first and last row), whose
   size is bounded by the number of buckets, not by the number of rows. A window over
   the summary, partitioned by key, gives what every bucket inherits from the buckets
   before and after it.
2. A window partitioned by ``(key, bucket)`` over the rows, combined with the
   inherited values, which enter each partition as one extra leading row.

Rows are shuffled once, by ``(key, bucket)``; the summary adds a partial aggregate
and a window over at most one row per bucket.

A rule that looks back no further than a fixed time needs no summary: ``with_recent``
copies the end of every bucket into the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, micros

BUCKET = "__bucket"
RECENT = "__recent"

_BUCKET = "__scan_bucket"
_IS_ROW = "__scan_is_row"
_KINDS = ("sum", "max", "min", "last")


def with_recent(df: DataFrame, reach, bucket, ts: str = "ts") -> DataFrame:
    """Put each row into its time bucket, and rows of a bucket's last ``reach`` also into the next one.

    Adds ``BUCKET`` and ``RECENT``, which is true on the copies. Within a bucket, every row
    then sees all rows up to ``reach`` older. The bucket may not be shorter than ``reach``.
    """
    reach_us, bucket_us = duration_micros(reach), duration_micros(bucket)
    if reach_us > bucket_us:
        raise ValueError("a bucket may not be shorter than the time a rule looks back")
    own = floor_div(micros(ts), bucket_us)
    first = F.struct(own.alias(BUCKET), F.lit(False).alias(RECENT))
    copy = F.struct((own + 1).alias(BUCKET), F.lit(True).alias(RECENT))
    reaches_next = micros(ts) + F.lit(reach_us) >= (own + 1) * F.lit(bucket_us)
    return df.select("*", F.inline(F.when(reaches_next, F.array(first, copy)).otherwise(F.array(first))))


@dataclass(frozen=True)
class Running:
    """A running aggregate over the rows of a key in scan order.

    ``kind`` is ``sum``, ``max``, ``min`` or ``last`` (the latest non-NULL value).
    ``inclusive`` decides whether the current row takes part.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Neighbor:
    """The value of ``expr`` on the previous (``prev``) or next (``next``) row of the key."""

    name: str
    direction: str
    expr: Column


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    running: list[Running] = (),
    neighbors: list[Neighbor] = (),
) -> DataFrame:
    """Add running aggregates and neighbour values per key, in ``order``.

    ``order`` must be a total order within a key (end it with a unique column), and
    ``bucket`` a value that never decreases along ``order``. ``keys`` may be empty for
    one global sequence, and NULL keys form a group of their own.
    """
    for r in running:
        if r.kind not in _KINDS:
            raise ValueError(f"unknown running kind {r.kind!r}")
    for n in neighbors:
        if n.direction not in ("prev", "next"):
            raise ValueError(f"unknown neighbour direction {n.direction!r}")

    rows = df.withColumn(_BUCKET, bucket)
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])

    summary_aggs = []
    for i, r in enumerate(running):
        if r.kind == "sum":
            summary_aggs.append(F.sum(r.expr).alias(f"__s{i}"))
        elif r.kind == "max":
            summary_aggs.append(F.max(r.expr).alias(f"__s{i}"))
        elif r.kind == "min":
            summary_aggs.append(F.min(r.expr).alias(f"__s{i}"))
        else:
            summary_aggs.append(
                F.max(F.when(r.expr.isNotNull(), F.struct(order_struct.alias("o"), r.expr.alias("v")))).alias(
                    f"__s{i}"
                )
            )
    for i, n in enumerate(neighbors):
        tagged = F.struct(order_struct.alias("o"), F.struct(n.expr.alias("v")).alias("w"))
        edge = F.max(tagged) if n.direction == "prev" else F.min(tagged)
        summary_aggs.append(edge.alias(f"__n{i}"))

    if not summary_aggs:
        return df

    summary = rows.groupBy(*keys, _BUCKET).agg(*summary_aggs)
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    bucket_order = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = []
    for i, r in enumerate(running):
        src = F.col(f"__s{i}")
        if r.kind == "sum":
            carried.append(F.sum(src).over(before).alias(f"__c{i}"))
        elif r.kind == "max":
            carried.append(F.max(src).over(before).alias(f"__c{i}"))
        elif r.kind == "min":
            carried.append(F.min(src).over(before).alias(f"__c{i}"))
        else:
            carried.append(F.last(src["v"], ignorenulls=True).over(before).alias(f"__c{i}"))
    for i, n in enumerate(neighbors):
        edge = F.col(f"__n{i}")["w"]
        shifted = F.lag(edge).over(bucket_order) if n.direction == "prev" else F.lead(edge).over(bucket_order)
        carried.append(shifted.alias(f"__d{i}"))
    carry = summary.select(*keys, _BUCKET, *carried).withColumn(_IS_ROW, F.lit(False))

    # The carried values travel as one extra row at the head of each (key, bucket)
    # partition, so rows need no join and NULL keys group like any other value.
    both = rows.withColumn(_IS_ROW, F.lit(True)).unionByName(carry, allowMissingColumns=True)
    is_row = F.col(_IS_ROW)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(is_row, *order)
    upto_current = within.rowsBetween(Window.unboundedPreceding, 0)
    upto_previous = within.rowsBetween(Window.unboundedPreceding, -1)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = both
    for i, r in enumerate(running):
        frame = upto_current if r.inclusive else upto_previous
        carry_col = F.max(F.col(f"__c{i}")).over(whole)
        expr = F.when(is_row, r.expr)
        if r.kind == "sum":
            local = F.sum(expr).over(frame)
            value = F.coalesce(carry_col, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif r.kind == "max":
            value = F.greatest(carry_col, F.max(expr).over(frame))
        elif r.kind == "min":
            value = F.least(carry_col, F.min(expr).over(frame))
        else:
            value = F.coalesce(F.last(expr, ignorenulls=True).over(frame), carry_col)
        out = out.withColumn(r.name, value)
    for i, n in enumerate(neighbors):
        wrapped = F.when(is_row, F.struct(n.expr.alias("v")))
        local = F.lag(wrapped).over(within) if n.direction == "prev" else F.lead(wrapped).over(within)
        carry_col = F.max(F.col(f"__d{i}")).over(whole)
        out = out.withColumn(n.name, F.coalesce(local, carry_col)["v"])
    helper = [_BUCKET, _IS_ROW] + [f"__c{i}" for i in range(len(running))] + [f"__d{i}" for i in range(len(neighbors))]
    return out.where(is_row).drop(*helper)
