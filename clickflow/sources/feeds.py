"""Ingestion of raw comma-separated feed lines into typed tables.

Each feed has a fixed field layout. A line is split on commas, and empty fields at the
end do not count (the usual ``String.split`` rule). Fields are never trimmed, so a
space, byte-order mark or carriage return inside a number makes the line invalid.
Integers are plain decimal with an optional minus sign and must fit their type; times
are whole epoch seconds inside the timestamp range. Invalid lines go to a quarantine
with a reason instead of failing the job.

All feeds are parsed in one projection over the lines, so ingestion is a single scan
with no shuffle; routing to the typed tables happens at the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.expressions import epoch_seconds_to_ts, parse_integer

# Field layouts: (column, kind) in line order. Kinds: long, int, string, nullable_string
# (an empty field becomes NULL), seconds (epoch seconds to timestamp).
FEEDS: dict[str, tuple[int, list[tuple[str, str]]]] = {
    "behavior": (
        5,
        [("user_id", "long"), ("item_id", "long"), ("category_id", "int"), ("behavior", "string"), ("ts", "seconds")],
    ),
    "ad_click": (
        5,
        [("user_id", "long"), ("ad_id", "long"), ("province", "string"), ("city", "string"), ("ts", "seconds")],
    ),
    "login": (4, [("user_id", "long"), ("ip", "string"), ("outcome", "string"), ("ts", "seconds")]),
    "order": (4, [("order_id", "long"), ("event_type", "string"), ("tx_id", "nullable_string"), ("ts", "seconds")]),
    "receipt": (3, [("tx_id", "string"), ("pay_channel", "string"), ("ts", "seconds")]),
    "keyed": (2, [("key", "string"), ("value", "int")]),
}

# Feeds whose field count must be exact rather than a minimum.
EXACT_FIELD_COUNT = {"keyed"}

_TYPES = {"long": "bigint", "int": "int", "string": "string", "nullable_string": "string", "seconds": "timestamp"}


def _fields(line: Column) -> tuple[Column, Column]:
    trimmed = F.regexp_replace(line, r",+\z", "")
    parts = F.split(trimmed, ",", -1)
    count = F.when(trimmed == "", F.lit(0)).otherwise(F.size(parts))
    return parts, count


def _typed(part: Column, kind: str) -> Column:
    if kind in ("long", "int"):
        return parse_integer(part, "bigint" if kind == "long" else "int")
    if kind == "seconds":
        return epoch_seconds_to_ts(parse_integer(part, "bigint"))
    if kind == "nullable_string":
        return F.when(part != "", part)
    return part


def parse_feed(lines: DataFrame, feed: str, line_col: str = "line") -> DataFrame:
    """Typed columns of one feed plus ``reason`` (NULL when the line is valid)."""
    min_fields, layout = FEEDS[feed]
    line = F.col(line_col)
    parts, count = _fields(line)
    typed = {name: _typed(F.get(parts, i), kind) for i, (name, kind) in enumerate(layout)}
    enough = count == min_fields if feed in EXACT_FIELD_COUNT else count >= min_fields
    cols = [F.when(enough, typed[name]).cast(_TYPES[kind]).alias(name) for name, kind in layout]
    return lines.select("*", *cols, _reason_expr(feed, line_col).alias("reason"))


def ingest_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_id, feed, line)`` rows of one feed into typed rows and quarantined rows.

    Typed rows carry ``seq`` (the line id) and the feed's columns; quarantined rows carry
    ``line_id``, ``line`` and ``reason``.
    """
    _, layout = FEEDS[feed]
    parsed = parse_feed(lines.where(F.col("feed") == feed), feed)
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("seq"), *[name for name, _ in layout]
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return good, bad


def feed_reasons(lines: DataFrame) -> DataFrame:
    """``(line_id, feed, line, reason)`` for every line, in one pass; lines of no known feed are ``unknown_feed``."""
    reason = None
    for feed in FEEDS:
        one = _reason_expr(feed)
        reason = F.when(F.col("feed") == feed, one) if reason is None else reason.when(F.col("feed") == feed, one)
    known = F.coalesce(F.col("feed").isin(list(FEEDS)), F.lit(False))
    return lines.select("line_id", "feed", "line", F.when(known, reason).otherwise("unknown_feed").alias("reason"))


def _reason_expr(feed: str, line_col: str = "line") -> Column:
    """Why a line of ``feed`` is invalid, or NULL when it is valid."""
    min_fields, layout = FEEDS[feed]
    line = F.col(line_col)
    parts, count = _fields(line)
    enough = count == min_fields if feed in EXACT_FIELD_COUNT else count >= min_fields
    reason = F.when(line.rlike(r"\A\s*\z"), F.lit("blank")).when(
        ~enough, F.lit("wrong_field_count" if feed in EXACT_FIELD_COUNT else "too_few_fields")
    )
    for i, (name, kind) in enumerate(layout):
        if kind in ("long", "int", "seconds"):
            reason = reason.when(_typed(F.get(parts, i), kind).isNull(), F.lit(f"bad_{name}"))
    return reason
