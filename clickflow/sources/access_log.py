"""Ingestion of raw web-server access-log lines.

A line is ``IP - - dd/MM/yyyy:HH:mm:ss ±hhmm METHOD URL [more fields]``, split on single
spaces. The time is local to the server; the offset turns it into UTC. Lines that are
empty, short of fields or carry an impossible or differently formatted time are set
aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.expressions import MICROS_PER_SECOND, from_micros, micros

ACCESS_COLUMNS = ["seq", "ip", "ts", "tz_offset", "method", "url"]

_TIME = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_OFFSET = r"\A[+-][0-9]{4}\z"


def _offset_micros(text: Column) -> Column:
    sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(text, 2, 2).cast("int")
    minutes = F.substring(text, 4, 2).cast("int")
    return F.when(
        text.rlike(_OFFSET), sign * (hours * 3600 + minutes * 60).cast("long") * F.lit(MICROS_PER_SECOND)
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse ``(seq, line)`` rows; adds the typed fields plus ``reason`` (NULL when usable).

    The split fields are projected once and reused, so each line is split and its time
    parsed a single time. The local time is read with an explicit ``+0000`` zone, which
    keeps the result independent of the session time zone; the offset is then applied.
    Impossible dates such as 31 February give NULL and make the line unusable.
    """
    fields = lines.select("seq", "line", F.split(F.col("line"), " ", -1).alias("__f"))
    parts = fields.select(
        "seq",
        "line",
        F.size("__f").alias("__n"),
        F.get("__f", 0).alias("ip"),
        F.get("__f", 3).alias("__time"),
        F.get("__f", 4).alias("tz_offset"),
        F.get("__f", 5).alias("method"),
        F.get("__f", 6).alias("url"),
    )
    time_text = F.col("__time")
    local = F.try_to_timestamp(F.concat(time_text, F.lit(" +0000")), F.lit("dd/MM/yyyy:HH:mm:ss Z"))
    typed = parts.select(
        "*",
        F.when(time_text.rlike(_TIME), micros(local)).alias("__local_us"),
        _offset_micros(F.col("tz_offset")).alias("__offset_us"),
    )
    enough = F.col("__n") >= 7
    reason = (
        F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("blank"))
        .when(~enough, F.lit("too_few_fields"))
        .when(F.col("__local_us").isNull(), F.lit("bad_time"))
        .when(F.col("__offset_us").isNull(), F.lit("bad_offset"))
    )
    return typed.select(
        "seq",
        "line",
        "ip",
        F.when(enough, from_micros(F.col("__local_us") - F.col("__offset_us"))).alias("ts"),
        "tz_offset",
        "method",
        "url",
        reason.alias("reason"),
    )


def ingest_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split access-log lines into typed requests and quarantined ``(seq, line, reason)`` rows."""
    parsed = parse_access_log(lines)
    good = parsed.where(F.col("reason").isNull()).select(*ACCESS_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return good, bad


def usable_requests(lines: DataFrame) -> DataFrame:
    """Typed requests of the usable lines only."""
    return ingest_access_log(lines)[0]
