"""Streaming operators on Spark's own event-time machinery (watermarks and windowed state).

These are for streams where Spark's watermark semantics are what is wanted: the
watermark trails the largest event time seen in earlier micro-batches by ``delay``;
rows behind it may be dropped, and a window is emitted once, in append mode, when the
watermark passes its end. (The arrival-order jobs in ``clickflow.streaming.jobs`` and
``clickflow.streaming.stateful`` exist because some rules must not depend on batch
boundaries; these operators do, slightly, and in exchange keep all state in Spark's
state store.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros
from clickflow.sources.tables import read_stream_table
from clickflow.streaming.micro import path_exists, split_late


def with_event_time(df: DataFrame, ts: str = "ts", delay="1 second") -> DataFrame:
    """Declare ``ts`` as event time with a watermark ``delay`` behind the latest time seen."""
    return df.withWatermark(ts, f"{duration_micros(delay)} microseconds")


def windowed_counts_stream(
    df: DataFrame, ts: str, size, slide=None, keys: list[str] = (), delay="1 second"
) -> DataFrame:
    """Rows per key and event-time window, each window emitted once when the watermark passes.

    Use with ``outputMode("append")``. Output: ``window_start, window_end, *keys, cnt``.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide is not None else size_us
    timed = with_event_time(df, ts, delay)
    win = F.window(ts, f"{size_us} microseconds", f"{slide_us} microseconds")
    counted = timed.groupBy(win.alias("__w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *keys, "cnt"
    )


def release_by_window(
    df: DataFrame,
    ts: str,
    size,
    delay="1 second",
    columns: list[str] | None = None,
    spread_by: str = "seq",
    buckets: int = 256,
) -> DataFrame:
    """Hold rows until their tumbling window closes, then release each tagged with ``window_end``.

    Rows wait in aggregation state keyed by window and by a hash bucket of ``spread_by``,
    so one busy window is held as ``buckets`` separate state rows rather than one; they
    are released by ``inline`` once the watermark passes the window end (append mode).
    """
    cols = columns or list(df.columns)
    timed = with_event_time(df, ts, delay)
    size_us = duration_micros(size)
    spread = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).alias("__spread")
    held = timed.groupBy(F.window(ts, f"{size_us} microseconds").alias("__w"), spread).agg(
        F.collect_list(F.struct(*cols)).alias("__rows")
    )
    return held.select(F.col("__w.end").alias("window_end"), F.inline("__rows")).select(*cols, "window_end")


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str, name: str) -> None:
    """Run an append-mode stream into a Parquet table until the source has nothing new."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def login_events_by_window_stream(
    spark, source: str, work_dir: str, files_per_batch: int = 1, size="5 seconds", delay="1 hour"
) -> DataFrame:
    """Sign-in events released per closed tumbling window, on Spark's watermark.

    Rows more than ``delay`` behind the latest row before them are not released but kept in ``<work>/late_rows``;
    windows still open when the source is exhausted stay in state until later
    rows move the watermark past them.
    """
    work = work_dir.rstrip("/")
    logins = read_stream_table(spark, source, "login_log", files_per_batch).select("seq", "user_id", "outcome", "ts")
    split_late(logins, work, delay, "login_events_by_window_stream")
    columns = "seq long, user_id long, outcome string, ts timestamp"
    if path_exists(spark, f"{work}/events"):
        events = spark.readStream.schema(f"{columns}, batch_id long").parquet(f"{work}/events").drop("batch_id")
        append_to_parquet(release_by_window(events, "ts", size, delay), f"{work}/output", f"{work}/checkpoint", "login_events_by_window_stream")
    if not path_exists(spark, f"{work}/output"):
        return spark.createDataFrame([], f"{columns}, window_end timestamp")
    return spark.read.schema(f"{columns}, window_end timestamp").parquet(f"{work}/output")
