"""Streaming forms of the batch jobs, run as micro-batches over a growing directory of
Parquet event files.

Each job takes a source directory, a work directory (checkpoint, state and outputs;
put it on shared storage, e.g. below ``spark.checkpoint.dir``) and the number of files
per micro-batch. It processes what the source holds, stops, and returns its output
table as a DataFrame. Running it again over a grown source continues from the
checkpoint, losing and repeating nothing.

Windowed jobs use an ascending event-time assumption stated per row: a row counts in
its window ending ``E`` only if ``E`` is later than the frontier ``M`` at its arrival
(the largest event time among earlier rows). A window is emitted once, as soon as the
frontier reaches its end, and never revised. ``finish=True`` adds the windows that are still
open, as if the source had ended; if it goes on after all, the next run takes them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, floor_div, from_micros, is_view, micros
from clickflow.operators.lateness import DROPPED, classify_lateness
from clickflow.operators.windows import top_n
from clickflow.plans.marketing import drop_behaviors
from clickflow.plans.web import page_requests
from clickflow.sources.access_log import ingest_access_log, usable_requests
from clickflow.sources.feeds import FEEDS, feed_reasons, ingest_feed
from clickflow.sources.lines import arriving_files, read_arrived
from clickflow.sources.tables import read_stream_table
from clickflow.sources.topic import first_deliveries, ingest_records
from clickflow.streaming.micro import (
    Frontier,
    VersionedState,
    batch_max_us,
    frame_batch,
    last_batch,
    path_exists,
    read_output,
    read_state,
    run_available,
    write_batch_output,
    write_end_output,
)


def _max(a: int | None, b: int | None) -> int | None:
    values = [v for v in (a, b) if v is not None]
    return max(values) if values else None


class _ClosingWindows:
    """Sliding-window counts that are emitted once per window, when the frontier has passed it.

    Two queries work one after the other. The first reads rows in arrival order, works out in which windows each still
    counts, and appends these ranges of windows, added up per key, to a small table. The second sums
    them per window in Spark's state store. Its watermark is never ahead of the frontier, so it drops nothing."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        keys: list[str],
        key_schema: str,
        size,
        slide,
        keep: Callable[[DataFrame], DataFrame],
        shape: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    ):
        self.spark, self.work, self.keys = spark, work_dir.rstrip("/"), keys
        self.keep, self.shape, self.prepare = keep, shape, prepare
        self.size_us, self.slide_us = duration_micros(size), duration_micros(slide)
        self.key_schema = f"{key_schema}, " if key_schema else ""
        self.frontier = Frontier(spark, f"{self.work}/state/frontier")
        self.ranges, self.output = f"{self.work}/ranges", f"{self.work}/output"
        self.windows_checkpoint = f"{self.work}/windows_checkpoint"

    def _add_ranges(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.frontier.before(batch_id)
        rows = self.prepare(batch, batch_id)
        pane = floor_div(micros("ts"), self.slide_us)
        first_open = floor_div(F.col("frontier_us"), self.slide_us) + 1
        first = F.when(F.col("frontier_us").isNull(), pane + 1).otherwise(F.greatest(pane + 1, first_open))
        last = pane + F.lit(self.size_us // self.slide_us)
        ranges = self.keep(frame_batch(rows, previous)).select(*self.keys, first.alias("__first"), last.alias("__last"))
        counted = ranges.where("__first <= __last").groupBy(*ranges.columns).agg(F.count(F.lit(1)).alias("n"))
        write_batch_output(counted, self.ranges, batch_id)
        self.frontier.write(_max(previous, batch_max_us(rows)), batch_id)

    def _count_windows(self, name: str) -> None:
        ranges = self.spark.readStream.schema(f"{self.key_schema}__first long, __last long, n long, batch_id long").parquet(self.ranges)
        ends = F.transform(F.sequence("__first", "__last"), lambda end: from_micros(end * F.lit(self.slide_us)))
        # The latest row lies in windows that end up to ``size`` after it.
        windows = ranges.select(*self.keys, "n", F.explode(ends).alias("window_end")).withWatermark("window_end", f"{self.size_us} microseconds")
        counts = windows.groupBy("window_end", *self.keys).agg(F.sum("n").alias("cnt"))

        def emit(closed: DataFrame, batch_id: int) -> None:
            write_batch_output(self.shape(closed), self.output, batch_id)

        run_available(counts, emit, self.windows_checkpoint, f"{name}_windows")

    def run(self, stream: DataFrame, name: str, finish: bool = False) -> DataFrame:
        run_available(stream, self._add_ranges, f"{self.work}/checkpoint", name)
        last = None
        if path_exists(self.spark, self.ranges):
            self._count_windows(name)
            last = last_batch(self.spark, self.windows_checkpoint)
        if finish and last is not None:
            held = read_state(self.spark, self.windows_checkpoint)
            count = held.schema["value"].dataType.names[0]
            write_end_output(self.shape(held.select("key.*", F.col(f"value.{count}").alias("cnt"))), self.output, last)
        empty = self.shape(self.spark.createDataFrame([], f"{self.key_schema}window_end timestamp, cnt long"))
        return read_output(self.spark, self.output, ", ".join(f"{column} {kind}" for column, kind in empty.dtypes), last)


def page_view_traffic_stream(
    spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1, finish: bool = False
) -> DataFrame:
    """Views per 10-minute tumbling window, each window emitted once when it closes."""
    size_us = duration_micros("10 minutes")

    def shape(closed: DataFrame) -> DataFrame:
        return closed.select(from_micros(micros("window_end") - F.lit(size_us)).alias("window_start"), "window_end", "cnt")

    job = _ClosingWindows(
        spark, work_dir, [], "", "10 minutes", "10 minutes", lambda df: df.where(is_view("behavior")), shape
    )
    return job.run(read_stream_table(spark, source, "behavior_log", files_per_batch), "page_view_traffic_stream", finish)


def hot_items_stream(
    spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1, n: int = 5, finish: bool = False
) -> DataFrame:
    """Top ``n`` items per hour sliding 5 minutes; each window ranked once, when it closes."""
    job = _hot_items(spark, work_dir, n)
    return job.run(read_stream_table(spark, source, "behavior_log", files_per_batch), "hot_items_stream", finish)


def _hot_items(spark: SparkSession, work_dir: str, n: int, **more) -> _ClosingWindows:
    def shape(closed: DataFrame) -> DataFrame:
        ranked = top_n(closed, ["window_end"], "item_id", n)
        return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "item_id", "cnt")

    return _ClosingWindows(
        spark, work_dir, ["item_id"], "item_id long", "1 hour", "5 minutes", lambda df: df.where(is_view("behavior")), shape, **more
    )


def hot_items_from_topic(
    spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1, n: int = 5, finish: bool = False
) -> DataFrame:
    """Top ``n`` items per hour sliding 5 minutes, from the records of a message-queue topic.

    A topic may deliver records again, also in a later micro-batch. Offsets rise within a partition, so a
    record at or before the highest offset taken from its partition is a repeat and left out. Records that hold no valid behaviour
    line are set aside in ``<work>/quarantine`` with their partition and offset. Records that arrive while the job is stopped
    are taken by the next run."""
    work = work_dir.rstrip("/")
    taken = VersionedState(spark, f"{work}/state/offsets", "partition long, taken long")

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        known = taken.before(batch_id)
        fresh = first_deliveries(batch.join(F.broadcast(known), "partition", "left").where("taken is null or offset > taken"))
        highest = known.unionByName(batch.groupBy("partition").agg(F.max("offset").alias("taken")))
        taken.write(highest.groupBy("partition").agg(F.max("taken").alias("taken")).coalesce(1), batch_id)
        good, bad = ingest_records(fresh, "behavior")
        write_batch_output(bad, f"{work}/quarantine", batch_id)
        return good

    job = _hot_items(spark, work, n, prepare=prepare)
    return job.run(read_stream_table(spark, source, "topic_records", files_per_batch), "hot_items_from_topic", finish)


def marketing_by_channel_stream(
    spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1, finish: bool = False
) -> DataFrame:
    """Actions per channel and behaviour, 1 hour sliding 5 s, uninstalls excluded; closed windows only."""

    def shape(closed: DataFrame) -> DataFrame:
        return closed.select("window_end", "channel", "behavior", "cnt")

    job = _ClosingWindows(
        spark, work_dir, ["channel", "behavior"], "channel string, behavior string", "1 hour", "5 seconds",
        drop_behaviors, shape,
    )
    return job.run(
        read_stream_table(spark, source, "marketing_log", files_per_batch), "marketing_by_channel_stream", finish
    )


def late_access_rows_stream(spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Page requests too late for all their windows, judged against every earlier line."""
    work = work_dir.rstrip("/")
    frontier = Frontier(spark, f"{work}/state/frontier")
    output = f"{work}/output"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = frontier.before(batch_id)
        requests = usable_requests(batch)
        classes = classify_lateness(frame_batch(requests, previous), "10 minutes", "5 seconds", "1 second", "1 minute")
        late = page_requests(classes).where(F.col("status") == DROPPED).select("seq", "ts", "url")
        write_batch_output(late, output, batch_id)
        frontier.write(_max(previous, batch_max_us(requests)), batch_id)

    run_available(read_stream_table(spark, source, "access_log", files_per_batch), handle, f"{work}/checkpoint",
                  "late_access_rows_stream")
    return read_output(spark, output, "seq long, ts timestamp, url string")


def access_files_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Requests from web-server logs that turn up as text files in ``source``, each with its place: ``file_no, line_no``.

    Files carry their number in their name. Unusable lines go to ``<work>/quarantine`` with their place."""
    work = work_dir.rstrip("/")
    place = (F.col("seq.file_no").alias("file_no"), F.col("seq.line_no").alias("line_no"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_access_log(read_arrived(batch).select(F.struct("file_no", "line_no").alias("seq"), "line"))
        write_batch_output(good.select(*place, "ip", "ts", "tz_offset", "method", "url"), f"{work}/output", batch_id)
        write_batch_output(bad.select(*place, "line", "reason"), f"{work}/quarantine", batch_id)

    run_available(arriving_files(spark, source, files_per_batch), handle, f"{work}/checkpoint", "access_files_stream")
    columns = "file_no int, line_no long, ip string, ts timestamp, tz_offset string, method string, url string"
    return read_output(spark, f"{work}/output", columns)


def feed_ingest_stream(spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Route arriving feed lines to six typed tables and one quarantine; returns counts."""
    work = work_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for feed in FEEDS:
                good, _ = ingest_feed(batch, feed)
                write_batch_output(good, f"{work}/tables/{feed}", batch_id)
            bad = feed_reasons(batch).where(F.col("reason").isNotNull())
            write_batch_output(bad.select(F.col("feed").alias("source"), "line_id", "line", "reason"),
                               f"{work}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_available(read_stream_table(spark, source, "feed_lines", files_per_batch), handle, f"{work}/checkpoint",
                  "feed_ingest_stream")
    counts = [
        read_output(spark, f"{work}/tables/{feed}", "seq long").select(F.lit(feed).alias("feed"), F.lit("ingested").alias("outcome"))
        for feed in FEEDS
        if path_exists(spark, f"{work}/tables/{feed}")
    ]
    quarantined = read_output(spark, f"{work}/quarantine", "source string, line_id long, line string, reason string").select(
        F.col("source").alias("feed"), F.lit("quarantined").alias("outcome")
    )
    union = quarantined
    for c in counts:
        union = union.unionByName(c)
    return union.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("n_lines"))
