"""Streaming jobs that keep per-key state between micro-batches.

Sign-in failures, orders, pairing and reconciliation keep their waiting rows in Spark's state store and decide from timers,
see ``clickflow.streaming.keyed``; hot pages keep their window counts there.

Click screening looks back a fixed time. A micro-batch is combined with the recent clicks that the
previous batch left, the batch form of the rule runs on that union, and only labels that no later click can change are
emitted; the rest is carried forward.

Jobs that drop nothing wait for an *event-time horizon*, ``max_delay`` behind the latest row: all rows older than it are
assumed to have arrived. A row that breaks the assumption stops the job with an error instead of publishing a result
that would have to be revised. With ``late_rows="set_aside"`` the job goes on without such rows and keeps them
in ``<work>/late_rows``. The horizon never moves back, so ``max_delay`` may change between runs.

Outputs are partitioned by batch id (see ``clickflow.streaming.micro``), so a replayed batch neither loses nor repeats output.
Jobs that flush take ``finish``: pass ``False`` to stop after the data at hand and
resume later from the checkpoint, ``True`` when the source has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, equals_exactly, floor_div, from_micros, micros
from clickflow.operators.lateness import DROPPED, classify_lateness
from clickflow.operators.sequences import order_events, screen_clicks
from clickflow.operators.windows import top_n, window_end_range
from clickflow.plans.ads import click_fraud_blacklist
from clickflow.plans.web import page_requests
from clickflow.sources.access_log import ingest_access_log
from clickflow.sources.tables import SCHEMAS, read_stream_table
from clickflow.streaming import rules
from clickflow.streaming.current import CurrentTable
from clickflow.streaming.keyed import LateRowError, run_rule
from clickflow.streaming.micro import (
    Frontier,
    VersionedState,
    batch_max_us,
    frame_batch,
    last_version,
    path_exists,
    read_output,
    run_available,
    split_late,
    write_batch_output,
    write_end_output,
)


def _max(a, b):
    values = [v for v in (a, b) if v is not None]
    return max(values) if values else None


def _between(col_us, lo_us, hi_us):
    """``lo <= col < hi`` where a NULL bound is open."""
    cond = F.lit(True)
    if lo_us is not None:
        cond = cond & (col_us >= F.lit(lo_us))
    if hi_us is not None:
        cond = cond & (col_us < F.lit(hi_us))
    return cond


def _horizon(settled_us: int | None, frontier_us: int | None, delay_us: int) -> int | None:
    """Results older than this are final now; it never moves back, also when the delay has grown."""
    return _max(settled_us, None if frontier_us is None else frontier_us - delay_us)


class _Run:
    """Paths and state shared by one streaming job run."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.frontier = Frontier(spark, f"{self.work}/state/frontier")
        self.checkpoint = f"{self.work}/checkpoint"

    def state(self, name: str, schema: str) -> VersionedState:
        return VersionedState(self.spark, f"{self.work}/state/{name}", schema)

    def out(self, name: str = "output") -> str:
        return f"{self.work}/{name}"

    def last_version(self) -> int | None:
        return last_version(self.spark, self.frontier.state.path)

    def on_time(self, batch: DataFrame, batch_id: int, settled_us: int | None, late_rows: str) -> DataFrame:
        """The rows of a batch that results can still take in; see ``late_rows`` at the top of this module."""
        if late_rows not in ("fail", "set_aside"):
            raise ValueError(f"late_rows must be 'fail' or 'set_aside', not {late_rows!r}")
        if settled_us is None:
            return batch
        late = F.coalesce(micros("ts") < F.lit(settled_us), F.lit(False))
        if late_rows == "set_aside":
            write_batch_output(batch.where(late), self.out("late_rows"), batch_id)
        elif behind := batch.where(late).limit(1).collect():
            raise LateRowError(
                f"{self.work}: {behind[0].asDict()} is older than the horizon up to which results are published; use "
                "late_rows='set_aside' to go on without such rows, and a longer max_delay to have fewer of them"
            )
        return batch.where(~late)


# --- pairing (arrival stamps rise with arrival order) ---------------------------------


def paired_totals_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    timeout="10 seconds",
    finish: bool = False,
    max_delay="0 seconds",
) -> DataFrame:
    """Pair values per key as they arrive; a leftover is emitted once its fate is known.

    ``ts`` is the arrival stamp and rises with arrival. Where it doesn't, ``max_delay`` says how far a row may be behind."""
    values = read_stream_table(spark, source, "keyed_values", files_per_batch)
    return run_rule(
        values.select("ts", micros("ts").alias("t"), "seq", "side", "value", "key"),
        "key",
        rules.pairing_rule(duration_micros(timeout)),
        rules.VALUE_ROWS,
        rules.VALUE_RESULTS,
        work_dir,
        "paired_totals_stream",
        lambda found: found.select(
            "key", "first_seq", "second_seq", from_micros("first_us").alias("first_ts"), from_micros("second_us").alias("second_ts"), "value_sum", "status"
        ),
        max_delay,
        finish=finish,
    )


# --- sign-in failures -----------------------------------------------------------------


def _failure_pairs(logins: DataFrame, work_dir: str, name: str, inclusive: bool, max_delay, finish: bool, late: str) -> DataFrame:
    return run_rule(
        logins.select("ts", micros("ts").alias("t"), "seq", equals_exactly("outcome", "fail").alias("fail"), "user_id"),
        "user_id",
        rules.failure_rule(duration_micros("2 seconds"), inclusive),
        rules.BURST_ROWS,
        rules.FAILURE_RESULTS,
        work_dir,
        name,
        lambda found: found.select("user_id", "first_seq", "second_seq", from_micros("first_us").alias("first_ts"), from_micros("last_us").alias("last_ts")),
        max_delay,
        finish=finish,
        late=late,
    )


def login_pattern_alerts_stream(
    spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1, finish: bool = False
) -> DataFrame:
    """Failure pairs under 2 s apart; rows more than 1 s behind the latest one before them go to ``<work>/late_rows``."""
    work = work_dir.rstrip("/")
    split_late(read_stream_table(spark, source, "login_log", files_per_batch), work, "1 second", "login_pattern_alerts_stream")
    if not path_exists(spark, f"{work}/events"):
        return spark.createDataFrame([], "user_id long, first_seq long, second_seq long, first_ts timestamp, last_ts timestamp")
    events = spark.readStream.schema(SCHEMAS["login_log"]).parquet(f"{work}/events")
    return _failure_pairs(events, work, "login_pattern_alerts_stream", False, "1 second", finish, "set_aside")


def login_fail_alerts_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    max_delay="1 hour",
    finish: bool = False,
    late_rows: str = "fail",
) -> DataFrame:
    """Failure pairs at most 2 s apart; no row is dropped, alerts wait until none can come in between."""
    logins = read_stream_table(spark, source, "login_log", files_per_batch)
    return _failure_pairs(logins, work_dir, "login_fail_alerts_stream", True, max_delay, finish, late_rows)


def login_burst_alerts_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    within="2 seconds",
    min_count: int = 2,
    max_delay="1 hour",
    finish: bool = False,
) -> DataFrame:
    """One alert per uncancelled burst, from a timer that fires when nothing can join or cancel it any more.

    Rows may come up to ``max_delay`` late; later ones are in ``<work>/late_rows``."""
    logins = read_stream_table(spark, source, "login_log", files_per_batch)
    fail = equals_exactly("outcome", "fail").alias("fail")
    return run_rule(
        logins.select("ts", micros("ts").alias("t"), "seq", fail, "user_id"),
        "user_id",
        rules.burst_rule(duration_micros(within), min_count),
        rules.BURST_ROWS,
        rules.BURST_RESULTS,
        work_dir,
        "login_burst_alerts_stream",
        lambda found: found.select("user_id", from_micros("first_us").alias("first_ts"), from_micros("last_us").alias("last_ts"), "n_failures"),
        max_delay,
        finish=finish,
    )


# --- orders ---------------------------------------------------------------------------

_ORDER_COLUMNS = "seq long, order_id long, event_type string, tx_id string, ts timestamp"
_MATCH_SCHEMA = (
    "order_id long, create_seq long, create_ts timestamp, pay_seq long, pay_ts timestamp, tx_id string, status string"
)
_MATCH_COLUMNS = ["order_id", "create_seq", "create_ts", "pay_seq", "pay_ts", "tx_id", "status"]


def order_timeout_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    within="15 minutes",
    finish: bool = False,
) -> DataFrame:
    """Creates matched to the first later pay; events behind the frontier are discarded.

    Events that are not late are kept in ``<work>/events``, others in ``<work>/late_rows``. A second query waits on them: a create is paid as soon as its
    pay is there, or timed out by a timer. Output rows are routed by ``status`` (paid, timeout)."""
    work = work_dir.rstrip("/")
    orders = read_stream_table(spark, source, "order_log", files_per_batch)
    split_late(orders, work, "0 seconds", "order_timeout_stream", order_events)
    if not path_exists(spark, f"{work}/events"):
        return spark.createDataFrame([], _MATCH_SCHEMA)
    events = spark.readStream.schema(_ORDER_COLUMNS + ", __kind int, batch_id long").parquet(f"{work}/events")
    return run_rule(
        events.select("ts", micros("ts").alias("t"), F.col("__kind").alias("kind"), "seq", "tx_id", "order_id"),
        "order_id",
        rules.payment_rule(duration_micros(within)),
        rules.ORDER_ROWS,
        rules.ORDER_RESULTS,
        work,
        "order_timeout_stream",
        lambda found: found.select(
            "order_id", "create_seq", from_micros("create_us").alias("create_ts"), "pay_seq", from_micros("pay_us").alias("pay_ts"), "tx_id", "status"
        ),
        "0 seconds",
        at_once=True,
        route="status",
        finish=finish,
    ).select(*_MATCH_COLUMNS)


def order_monitor_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    timeout="15 minutes",
    late_horizon="1 hour",
    max_delay="2 hours",
    finish: bool = False,
    late_rows: str = "fail",
) -> DataFrame:
    """Settlement status per create and unpaired pay, emitted once it can no longer change.

    Nothing is dropped. The next event of its order decides a create, or a timer when none came in time."""
    events = order_events(read_stream_table(spark, source, "order_log", files_per_batch))
    return run_rule(
        events.select("ts", micros("ts").alias("t"), F.col("__kind").alias("kind"), "seq", "tx_id", "order_id"),
        "order_id",
        rules.monitor_rule(duration_micros(timeout), duration_micros(late_horizon)),
        rules.ORDER_ROWS,
        rules.STATUS_RESULTS,
        work_dir,
        "order_monitor_stream",
        lambda found: found.select("order_id", "seq", from_micros("create_us").alias("create_ts"), from_micros("pay_us").alias("pay_ts"), "tx_id", "status"),
        max_delay,
        finish=finish,
        late=late_rows,
    )


# --- payments against receipts ---------------------------------------------------------

def reconcile_streams(
    pays: DataFrame,
    receipts: DataFrame,
    work_dir: str,
    name: str,
    before="3 seconds",
    after="5 seconds",
    max_delay="3 hours",
    remember="30 days",
    finish: bool = False,
) -> DataFrame:
    """Reconcile a stream of pays ``(tx_id, order_id, ts, seq)`` with a stream of receipts
    ``(tx_id, pay_channel, ts)``; every row is emitted once.

    Rows of either side may come up to ``max_delay`` behind the latest of that side, and the slower side sets the
    pace; later ones are in ``<work>/late_rows``. Repeated deliveries are recognised for ``remember``. Outputs go to
    ``<work>/output`` routed by ``route`` (matched or unmatched)."""
    delay = f"{duration_micros(max_delay)} microseconds"
    sides = pays.select("tx_id", "order_id", "ts", "seq", F.lit("pay").alias("side")).withWatermark("ts", delay).unionByName(
        receipts.select("tx_id", "pay_channel", "ts", F.lit("receipt").alias("side")).withWatermark("ts", delay), allowMissingColumns=True
    )

    def shape(found: DataFrame) -> DataFrame:
        route = F.when(F.col("status") == "matched", "matched").otherwise("unmatched")
        times = (from_micros("pay_us").alias("pay_ts"), from_micros("receipt_us").alias("receipt_ts"))
        return found.select("tx_id", "order_id", "pay_channel", *times, "status", route.alias("route"))

    return run_rule(
        sides.select("*", micros("ts").alias("t"), F.col("pay_channel").isNull().alias("no_channel"), F.lit(False).alias("decided")),
        "tx_id",
        rules.reconcile_rule(duration_micros(before), duration_micros(after), duration_micros(remember)),
        rules.SIDE_ROWS,
        rules.SIDE_RESULTS,
        work_dir,
        name,
        shape,
        route="route",
        finish=finish,
    ).drop("route")


def receipt_reconcile_stream(
    spark: SparkSession,
    order_source: str | DataFrame,
    receipt_source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    max_delay="3 hours",
    finish: bool = False,
) -> DataFrame:
    """All pay events (with a transaction id) against receipts, as both streams arrive."""
    orders = read_stream_table(spark, order_source, "order_log", files_per_batch)
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull())
    receipts = read_stream_table(spark, receipt_source, "receipt_log", files_per_batch)
    return reconcile_streams(pays, receipts, work_dir, "receipt_reconcile_stream", max_delay=max_delay, finish=finish)


def order_settlement_stream(
    spark: SparkSession,
    order_source: str | DataFrame,
    receipt_source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    within="15 minutes",
    max_delay="3 hours",
    finish: bool = False,
) -> dict[str, DataFrame]:
    """Two stages: creates matched to pays (late order events discarded), then the pays of
    paid creates reconciled with receipts.

    The first stage writes its matches to ``<work>/matches`` (routed by status: the
    ``timeout`` partition is the side output); the paid rows there are the intermediate
    table the second stage reads as its pay stream. Returns ``settlement`` and ``timeouts``.
    """
    work = work_dir.rstrip("/")
    matches = order_timeout_stream(spark, order_source, f"{work}/matches", files_per_batch, within, finish=finish)
    timeouts = matches.where(F.col("status") == "timeout").select("order_id", "create_seq", "create_ts")
    intermediate = f"{work}/matches/output"
    schema = _MATCH_SCHEMA + ", batch_id long"
    paid = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(intermediate)
        .where((F.col("status") == "paid") & F.col("tx_id").isNotNull())
        .select("tx_id", "order_id", F.col("pay_ts").alias("ts"), F.col("pay_seq").alias("seq"))
    )
    receipts = read_stream_table(spark, receipt_source, "receipt_log", files_per_batch)
    settled = reconcile_streams(paid, receipts, f"{work}/settlement", "order_settlement_stream", max_delay=max_delay, finish=finish)
    return {"settlement": settled, "timeouts": timeouts}


# --- hot pages with revisions ----------------------------------------------------------


_RANKED_PAGES = "window_end timestamp, rank int, url string, cnt long"


def hot_pages_table(spark: SparkSession, path: str) -> CurrentTable:
    """The current ranking of every window, in parts of one hour."""
    return CurrentTable(spark, path, ["window_end"], floor_div(micros("window_end"), duration_micros("1 hour")), _RANKED_PAGES)


def hot_pages_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    n: int = 3,
    size="10 minutes",
    slide="5 seconds",
    delay="1 second",
    lateness="1 minute",
) -> DataFrame:
    """Top pages per sliding window, revised as allowed late lines change counts.

    ``<work>/pages`` always holds the latest ranks of every window and may be opened by others. ``<work>/revisions`` holds
    every provisional ranking (one partition per batch), ``<work>/quarantine`` the unusable
    lines and ``<work>/late`` the lines too late for all their windows. Spark's state store keeps the
    counts of windows that can still change."""
    run = _Run(spark, work_dir)
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    open_us = size_us + duration_micros(delay) + duration_micros(lateness)
    ranges, table = run.out("ranges"), hot_pages_table(spark, run.out("pages"))

    def add_ranges(batch: DataFrame, batch_id: int) -> None:
        previous = run.frontier.before(batch_id)
        good, bad = ingest_access_log(batch.select("seq", "line"))
        good = good.persist()
        write_batch_output(bad, run.out("quarantine"), batch_id)
        pages = page_requests(classify_lateness(frame_batch(good, previous), size, slide, delay, lateness))
        write_batch_output(pages.where(F.col("status") == DROPPED).select("seq", "ts", "url"), run.out("late"), batch_id)
        _, last_end = window_end_range(micros("ts"), size_us, slide_us)
        open_ends = pages.select("url", F.col("first_open_end").alias("__first"), last_end.alias("__last")).where("__first <= __last")
        write_batch_output(open_ends.groupBy("url", "__first", "__last").agg(F.count(F.lit(1)).alias("n")), ranges, batch_id)
        run.frontier.write(_max(previous, batch_max_us(good)), batch_id)
        good.unpersist()

    def rank(changed: DataFrame, batch_id: int) -> None:
        """Counts only rise, so the new top pages are among the old ones and those that changed."""
        changed = changed.persist()
        known = table.read().join(changed.select("window_end").distinct(), "window_end", "left_semi").drop("rank")
        counts = changed.unionByName(known).groupBy("window_end", "url").agg(F.max("cnt").alias("cnt"))
        ranked = top_n(counts, ["window_end"], "url", n).select("window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt")
        write_batch_output(ranked, run.out("revisions"), batch_id)
        changed.unpersist()
        if path_exists(spark, run.out("revisions")):
            revised = hot_pages_revisions(spark, run.out("revisions")).where(F.col("revision") == batch_id)
            table.replace(revised.drop("revision"), batch_id)

    run_available(read_stream_table(spark, source, "access_log", files_per_batch), add_ranges, run.checkpoint, "hot_pages_stream")
    if path_exists(spark, ranges):
        open_ends = spark.readStream.schema("url string, __first long, __last long, n long, batch_id long").parquet(ranges)
        ends = F.transform(F.sequence("__first", "__last"), lambda end: from_micros(end * F.lit(slide_us)))
        windows = open_ends.select("url", "n", F.explode(ends).alias("window_end")).withWatermark("window_end", f"{open_us} microseconds")
        counts = windows.groupBy("window_end", "url").agg(F.sum("n").alias("cnt"))
        run_available(counts, rank, f"{run.work}/windows_checkpoint", "hot_pages_stream_windows", "update")
    return table.read()


def hot_pages_revisions(spark: SparkSession, revisions: str) -> DataFrame:
    """Every provisional ranking, with the batch that emitted it as ``revision``."""
    log = spark.read.schema(f"{_RANKED_PAGES}, batch_id long").parquet(revisions)
    return log.withColumnRenamed("batch_id", "revision")


# --- click screening and what is built on it --------------------------------------------

_CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]
_CLICK_SCHEMA = "seq long, user_id long, ad_id long, province string, city string, ts timestamp"
_LABEL_SCHEMA = _CLICK_SCHEMA + ", status string, prior_clicks int"


def click_screening_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    limit: int = 5,
    horizon="5 seconds",
    max_delay="2 hours",
    window="1 hour",
    finish: bool = False,
    late_rows: str = "fail",
) -> dict[str, DataFrame]:
    """Label clicks as they become final, and keep the blacklist and province counts.

    A click's label depends on the clicks of its user and ad up to ``horizon`` before its
    own run, so clicks older than the event-time horizon ``frontier - max_delay`` are
    labelled from the batch plus the last ``2 * horizon`` of earlier clicks. Outputs:

    * ``labels`` – every click with status and prior clicks, routed by ``status``;
    * ``blacklist`` – per user and ad with a flag, totals upserted as labels arrive (a
      second streaming query: a built-in streaming aggregation over the label table in
      update mode, whose state store keeps the running totals);
    * ``province_counts`` – accepted clicks per province and tumbling ``window``, counting a
      click only in a window that ends after the frontier at its arrival; each window is
      emitted once.
    """
    run = _Run(spark, work_dir)
    delay_us = duration_micros(max_delay)
    context_us = 2 * duration_micros(horizon)
    window_us = duration_micros(window)
    context = run.state("context", _CLICK_SCHEMA + ", frontier_us long")
    windows = run.state("windows", "window_end timestamp, province string, cnt long")
    label_columns = [*_CLICK_COLUMNS, "status", "prior_clicks"]

    def province_windows(labels: DataFrame, carried: DataFrame, emitted_until) -> DataFrame:
        """Counts of all province windows that end after ``emitted_until``, with newly final labels."""
        end_us = (F.floor(micros("ts") / F.lit(window_us)) + 1).cast("long") * F.lit(window_us)
        counted = labels.where(
            (F.col("status") == "accepted") & (F.col("frontier_us").isNull() | (end_us > F.col("frontier_us")))
        )
        fresh = counted.groupBy(from_micros(end_us).alias("window_end"), "province").agg(F.count(F.lit(1)).alias("cnt"))
        if emitted_until is not None:
            carried = carried.where(micros("window_end") > F.lit(emitted_until))
        return carried.unionByName(fresh).groupBy("window_end", "province").agg(F.sum("cnt").alias("cnt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous, settled = run.frontier.before(batch_id), run.frontier.settled_before(batch_id)
        rows = run.on_time(batch.select(*_CLICK_COLUMNS), batch_id, settled, late_rows)
        current = _max(previous, batch_max_us(batch))
        until = _horizon(settled, current, delay_us)
        framed = frame_batch(rows, previous)
        every = context.before(batch_id).unionByName(framed)
        labelled = screen_clicks(every, ("user_id", "ad_id"), limit, horizon)
        final = labelled.where(_between(micros("ts"), settled, until))
        write_batch_output(final.select(*label_columns), run.out("labels"), batch_id, route="status")
        windows.write(province_windows(final, windows.before(batch_id), settled), batch_id)
        closed = F.lit(True) if until is None else micros("window_end") <= F.lit(until)
        write_batch_output(windows.before(batch_id + 1).where(closed), run.out("province_counts"), batch_id)
        kept = every if until is None else every.where(micros("ts") >= F.lit(until - context_us))
        context.write(kept, batch_id)
        run.frontier.write(current, batch_id, until)

    run_available(read_stream_table(spark, source, "ad_click_log", files_per_batch), handle, run.checkpoint,
                  "click_screening_stream")
    last = run.last_version()
    if finish and last is not None:
        labelled = screen_clicks(context.latest(), ("user_id", "ad_id"), limit, horizon)
        done_until = run.frontier.settled_before(last + 1)
        rest = labelled.where(_between(micros("ts"), done_until, None))
        write_end_output(rest.select(*label_columns), run.out("labels"), last, route="status")
        write_end_output(province_windows(rest, windows.latest(), done_until), run.out("province_counts"), last)
    labels = read_output(spark, run.out("labels"), _LABEL_SCHEMA, last).select(*label_columns)
    blacklist = _blacklist_stream(spark, run.out("labels"), run.work, files_per_batch)
    if finish and last is not None:
        # Pairs with clicks that only the end settles; if the stream goes on, their totals are replaced again.
        blacklist.replace(click_fraud_blacklist(labels), -1 - last)
    province = read_output(spark, run.out("province_counts"), "window_end timestamp, province string, cnt long", last)
    return {"labels": labels, "blacklist": blacklist.read(), "province_counts": province}


def blacklist_table(spark: SparkSession, path: str, parts: int = 64) -> CurrentTable:
    """Totals of every user and ad with a flagged click."""
    schema = "user_id long, ad_id long, n_clicks long, n_flagged long, first_flag_ts timestamp, last_flag_ts timestamp"
    return CurrentTable(spark, path, ["user_id", "ad_id"], F.pmod(F.xxhash64("user_id", "ad_id"), F.lit(parts)), schema)


def _blacklist_stream(spark: SparkSession, labels_path: str, work: str, files_per_batch: int) -> CurrentTable:
    """Upsert per-pair totals of the label table in ``<work>/blacklist``, which others may open."""
    table = blacklist_table(spark, f"{work}/blacklist")
    if not path_exists(spark, labels_path):  # no label is final yet
        return table
    labels = spark.readStream.schema(_LABEL_SCHEMA + ", batch_id long").option(
        "maxFilesPerTrigger", str(max(1, files_per_batch))
    ).parquet(labels_path)
    flagged = F.col("status") == "flagged"
    totals = labels.groupBy("user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.count(F.when(flagged, 1)).alias("n_flagged"),
        F.min(F.when(flagged, F.col("ts"))).alias("first_flag_ts"),
        F.max(F.when(flagged, F.col("ts"))).alias("last_flag_ts"),
    )
    run_available(
        totals, lambda changed, batch_id: table.replace(changed.where("n_flagged > 0"), batch_id), f"{work}/blacklist_checkpoint",
        "click_fraud_blacklist", "update",
    )
    return table


__all__ = [
    "LateRowError",
    "click_screening_stream",
    "hot_pages_revisions",
    "hot_pages_stream",
    "hot_pages_table",
    "login_burst_alerts_stream",
    "login_fail_alerts_stream",
    "login_pattern_alerts_stream",
    "order_monitor_stream",
    "order_timeout_stream",
    "paired_totals_stream",
    "order_settlement_stream",
    "receipt_reconcile_stream",
    "reconcile_streams",
]
