"""Pairing on the wall clock: a value that stays alone is reported when its time is up, even if no more input comes.

Other jobs measure waiting times in event time, which stands still while the sources are silent. Here each key keeps
its waiting value in Spark's state store with a timer on processing time, and micro-batches go on without new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from time import sleep

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickflow.functions.expressions import duration_micros
from clickflow.sources.tables import read_stream_table
from clickflow.streaming.keyed import timer_store
from clickflow.streaming.micro import last_batch, read_output, write_batch_output

_RESULT = "key string, first_seq long, second_seq long, value_sum long, status string, reported_at_ms long"


class WaitingValue(StatefulProcessor):
    """Holds at most one value of a key until its partner comes, another one replaces it, or its time is up."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms
        self.result = Row(*(field.split()[0] for field in _RESULT.split(", ")))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "seq long, side string, value long, until_ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        before = waiting = tuple(self.waiting.get()) if self.waiting.exists() else None
        for seq, side, value in sorted((row.seq, row.side, row.value) for row in rows):
            if waiting and waiting[1] != side:
                yield self.result(key[0], waiting[0], seq, waiting[2] + value, "matched", now)
                waiting = None
                continue
            if waiting:
                yield self.result(key[0], waiting[0], None, waiting[2], "replaced", now)
            waiting = (seq, side, value, now + self.timeout_ms)
        if waiting == before:
            return
        if before:
            self.handle.deleteTimer(before[3])
        if waiting:
            self.waiting.update(waiting)
            self.handle.registerTimer(waiting[3])
        else:
            self.waiting.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.waiting.exists():
            seq, _, value, _ = self.waiting.get()
            self.waiting.clear()
            yield self.result(key[0], seq, None, value, "expired", timerValues.getCurrentProcessingTimeInMs())


def paired_totals_live(
    spark: SparkSession,
    source: str | DataFrame,
    work_dir: str,
    stop: Callable[[DataFrame], bool],
    files_per_batch: int = 1,
    timeout="10 seconds",
    every="1 second",
) -> DataFrame:
    """Pair values of two sides per key as they arrive, until ``stop``, which gets all results so far, says so; returns them.

    A value that finds no partner within ``timeout`` of its arrival at this job is ``expired``. Values that wait when the job
    stops go on waiting, and are reported by its next run."""
    work = work_dir.rstrip("/")
    values = read_stream_table(spark, source, "keyed_values", files_per_batch).select("key", "seq", "side", "value")
    paired = values.groupBy("key").transformWithState(
        WaitingValue(duration_micros(timeout) // 1000), _RESULT, "append", "processingTime"
    )
    with timer_store(spark):
        query = (
            paired.writeStream.queryName("paired_totals_live")
            .outputMode("append")
            .foreachBatch(lambda rows, batch_id: write_batch_output(rows, f"{work}/output", batch_id))
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(processingTime=every)
            .start()
        )
    try:
        while query.isActive and not stop(read_output(spark, f"{work}/output", _RESULT)):
            sleep(0.5)
        # Let the micro-batch at hand end. Where each takes longer than ``every``, the next one begins at once.
        done = last_batch(spark, f"{work}/checkpoint")
        while query.isActive and query.status["isTriggerActive"] and last_batch(spark, f"{work}/checkpoint") == done:
            sleep(0.05)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
    return read_output(spark, f"{work}/output", _RESULT)
