"""Streaming rules that wait for later rows of the same key, on keyed state and event-time timers.

Rows wait in Spark's state store. When the watermark has passed the time at which they can decide something, a timer hands all
waiting rows of a key to the job's rule, which says what is final and which rows it still needs. Every call to the state store costs
far more than a row, so keys share ``GROUPS`` entries: the number of calls in a micro-batch doesn't grow with the number of keys. Rows
are stored in blocks, one array for each column, because the store converts its values one by one.

A row behind the watermark comes too late for its key; it goes to ``late_rows``, so every row is either used or there. A job may
also stop with an error instead (``late="fail"``).
``finish=True`` adds what only the end of the source settles: the rule runs over all waiting rows as
if no others could follow. These results count until another micro-batch arrives, so a stream may go on after all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructField, StructType

from clickflow.functions.expressions import duration_micros
from clickflow.streaming.micro import last_batch, read_output, read_state, run_available, write_batch_output, write_end_output

#: ``rule(rows, until)`` gets the waiting rows of a key, as tuples that begin with their time in microseconds, in order, and the time
#: before which no more rows arrive. It returns final results, the rows to keep, and when to ask again (None: with the next row).
Rule = Callable[[list[tuple], int], tuple[list[tuple], list[tuple], int | None]]
_END = 1 << 62
#: Entries of the state store that the keys are dealt into. A checkpoint belongs to this number.
GROUPS = 4096
#: Rows in one block of waiting rows.
BLOCK = 10_000
_STORE = "spark.sql.streaming.stateStore.providerClass"


class LateRowError(RuntimeError):
    """A row arrived behind the event time up to which results are published."""


class WaitingRows(StatefulProcessor):
    """Applies a rule to the waiting rows of each key, when the watermark allows it or, if ``at_once``, also as rows arrive."""

    def __init__(self, rule: Rule, schema: StructType, key: str, results: list[str], at_once: bool):
        self.rule, self.schema, self.at_once = rule, schema, at_once
        self.key = schema.names.index(key)
        self.result, self.late = Row(*results, "late"), Row(*schema.names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.blocks = handle.getListState("rows", StructType([StructField(f.name, ArrayType(f.dataType)) for f in self.schema]))
        self.decided = {}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        fresh, own = [], None
        for row in rows:
            own = own or itemgetter(*map(row.__fields__.index, self.schema.names))
            values = own(row)
            if values[0] < until:
                yield self.result(*[None] * (len(self.result) - 1), self.late(*values))
            else:
                fresh.append(values)
        if fresh and self.at_once:
            yield from self._decide([*self._waiting(), *fresh], until)
        elif fresh:
            self.blocks.appendList(_blocks(fresh))
            self._wake(min(fresh)[0])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        if self.decided.get(key) != until:  # several timers may be due at once
            self.decided[key] = until
            yield from self._decide(self._waiting(), until)

    def _waiting(self) -> list[tuple]:
        return [row for block in self.blocks.get() for row in zip(*block)]

    def _decide(self, rows: list[tuple], until: int) -> Iterator[Row]:
        keys, keep, wakes = defaultdict(list), [], []
        for row in rows:
            keys[row[self.key]].append(row)
        for own in keys.values():
            results, left, wake = self.rule(sorted(own, key=_order), until)
            keep += left
            if left and wake is not None:
                wakes.append(wake)
            for values in results:
                yield self.result(*values, None)
        if keep:
            self.blocks.put(_blocks(keep))
        else:
            self.blocks.clear()
        if wakes:
            self._wake(min(wakes))

    def _wake(self, at: int) -> None:
        self.handle.registerTimer(at // 1000 + 1)


def _blocks(rows: list[tuple]) -> list[tuple]:
    return [tuple(map(list, zip(*rows[first : first + BLOCK]))) for first in range(0, len(rows), BLOCK)]


def _order(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)


@contextmanager
def timer_store(spark: SparkSession):
    """Timers need the RocksDB state store; other queries of the session keep theirs."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def run_rule(
    stream: DataFrame,
    key: str,
    rule: Rule,
    waiting: str,
    results: str,
    work_dir: str,
    name: str,
    shape: Callable[[DataFrame], DataFrame],
    max_delay=None,
    at_once: bool = False,
    route: str | None = None,
    finish: bool = False,
    late: str = "set_aside",
) -> DataFrame:
    """Apply ``rule`` to a stream with the columns ``ts`` and those of ``waiting``, of which one is ``key``; returns all results so far.

    ``waiting`` and ``results`` are the schemas of the rows that the rule takes and returns. Rows may arrive up to ``max_delay`` behind
    the latest one; without it the stream must have a watermark already. ``shape`` turns results into the rows of ``<work>/output``, one folder for each value of ``route`` if
    that is given."""
    if late not in ("fail", "set_aside"):
        raise ValueError(f"late rows can 'fail' a job or be 'set_aside', not {late!r}")
    spark, work = stream.sparkSession, work_dir.rstrip("/")
    row, result = StructType.fromDDL(waiting), StructType.fromDDL(results)
    output, checkpoint = f"{work}/output", f"{work}/checkpoint"
    if max_delay is not None:
        stream = stream.withWatermark("ts", f"{duration_micros(max_delay)} microseconds")
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("__group")
    decided = stream.select(group, *row.names).groupBy("__group").transformWithState(
        WaitingRows(rule, row, key, result.names, at_once), f"{results}, late struct<{waiting}>", "append", "eventTime"
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if late == "fail" and (behind := batch.where("late is not null").select("late.*").head(1)):
                raise LateRowError(
                    f"{work}: {behind[0].asDict()} is older than the horizon up to which results are published; use "
                    "late_rows='set_aside' to go on without such rows, and a longer max_delay to have fewer of them"
                )
            write_batch_output(shape(batch.where("late is null").drop("late")), output, batch_id, route)
            write_batch_output(batch.where("late is not null").select("late.*"), f"{work}/late_rows", batch_id)
        finally:
            batch.unpersist()

    with timer_store(spark):
        run_available(decided, emit, checkpoint, name)
        last = last_batch(spark, checkpoint)
        if finish and last is not None:

            def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                """Takes the waiting rows of one key after the other."""
                waiting = (values for batch in batches for values in zip(*(column.to_pylist() for column in batch.columns)))
                keys = groupby(waiting, key=itemgetter(row.names.index(key)))
                found = (dict(zip(result.names, values)) for _, own in keys for values in rule(sorted(own, key=_order), _END)[0])
                while some := list(islice(found, 10_000)):
                    yield pa.RecordBatch.from_pylist(some, to_arrow_schema(result))

            held = read_state(spark, checkpoint, "rows").select("list_element.*").select(*row.names)
            write_end_output(shape(held.repartition(key).sortWithinPartitions(key).mapInArrow(settle, result)), output, last, route)
    kinds = ", ".join(f"`{column}` {kind}" for column, kind in shape(spark.createDataFrame([], result)).dtypes)
    return read_output(spark, output, kinds, last)


def late_rows(spark: SparkSession, work_dir: str, waiting: str) -> DataFrame:
    """The rows that a job below ``work_dir`` could no longer use."""
    return read_output(spark, f"{work_dir.rstrip('/')}/late_rows", waiting)

