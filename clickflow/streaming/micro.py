"""Micro-batch plumbing shared by the streaming jobs.

The jobs read a stream of event rows and process each micro-batch with ``foreachBatch``.
Their rules are stated in arrival order (the frontier ``M`` of a row is the largest event
time among rows that arrived before it), so results do not depend on where the stream
is cut into batches. Two things make that work and keep it exactly-once:

* **State.** Waiting rows, window counts and timers lie in Spark's state store wherever a job's rule allows (see
  ``clickflow.streaming.keyed``). What must be known in arrival order, such as the frontier, and the recent rows of some
  jobs are written as ``<state>/<name>/v=<batch_id>``. A batch reads the newest version below its
  own id, so replaying a batch after a failure recomputes the same state and overwrites
  the same version. Versions that no replay can need are deleted by the run that wrote them.
* **Idempotent sinks.** Outputs are written to ``<output>/batch_id=<id>`` with dynamic
  partition overwrite, so a replayed batch replaces its own rows instead of adding them.

All paths live below the cluster's shared checkpoint folder or a folder the caller
names; nothing uses machine-local storage.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, micros
from clickflow.operators.lateness import with_frontier


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def last_version(spark: SparkSession, path: str, before: int = 1 << 62) -> int | None:
    """Batch id of the newest complete version below ``path`` that is older than ``before``."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    versions = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
    return next((v for v in versions if v < before and path_exists(spark, f"{path}/v={v}/_SUCCESS")), None)


class VersionedState:
    """One small table of job state, one version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.written: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        version = last_version(self.spark, self.path, batch_id)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def latest(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        # Only the newest batch can be replayed, and it starts from the version before its own.
        older = [v for v in self.written if v < batch_id]
        for version in older[:-1]:
            hpath, fs = _fs(self.spark, f"{self.path}/v={version}")
            fs.delete(hpath, True)
        self.written = [*older[-1:], batch_id]


class Frontier:
    """The largest event time seen so far, and up to which time results are settled, from batch to batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.state = VersionedState(spark, path, "frontier_us long, settled_us long")

    def before(self, batch_id: int) -> int | None:
        rows = self.state.before(batch_id).collect()
        return rows[0].frontier_us if rows else None

    def settled_before(self, batch_id: int) -> int | None:
        """Event time below which earlier batches published all results; it holds whatever delay they ran with."""
        rows = self.state.before(batch_id).collect()
        return rows[0].settled_us if rows else None

    def write(self, value: int | None, batch_id: int, settled_us: int | None = None) -> None:
        row = self.state.spark.createDataFrame([(value, settled_us)], self.state.schema)
        self.state.write(row.coalesce(1), batch_id)


def frame_batch(batch: DataFrame, previous_us: int | None, seq: str = "seq", ts: str = "ts") -> DataFrame:
    """Add ``frontier_us`` to every row: the frontier when the row arrived, across batches."""
    framed = with_frontier(batch, seq=seq, ts=ts)
    if previous_us is None:
        return framed
    return framed.withColumn("frontier_us", F.greatest(F.col("frontier_us"), F.lit(previous_us)))


def batch_max_us(batch: DataFrame, ts: str = "ts") -> int | None:
    return batch.agg(F.max(micros(ts)).alias("m")).collect()[0].m


def split_late(
    stream: DataFrame, work: str, delay, name: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Append rows to ``<work>/events``, and those more than ``delay`` behind the latest row before them to ``<work>/late_rows``.

    The rule holds for each row in arrival order. A query that reads ``events`` with a watermark of the same delay
    never drops one, so every row is in one of the two tables."""
    frontier = Frontier(stream.sparkSession, f"{work}/state/frontier")

    def split(batch: DataFrame, batch_id: int) -> None:
        previous = frontier.before(batch_id)
        framed = frame_batch(batch, previous)
        late = F.coalesce(micros("ts") < F.col("frontier_us") - F.lit(duration_micros(delay)), F.lit(False))
        write_batch_output(keep(framed.where(~late).drop("frontier_us")), f"{work}/events", batch_id)
        write_batch_output(framed.where(late).drop("frontier_us"), f"{work}/late_rows", batch_id)
        latest = [us for us in (previous, batch_max_us(batch)) if us is not None]
        frontier.write(max(latest, default=None), batch_id)

    run_available(stream, split, f"{work}/events_checkpoint", f"{name}_events")


def write_batch_output(df: DataFrame, path: str, batch_id: int, route: str | None = None) -> None:
    """Replace this batch's rows of an output table (exactly once under replay).

    With ``route`` the rows are also split into one folder per value of that column, so
    main and side outputs land in separate destinations from one write.
    """
    columns = ["batch_id"] + ([route] if route else [])
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def write_end_output(df: DataFrame, path: str, last_batch: int, route: str | None = None) -> None:
    """Write what holds only if the source has ended with ``last_batch``.

    It lies beside the output table, not in it: if another batch arrives after all, that batch
    settles these rows itself, and ``read_output`` no longer counts what is written here.
    """
    write_batch_output(df, f"{path}_at_end", last_batch, route)


def read_output(spark: SparkSession, path: str, schema: str | None = None, last_batch: int | None = None) -> DataFrame:
    """Everything an output table holds, without its batch column.

    With ``last_batch``, the newest batch of the job, this includes what the end of the source settled.
    """
    reader = spark.read
    if schema:
        if not path_exists(spark, path) and not path_exists(spark, f"{path}_at_end"):
            return spark.createDataFrame([], schema)  # no micro-batch has run yet
        reader = reader.schema(schema + ", batch_id long")
    rows = reader.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema + ", batch_id long")
    if last_batch is not None and path_exists(spark, f"{path}_at_end"):
        rows = rows.unionByName(reader.parquet(f"{path}_at_end").where(F.col("batch_id") == last_batch))
    return rows.drop("batch_id")


def last_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The newest micro-batch that a query with state in Spark's state store has completed."""
    hpath, fs = _fs(spark, f"{checkpoint}/commits")
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return max((int(name) for name in names if name.isdigit()), default=None)


def read_state(spark: SparkSession, checkpoint: str, variable: str | None = None) -> DataFrame:
    """What a query holds in Spark's state store after its newest micro-batch.

    ``variable`` names a list of blocks of rows, each with one array for every column; its rows are returned one by one."""
    reader = spark.read.format("statestore")
    if variable is None:
        return reader.load(checkpoint)
    held = reader.option("stateVarName", variable).load(checkpoint)
    columns = [F.col(f"list_element.{column}") for column in held.schema["list_element"].dataType.names]
    return held.select("key", F.explode(F.arrays_zip(*columns)).alias("list_element"))


def run_until_stopped(job: Callable[[], DataFrame], stop: threading.Event, pause_seconds: float = 5.0) -> DataFrame:
    """Run a streaming job again and again, so that it takes rows as they arrive, until ``stop`` is set.

    The run at hand is finished first. The next start goes on from the job's checkpoint and repeats nothing."""
    while True:
        stopping = stop.is_set()
        result = job()
        if stopping:
            return result
        stop.wait(pause_seconds)


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append"
) -> None:
    """Process everything the source holds now, batch by batch, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
