"""Cut the lineage of a table, so that a lost executor never replays long chains of steps."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one that
    all executors share."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def checkpointed(table: DataFrame) -> DataFrame:
    """Write ``table`` to the checkpoint folder and go on from there."""
    checkpoint_folder(table.sparkSession)
    return table.checkpoint()
