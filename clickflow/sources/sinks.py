"""Result sinks: plain result tables and outputs routed by a status column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_results(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result table as Parquet; a folder that exists already is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def write_routed(df: DataFrame, path: str, by: str = "status", mode: str = "errorifexists") -> None:
    """Write main and side outputs in one pass, one directory per value of ``by``.

    ``<path>/status=flagged`` and ``<path>/status=accepted`` are separate destinations
    that readers can load on their own, while the data is computed and written once.
    """
    df.write.mode(mode).partitionBy(by).parquet(path)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep streaming checkpoints and intermediate tables below it, so they survive
    the loss of an executor. It must be set by whoever runs the session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")
