"""A clean behaviour table, stored by UTC day, which each run extends with the log rows that have arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickflow.functions.expressions import utc_day
from clickflow.sources.tables import SCHEMAS, read_stream_table
from clickflow.streaming.micro import path_exists, run_available

_ACTION = ["user_id", "item_id", "category_id", "behavior", "ts"]
_COLUMNS = ["seq", *_ACTION, "day"]


def read_days(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*SCHEMAS["behavior_log"], StructField("day", DateType())])
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.select("day", "seq", *_ACTION)


def add_to_days(rows: DataFrame, path: str) -> None:
    """Append the rows that the table at ``path`` doesn't hold yet, each to its UTC day.

    Deliveries that agree in everything but ``seq`` are one action, of which the first is kept; NULL equals NULL. Only days of
    new rows are read and only new rows are written. A run that broke off can be repeated: what it wrote counts as held."""
    first = rows.groupBy(*_ACTION).agg(F.min("seq").alias("seq")).withColumn("day", utc_day("ts"))
    days = [row.day for row in rows.select(utc_day("ts").alias("day")).distinct().collect()]
    held = read_days(rows.sparkSession, path).where(F.col("day").isin(days)).alias("held")
    same = [F.col(f"new.{name}").eqNullSafe(F.col(f"held.{name}")) for name in ("day", *_ACTION)]
    new = first.alias("new").join(held, same, "left_anti").select(*_COLUMNS)
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def behavior_daily_load(spark: SparkSession, source: str | DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Load what has arrived in ``source`` into ``<work>/days``, late rows into their own days; returns the table."""
    days = f"{work_dir.rstrip('/')}/days"
    log = read_stream_table(spark, source, "behavior_log", files_per_batch)
    run_available(log, lambda batch, _: add_to_days(batch, days), f"{work_dir.rstrip('/')}/checkpoint", "behavior_daily_load")
    return read_days(spark, days)
