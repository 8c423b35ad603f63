"""Declared schemas of the event tables and a reader that enforces them.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with the
declared schema keeps the jobs independent of how a writer inferred types, and lets
Spark prune every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LONG, _INT, _STR, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # user actions on shop items
    "behavior_log": _schema(
        ("seq", _LONG), ("user_id", _LONG), ("item_id", _LONG), ("category_id", _INT), ("behavior", _STR), ("ts", _TS)
    ),
    # raw web-server lines
    "access_log": _schema(("seq", _LONG), ("line", _STR)),
    # app marketing actions, millisecond times
    "marketing_log": _schema(("seq", _LONG), ("user_id", _LONG), ("behavior", _STR), ("channel", _STR), ("ts", _TS)),
    # ad clicks with the viewer's region
    "ad_click_log": _schema(
        ("seq", _LONG), ("user_id", _LONG), ("ad_id", _LONG), ("province", _STR), ("city", _STR), ("ts", _TS)
    ),
    # sign-in attempts
    "login_log": _schema(("seq", _LONG), ("user_id", _LONG), ("ip", _STR), ("outcome", _STR), ("ts", _TS)),
    # order creations and payments
    "order_log": _schema(("seq", _LONG), ("order_id", _LONG), ("event_type", _STR), ("tx_id", _STR), ("ts", _TS)),
    # payment-provider receipts; no arrival number and no key
    "receipt_log": _schema(("tx_id", _STR), ("pay_channel", _STR), ("ts", _TS)),
    # values from two streams to be paired per key; ts is the arrival stamp
    "keyed_values": _schema(("seq", _LONG), ("side", _STR), ("key", _STR), ("value", _LONG), ("ts", _TS)),
    # raw comma-separated lines of six feeds
    "feed_lines": _schema(("line_id", _LONG), ("feed", _STR), ("line", _STR)),
    # records of a message-queue topic; seq is the order in which they were received, ts when the topic stored them
    "topic_records": _schema(("seq", _LONG), ("partition", _LONG), ("offset", _LONG), ("ts", _TS), ("value", T.BinaryType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one event table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream_table(
    spark: SparkSession, source: str | DataFrame, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files of one event table as a stream.

    ``source`` may also be a streaming DataFrame with the table's columns, from a message queue for
    example; it sets the size of its micro-batches itself.
    """
    if isinstance(source, DataFrame):
        return source.select(*SCHEMAS[name].names)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
