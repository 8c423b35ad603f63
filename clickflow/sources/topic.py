"""Raw feed lines from a message-queue topic.

``read_topic`` opens a Kafka topic as a stream, starting from the latest offset by
default; it needs Spark's Kafka connector on the classpath and says so when it is
missing. ``decode_feed_records`` turns records of that shape (``key``, ``value``,
``partition``, ``offset`` and friends) into the ``(line_id, feed, line)`` rows that the
ingestion jobs take, whether the records come from the stream or from a batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.feeds import FEEDS, parse_feed

# Arrival numbers combine the partition (high bits) and the offset within it.
PARTITION_SHIFT = 40


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream the records of ``topic`` from ``servers``; requires the Kafka connector."""
    try:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    except Exception as error:  # the data source lookup fails when the connector is absent
        if "kafka" in str(error).lower():
            raise RuntimeError(
                "the Kafka source is not available; add the spark-sql-kafka package to the session"
            ) from error
        raise


def decode_feed_records(records: DataFrame, default_feed: str | None = None) -> DataFrame:
    """``(line_id, feed, line)`` from topic records: the key names the feed, the value is the line.

    Records without a key take ``default_feed``. ``line_id`` rises with the offset within a
    partition, which is the arrival order the jobs rely on.
    """
    feed = F.col("key").cast("string")
    if default_feed is not None:
        feed = F.coalesce(feed, F.lit(default_feed))
    line_id = F.shiftleft(F.col("partition").cast("long"), PARTITION_SHIFT) + F.col("offset").cast("long")
    return records.select(line_id.alias("line_id"), feed.alias("feed"), F.col("value").cast("string").alias("line"))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per ``partition`` and ``offset``, the one received first (smallest ``seq``)."""
    rest = [name for name in records.columns if name not in ("partition", "offset")]
    first = F.min_by(F.struct(*rest), "seq").alias("r")
    return records.groupBy("partition", "offset").agg(first).select("partition", "offset", "r.*").select(*records.columns)


def ingest_records(records: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split topic records whose ``value`` is a line of ``feed`` into typed rows and records to set aside.

    Typed rows carry ``seq`` and the feed's columns; the others ``partition, offset, value`` and a ``reason``, which is
    ``not_text`` for a value that is missing or not UTF-8."""
    columns = [name for name, _ in FEEDS[feed][1]]
    lines = records.select("seq", "partition", "offset", "value", F.try_validate_utf8(F.col("value").cast("string")).alias("line"))
    parsed = parse_feed(lines, feed).withColumn("reason", F.when(F.col("line").isNull(), "not_text").otherwise(F.col("reason")))
    return (
        parsed.where(F.col("reason").isNull()).select("seq", *columns),
        parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"),
    )
