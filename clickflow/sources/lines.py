"""Raw text lines from files, with a stable arrival number per line.

Feeds often land as plain text files. ``read_lines`` scans them (UTF-8, one record per
line) and gives every line a ``line_id`` that rises in file order and, within a file,
in line order, so the ingestion jobs can order events that tie on time.
``monotonically_increasing_id`` alone is not enough: it changes when Spark packs file
splits into partitions differently. Here the id is built from the file's rank among
the input files, the byte offset of the split holding the line, and the line's position
inside that split; only a table with one row per file or split is aggregated. That table is sent
to the lines, so no task has to hold and sort all lines of a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of a line id left for the position inside one file (a byte offset plus a row
# count, which never exceeds the file size); files beyond 2**23 per read would overflow.
FILE_SHIFT = 40


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, line)`` for every line of the text files at ``path``."""
    return number_lines(_raw_lines(spark, path))


def _raw_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("__mono"),
        F.col("value").alias("line"),
    )


def arriving_files(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream with the ``path`` of each file that turns up in ``folder``; their contents are not read."""
    listed = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return listed.option("maxFilesPerTrigger", str(files_per_batch)).load(folder).select("path")


def read_arrived(files: DataFrame) -> DataFrame:
    """``(file_no, line_no, line)`` of the files in a micro-batch of ``arriving_files``, which is as long as that stream allows."""
    paths = [row.path for row in files.collect()]
    return place_lines(_raw_lines(files.sparkSession, paths))


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn ``(file, block, __mono, line)`` rows into ``(line_id, line)``.

    Within one split, ``__mono`` rises by one per line, so the line's position is its
    distance from the split's smallest value.
    """
    splits = raw.groupBy("file", "block").agg(F.min("__mono").alias("__first"))
    files = splits.select("file").distinct()
    ranked = files.withColumn("__rank", F.dense_rank().over(Window.orderBy("file")) - 1)
    numbered = raw.join(F.broadcast(splits.join(ranked, "file")), ["file", "block"])
    line_id = F.shiftleft(F.col("__rank").cast("long"), FILE_SHIFT) + F.col("block") + (F.col("__mono") - F.col("__first"))
    return numbered.select(line_id.alias("line_id"), "line")


def place_lines(raw: DataFrame, number: str = r"(\d+)\D*$") -> DataFrame:
    """Turn ``(file, block, __mono, line)`` rows into ``(file_no, line_no, line)``; lines count from 1 in each file.

    ``file_no`` is the number in the file's name that ``number`` finds. Places depend on the files alone, so they are the same
    whenever and in whatever company a file is read."""
    splits = raw.groupBy("file", "block").agg(F.min("__mono").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    line_no = F.col("__before") + F.col("__mono") - F.col("__first") + 1
    file_no = F.regexp_extract("file", number, 1).cast("int")
    return raw.join(F.broadcast(splits), ["file", "block"]).select(file_no.alias("file_no"), line_no.alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """``(line_id, feed, line)`` rows of one feed's text files, ready for ingestion."""
    return read_lines(spark, path).withColumn("feed", F.lit(feed)).select("line_id", "feed", "line")
