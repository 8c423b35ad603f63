"""Gapless numbers within groups of any size.

A window function would sort a whole group in one task. Here every group is dealt into blocks;
rows are numbered within their block, and a small table with one row per block holds
how many rows lie in the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def number_rows(rows: DataFrame, group: str, block: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within ``group``, block after block and by ``order`` within a block.

    Rows that tie in ``order`` must be equal in every column that is used later, so that a
    repeated task numbers them alike. Nulls in ``group`` count as one group."""
    rows = rows.withColumn("_block", block)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    blocks = blocks.select(
        F.col(group).alias("_group"), F.col("_block").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (
        rows.withColumn("_within", within)
        .join(blocks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_block", "_within", "_group", "_of", "_before")
    )
