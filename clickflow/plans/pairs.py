"""Pairing of values from two sides per key (keys compare exactly, case and spaces matter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.matching import tagged_union
from clickflow.operators.sequences import pair_values
from clickflow.sources.tables import read_table

TIMEOUT = "10 seconds"


def paired_totals(values: DataFrame, timeout=TIMEOUT) -> DataFrame:
    """Matched pairs with their sum, and values ``replaced`` or left to ``expire``."""
    return pair_values(values, timeout)


def paired_totals_from_sides(left: DataFrame, right: DataFrame, timeout=TIMEOUT) -> DataFrame:
    """Same as ``paired_totals`` for two separate inputs of ``(seq, key, value, ts)``."""
    return pair_values(tagged_union(left, right), timeout)


def paired_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = read_table(spark, tables_dir, "keyed_values")
    left = values.where(values.side == "left").drop("side")
    right = values.where(values.side == "right").drop("side")
    return paired_totals_from_sides(left, right)


# Reference SQL (DuckDB): runs restart where the side repeats or the gap exceeds 10 s.
PAIRED_TOTALS_SQL = """
WITH o AS (
  SELECT *, epoch_us(ts) AS us,
         row_number() OVER w AS i,
         CASE WHEN lag(side) OVER w IS NULL OR lag(side) OVER w = side
                   OR epoch_us(ts) - lag(epoch_us(ts)) OVER w > 10000000 THEN 1 ELSE 0 END AS starts
  FROM keyed_values WINDOW w AS (PARTITION BY key ORDER BY ts, seq)
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts, seq) AS run FROM o
), p AS (
  SELECT *, row_number() OVER (PARTITION BY key, run ORDER BY ts, seq) AS pos,
         count(*) OVER (PARTITION BY key, run) AS run_len,
         lead(seq) OVER (PARTITION BY key ORDER BY ts, seq) AS nseq,
         lead(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS nts,
         lead(us) OVER (PARTITION BY key ORDER BY ts, seq) AS nus,
         lead(value) OVER (PARTITION BY key ORDER BY ts, seq) AS nvalue
  FROM r
)
SELECT key, seq AS first_seq,
  CASE WHEN pos < run_len THEN nseq END AS second_seq, ts AS first_ts,
  CASE WHEN pos < run_len THEN nts END AS second_ts,
  CASE WHEN pos < run_len THEN value + nvalue ELSE value END AS value_sum,
  CASE WHEN pos < run_len THEN 'matched' WHEN nus IS NOT NULL AND nus - us <= 10000000 THEN 'replaced'
       ELSE 'expired' END AS status
FROM p WHERE pos % 2 = 1
"""
