"""Connected components of a table of links, by alternating star contractions.

Each round is a few joins and aggregations: first every node points its larger neighbours
at its smallest neighbour, then its smaller ones. Every component shrinks to a star around its
smallest node in about log(n) rounds, and no neighbour list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.lineage import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node that has a link; the component is its smallest node.

    Nodes may be of any type that Spark can order. Null ends and links of a node to itself
    are ignored. Each round is checkpointed, so a lost executor never replays earlier rounds."""
    a, b = F.col(left), F.col(right)
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        joined = large.join(_smallest(large), "u")
        small = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.union(joined.select("u", F.col("m").alias("v"))).distinct())
        # decimal: a sum of hashes must not overflow
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
