"""Deal documents into shards of equal row counts that keep equal texts together.

Documents with the same text are linked. They begin in hashed shards and then move, round after
round, to the shard that holds most of their neighbours, as far as the shard's quota allows
(balanced label propagation). The rounds run on one row per text and first shard, not on
documents, so a text that fills a third of the table is a handful of rows. In the end rows beyond
a shard's capacity leave it, and documents without links fill every shard up to its exact size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.lineage import checkpointed
from clickflow.llm.numbering import BLOCK_ROWS, number_rows
from clickflow.sources.tables import table_path

SHARDS = 24
ROUNDS = 8


def _lookup(values: list[int] | list[float], index: Column) -> Column:
    """Value of a short list at ``index``."""
    return F.get(F.array(*map(F.lit, values)), index)


def _per_shard(rows: DataFrame, shard: str, amount: Column, shards: int) -> list[int]:
    found = {r[0]: int(r[1]) for r in rows.groupBy(shard).agg(F.sum(amount)).collect() if r[0] is not None}
    return [found.get(s, 0) for s in range(shards)]


def propagate_labels(nodes: DataFrame, quota: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Move ``nodes`` (``key, start, n, total, shard``) towards the shard where most of their key's rows are.

    A shard accepts movers until its rows reach ``quota``: when more want in, a hash lets in a fitting share.
    Stops early when nothing moves."""
    room = [q - load for q, load in zip([quota] * shards, _per_shard(nodes, "shard", F.col("n"), shards))]
    for turn in range(rounds):
        liking = F.struct("m", F.xxhash64("key", "shard").alias("tie"), "shard")
        neighbours = nodes.groupBy("key", "shard").agg(F.sum("n").alias("m")).withColumn("here", liking)
        best = neighbours.where(_lookup(room, F.col("shard")) > 0).groupBy("key").agg(F.max("here").alias("best"))
        wishes = checkpointed(
            nodes.join(neighbours.select("key", "shard", "here"), ["key", "shard"])
            .join(best, "key", "left")
            .select(
                "key", "start", "n", "total", "shard",
                F.when(F.col("best") > F.col("here"), F.col("best.shard")).otherwise(F.col("shard")).alias("target"),
            )
        )
        moving = F.when(F.col("target") != F.col("shard"), F.col("n")).otherwise(0)
        wanted = _per_shard(wishes, "target", moving, shards)
        if not any(wanted):
            break
        share = [max(free, 0) / want if want else 0.0 for free, want in zip(room, wanted)]
        chance = F.pmod(F.xxhash64("key", F.when(F.col("total") > quota, F.col("start")), F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        nodes = wishes.select(
            "key", "start", "n", "total",
            F.when(chance < _lookup(share, F.col("target")), F.col("target")).otherwise(F.col("shard")).alias("shard"),
        )
        room = [quota - load for load in _per_shard(nodes, "shard", F.col("n"), shards)]
    return nodes


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a slot.

    Returns ``doc_id, size, text_crc32, shard, slot``. Row counts of shards differ by one at most; slots of a
    shard run from 0 without gaps. ``size`` is the UTF-8 length of the text plus 8. A null text counts as
    empty. Rows with the same ``doc_id`` are placed one by one. ``shards`` should not exceed a few thousand: counts
    per shard pass through the driver."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("key"),
    )
    rows = checkpointed(rows.withColumn("start", F.pmod(F.xxhash64("doc_id", "key"), F.lit(shards)).cast("int")))
    count = rows.count()
    capacity = [count // shards + (s < count % shards) for s in range(shards)]

    nodes = rows.groupBy("key", "start").agg(F.count("*").alias("n"))
    nodes = nodes.withColumn("total", F.sum("n").over(Window.partitionBy("key"))).where("total > 1")  # at most one row per shard
    nodes = propagate_labels(nodes.withColumn("shard", F.col("start")), count // shards, shards, rounds)
    placed = rows.join(nodes.select("key", "start", "total", "shard"), ["key", "start"], "left")

    # Rows of one text stay next to each other, so what leaves a full shard are whole groups where possible.
    blocks = F.lit(count // BLOCK_ROWS + 1)
    part = F.pmod(F.xxhash64("doc_id"), F.floor(F.coalesce("total", F.lit(1)) / BLOCK_ROWS) + 1)
    block = F.pmod(F.col("key"), blocks) * (1 << 30) + part
    order = ["key", "doc_id"]
    linked = checkpointed(number_rows(placed.where("shard is not null"), "shard", block, order, "slot"))
    fits = F.col("slot") < _lookup(capacity, F.col("shard"))
    used = [min(n, c) for n, c in zip(_per_shard(linked, "shard", F.lit(1), shards), capacity)]

    columns = ["doc_id", "size", "text_crc32", "key", "total"]
    free = linked.where(~fits).select(*columns, F.lit(0).alias("first")).union(
        placed.where("shard is null").select(*columns, F.lit(1).alias("first"))
    )
    free = number_rows(free.withColumn("all", F.lit(0)), "all", F.col("first") * (1 << 60) + block, order, "number")
    bounds = [sum(capacity[:s]) - sum(used[:s]) for s in range(shards)]  # free places in the shards before
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("number"))) - 1
    filled = free.withColumn("shard", shard).withColumn(
        "slot", F.col("number") - _lookup(bounds, F.col("shard")) + _lookup(used, F.col("shard"))
    )
    result = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return linked.where(fits).select(*result).union(filled.select(*result))


def sharding_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
