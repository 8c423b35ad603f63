"""Near-duplicate documents by weighted MinHash over bags of word shingles.

Two texts are near duplicates when their bags of five-word shingles overlap by at least 0.8
(sum of the smaller counts over sum of the larger counts). The job has four steps:

1. *Sign.* Every shingle owns Poisson processes over its possible counts: one for the count
   range [0, 1) and one for each range [2^k, 2^(k+1)). A point of a process has a time, a
   register and a count level; it belongs to a text if the level lies below the shingle's
   count there. Each register keeps its earliest point. Two texts then agree in a register with a
   probability equal to their weighted Jaccard similarity. Points later than all registers are
   never made, so a text costs one point per shingle and a few hundred more.
2. *Band.* Runs of registers form buckets; texts that share a bucket are candidates.
   Exact copies were merged before, so they form no candidates at all.
3. *Verify.* Each bucket compares its texts exactly, on whole texts, and returns only a
   spanning set of links. Large buckets are cut into parts that are compared two at a time.
4. *Join up.* Linked texts form groups by connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.lineage import checkpointed
from clickflow.llm.words import mix, scan_words, text_blocks, window_hashes, window_starts
from clickflow.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 4 registers: a pair at similarity 0.8 is missed once in 38,000 times.
BANDS = 20
BAND_ROWS = 4
#: Shingles that one part of a bucket holds; two parts are in memory at a time.
PART_SHINGLES = 400_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_of_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of every different shingle of every text, in text order.

    A text with fewer words than a shingle has is one shingle; one without words has none."""
    words = scan_words(texts)
    counts = np.diff(words.first)
    inside = window_starts(words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = window_hashes(words.hashes, size)
    for text in short:  # the window must not reach into the next text
        own = words.hashes[words.first[text] : words.first[text + 1]]
        hashes[words.first[text]] = window_hashes(own, size)[0]
    inside[words.first[short]] = True
    text = np.repeat(np.arange(len(counts)), counts)[inside]
    hashes = hashes[inside]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))


def bag_signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of registers per text, as hashes of the earliest points; rows of texts without shingles are 0."""
    signatures = np.zeros((texts, registers), np.uint64)
    weight = np.bincount(text, count, texts)
    with np.errstate(divide="ignore"):
        # By this time a text has filled all its registers with a probability of 95 %.
        until = (np.log(registers) + 3) / weight
    # One process for each range of counts that the shingle's count reaches into.
    ranges = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(text)), ranges)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.where(level == 0, 1, low)
    key = mix(shingle[owner] + level.astype(np.uint64) * _STEP)
    text, count = text[owner], count[owner]
    open_texts = weight > 0
    while open_texts.any():
        active = np.flatnonzero(open_texts[text])
        time, state = np.zeros(len(active)), key[active]
        found = []
        while len(active):
            state = state + _STEP
            point = mix(state)
            uniform = ((point >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
            time = time - np.log(uniform) / (registers * width[active])
            near = time <= until[text[active]]
            active, time, state, point = active[near], time[near], state[near], point[near]
            place = mix(point)
            register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            counted = low[active] + ((place >> np.uint64(32)) % width[active].astype(np.uint64)).astype(np.int64) < count[active]
            found.append((text[active][counted], register[counted].astype(np.int64), time[counted], point[counted]))
        at, register, time, point = (np.concatenate(x) for x in zip(*found))
        late_first = np.argsort(-time, kind="stable")
        signatures[at[late_first], register[late_first]] = point[late_first]  # the earliest is written last
        filled = np.zeros_like(signatures, bool)
        filled[at, register] = True
        open_texts &= ~filled.all(axis=1)
        until = until * 2
    return signatures


def _text_key(text: bytes | None, doc_id) -> bytes:
    """16 bytes that equal texts share. No other text has the key of a null text: a text never begins with 0xFF."""
    return hashlib.md5(text if text is not None else b"\xff%s" % str(doc_id).encode(), usedforsecurity=False).digest()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for block in text_blocks(batches, "text"):
        texts = block.column("text")
        text, shingle, count = bag_of_shingles(texts)
        rows = bag_signatures(text, shingle, count, len(texts), BANDS * BAND_ROWS).reshape(len(texts), BANDS, BAND_ROWS)
        bands = np.broadcast_to(band_salt, (len(texts), BANDS)).copy()
        for k in range(BAND_ROWS):
            bands = mix(bands * _STEP + rows[:, :, k])
        sizes = np.bincount(text, count, len(texts)).astype(np.int64)
        bands = bands.view(np.int64).reshape(-1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), pa.array(bands))
        keys = [_text_key(t, i) for t, i in zip(texts.cast(pa.binary()).to_pylist(), block.column("doc_id").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes), lists],
            names=["doc_id", "text_key", "shingles", "bands"],
        )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and compressed text: all texts are shuffled once to find the candidates among them."""
    compressor = zstandard.ZstdCompressor(3)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        keys = pa.array([_text_key(text, None) for text in texts], pa.binary())
        packed = pa.array(map(compressor.compress, texts), pa.binary())
        yield pa.RecordBatch.from_arrays([keys, batch.column("doc_id"), packed], names=["text_key", "doc_id", "packed"])


def linked_texts(bags: list[np.ndarray], similarity: float) -> np.ndarray:
    """Number of the component of each bag, when bags that overlap by ``similarity`` are linked.

    A bag is an array of different items. The search walks along links and compares only with bags
    not reached yet, so a group of close copies costs little more than one comparison each."""
    sizes = np.array([len(b) for b in bags])
    items = np.unique(np.concatenate(bags), return_inverse=True)[1]
    bounds = np.cumsum(sizes) - sizes
    marked = np.zeros(items.max(initial=0) + 1, bool)
    component = np.full(len(bags), -1)
    rest, rest_items = np.arange(len(bags)), items
    for seed in range(len(bags)):
        if component[seed] >= 0:
            continue
        component[seed] = seed
        waiting = [seed]
        while waiting:
            now = waiting.pop()
            stay = component[rest] < 0
            if not stay.all():
                rest_items = rest_items[np.repeat(stay, sizes[rest])]
                rest = rest[stay]
            if not len(rest):
                break
            own = items[bounds[now] : bounds[now] + sizes[now]]
            marked[own] = True
            shared = np.add.reduceat(marked[rest_items], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            marked[own] = False
            close = rest[shared >= similarity * (sizes[rest] + sizes[now] - shared) - 1e-9]
            component[close] = seed
            waiting.extend(close.tolist())
    return component


def _compare(bucket: pa.Table) -> pa.Table:
    """Exact links among the texts of one bucket (or of two of its parts): text, and a text of its group."""
    bucket = bucket.combine_chunks()
    keys = bucket.column("text_key").to_pylist()
    keep = list({key: row for row, key in enumerate(keys)}.values())
    unpack = zstandard.ZstdDecompressor().decompress
    texts = pa.array([unpack(bucket.column("packed")[row].as_py()) for row in keep], pa.large_binary()).cast(pa.large_string())
    text, shingle, count = bag_of_shingles(texts)
    # The k-th time that a shingle occurs is an item of its own: bags become sets with the same overlap.
    at = np.repeat(np.arange(len(text)), count)
    times = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    items = mix(shingle[at] + times.astype(np.uint64) * _STEP)
    bags = np.split(items, np.searchsorted(text[at], np.arange(1, len(texts))))
    component = linked_texts(bags, SIMILARITY)
    pairs = [(keys[keep[i]], keys[keep[c]]) for i, c in enumerate(component.tolist()) if i != c]
    return pa.table({"text_key": pa.array([a for a, _ in pairs], pa.binary()), "other_key": pa.array([b for _, b in pairs], pa.binary())})


def _candidate_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, text_key, part_a, part_b``: which texts meet where. Buckets with the same texts count once."""
    members = texts.where("shingles > 0").select("text_key", "shingles", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum("shingles").alias("total"),
        F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).alias("members"),
    )
    shared = sizes.where("n > 1").groupBy("n", "total", "members").agg(F.min("bucket").alias("bucket"))
    parts = shared.select("bucket", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.hash("text_key"), F.col("parts"))
    met = members.join(parts, "bucket").select(
        "bucket", "text_key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    return met.select("bucket", "text_key", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"))


def near_duplicate_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the texts of ``docs`` (``doc_id``, ``text``).

    Returns the documents as ``doc_id, text_key`` and the texts as ``text_key, first_id,
    group_key, group_id``: the text's smallest document, the key of the group's
    surviving text and that text's smallest document, which names the group."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = checkpointed(docs.mapInArrow(_sign, f"doc_id {kind}, text_key binary, shingles long, bands array<long>"))
    texts = signed.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")
    )
    met = _candidate_buckets(texts)
    # One document of each text brings the text itself along.
    packed = docs.where("text is not null").mapInArrow(_compress, f"text_key binary, doc_id {kind}, packed binary")
    sources = packed.join(
        met.select("text_key").distinct().join(texts.select("text_key", F.col("first_id").alias("doc_id")), "text_key"),
        ["text_key", "doc_id"],
    )
    links = (
        met.join(sources.select("text_key", "packed"), "text_key")
        .groupBy("bucket", "part_a", "part_b")
        .applyInArrow(_compare, "text_key binary, other_key binary")
    )
    components = connected_components(links, "text_key", "other_key")
    grouped = texts.select("text_key", "first_id").join(components.withColumnRenamed("node", "text_key"), "text_key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "text_key"))
    names = grouped.groupBy("component").agg(F.min(F.struct("first_id", "text_key")).alias("first"))
    grouped = grouped.join(names, "component").select(
        "text_key", "first_id", F.col("first.text_key").alias("group_key"), F.col("first.first_id").alias("group_id")
    )
    return signed.select("doc_id", "text_key"), grouped


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, group_id``, where the group is named by its smallest ``doc_id``.

    Equal texts are always one group, also when they have no words. A null text is a group of its
    own. A document without copies has its own id. Repeated rows are kept."""
    members, texts = near_duplicate_texts(docs)
    return members.join(texts, "text_key").select("doc_id", "group_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document with the smallest ``doc_id`` stays; of fully repeated rows one stays. Documents
    with a null text all stay."""
    _, texts = near_duplicate_texts(docs)
    survivors = texts.where("text_key = group_key").select("text_key", "first_id")
    rows = docs.where("text is not null").select(F.unhex(F.md5("text")).alias("text_key"), F.struct("*").alias("row"))
    kept = rows.join(survivors, "text_key").where(F.col("row.doc_id").eqNullSafe(F.col("first_id")))
    return kept.groupBy("text_key").agg(F.first("row").alias("row")).select("row.*").unionByName(docs.where("text is null"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
