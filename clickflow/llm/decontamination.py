"""Find and remove benchmark passages in training documents.

A benchmark item is a set of windows of ten consecutive words; an item with fewer words is
one window. The windows travel to every task as a set of hashes, each document is scanned
once, and a hash that occurs is verified word by word. Words compare in lower case (``A-Z``)
and without what separates them.

A benchmark with more windows than ``WINDOWS_AT_ONCE`` is scanned in several passes over the
documents, each with a share of the items, so the broadcast stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.lineage import checkpointed
from clickflow.llm.spans import SPANS, merge_spans, without_spans
from clickflow.llm.words import WORD_BYTES, scan_words, text_blocks, window_hashes, window_starts
from clickflow.sources.tables import table_path

WINDOW_WORDS = 10
#: About 30 MB in each task.
WINDOWS_AT_ONCE = 200_000


def _normal(data: np.ndarray) -> bytes:
    """Lower-case words with one blank between them."""
    return b" ".join(word for word in WORD_BYTES[data].tobytes().split(b"\0") if word)


def benchmark_windows(items: list[tuple[str | None, str]]) -> dict[int, dict[bytes, set]]:
    """Windows of benchmark items by their number of words: normal text of the window, ids of its items."""
    windows: dict[int, dict[bytes, set]] = {}
    for item, text in items:
        words = _normal(np.frombuffer(text.encode(), np.uint8)).split()
        size = min(WINDOW_WORDS, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(b" ".join(words[k : k + size]), set()).add(item)
    return windows


def _scanner(windows: dict[int, dict[bytes, set]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scan of record batches that adds the hits of these windows to those found before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {}
        for size, texts in windows.items():
            hashes = window_hashes(scan_words(pa.array([t.decode() for t in texts])).hashes, size)[::size]
            table = np.zeros(1 << 22, bool)  # tells most other windows apart before any text is compared
            table[hashes >> np.uint64(42)] = True
            filters[size] = table
        for block in text_blocks(batches, "text"):
            words = scan_words(block.column("text"))
            hits: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set] = {}
            for size, table in filters.items():
                likely = table[window_hashes(words.hashes, size) >> np.uint64(42)] & window_starts(words.first, size)
                at = np.flatnonzero(likely)
                owners = np.searchsorted(words.first, at, side="right") - 1
                for k, text in zip(at.tolist(), owners.tolist()):
                    found = windows[size].get(_normal(words.data[words.starts[k] : words.ends[k + size - 1]]))
                    if found is not None:
                        hits.setdefault(text, []).append((k, k + size))
                        items.setdefault(text, set()).update(i for i in found if i is not None)
            before = zip(*(block.column(name).to_pylist() for name in ("hit_words", "items")))
            hit_words, spans, found_items = [], [], []
            for text, (old_words, old_items) in enumerate(before):
                first = int(words.first[text])
                old = [(s["start"], s["end"]) for s in old_words]
                ranges = merge_spans(old + [(a - first, b - first) for a, b in hits.get(text, [])])
                hit_words.append(ranges)
                found_items.append(sorted({*old_items, *items.get(text, ())}))
                if ranges:
                    begin, end = words.offsets[text], words.offsets[text + 1]
                    points = np.cumsum((words.data[begin:end] & 0xC0) != 0x80)  # code points up to each byte
                    spans.append([
                        {
                            "start": int(points[words.starts[first + r["start"]] - begin]) - 1,
                            "end": int(points[words.ends[first + r["end"] - 1] - 1 - begin]),
                        }
                        for r in ranges
                    ])
                else:
                    spans.append([])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("row"),
                    block.column("text"),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(hit_words, kind),
                    pa.array(spans, kind),
                    pa.array(found_items, pa.list_(pa.string())),
                ],
                names=["row", "text", "n_words", "hit_words", "spans", "items"],
            )

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Scan every document for windows of ``benchmark`` (``item_id``, ``text``).

    Returns ``row`` (all columns of the document), ``text``, ``n_words``, ``hit_words`` (ranges of word
    numbers), ``spans`` (the same ranges as code points) and ``items`` (ids of the items found, as
    strings). Null texts have no words. Items without words match nothing; items without an id
    mark words and are not listed."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    # A word and what separates it take two bytes or more.
    windows = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    passes = int(windows // WINDOWS_AT_ONCE) + 1
    marked = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("hit_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(passes):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        marked = marked.mapInArrow(_scanner(benchmark_windows([tuple(r) for r in share])), marked.schema)
        if k + 1 < passes:
            marked = checkpointed(marked)  # one share of the windows in memory at a time
    return marked


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut every benchmark passage out of the documents; a document with nothing but passages goes.

    All columns stay. A line break takes the place of a passage."""
    found = find_contamination(docs, benchmark)
    hit = F.aggregate("hit_words", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    kept = found.where((F.size("hit_words") == 0) | (hit < F.col("n_words")))
    clean = without_spans(F.col("text"), F.col("spans"), "\n")
    return kept.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in benchmark windows, and a digest of the items found."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "spans",
    )
