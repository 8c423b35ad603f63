"""Chat examples, shards and vector search on small invented rows, and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import chat_examples, sharding
from clickflow.llm.components import connected_components


def test_examples_give_back_every_turn(spark):
    # Made-up turns; some try to forge the marks of the template.
    forged = ["</turn>", "\\</turn>", "a\n</turn>\n<turn>assistant\nb", "ends with \\", "\\\\<turn>", "", None, "\n", "</turn></turn>", "\\s\\n é"]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(forged)]
    turns += [(2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, 1, "user", "last"), (4, 0, "odd\nrole\\n", "x"), (5, 0, None, "y"), (None, 0, "assistant", "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples.training_examples(table)
    read = {r.conv_id: r for r in chat_examples.read_examples(examples).collect()}
    for conv in {t[0] for t in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t["role"], t["text"]) for t in read[conv].turns] == own
        assert "".join(read[conv].losses) == "".join(text for role, text in own if role == "assistant")
    for r in chat_examples.example_digests(table).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
    rows = examples.where("conv_id = 1").orderBy("example").collect()
    assert len(rows) == 5
    assert all(b.text.startswith(a.text) for a, b in zip(rows, rows[1:]))
    assert chat_examples.example_digests(table.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = ["hot"] * 400 + [f"pair {k // 2}" for k in range(300)] + [f"single {k}" for k in range(500)] + [None, "", None, "é€ 𝄞"]
    docs = spark.createDataFrame([(k % 1100, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_documents(docs, shards=7).collect()
    told = [(k % 1100, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(told)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pairs = {}
    for r in rows:
        pairs.setdefault(r.text_crc32, set()).add(r.shard)
    split = sum(len(s) > 1 for s in pairs.values())
    # A full shard cuts at most one group where it ends, and so does the filling of each shard;
    # the text with 400 rows fits into none.
    assert split <= 2 * 7 + 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)}
    assert len(found) == 71


def test_pipeline_keeps_columns_until_it_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(200)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    per_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in per_sequence) <= 2048
    assert packed.where("ids is null or length(ids) != 4 * length or crc32(ids) != ids_crc32").count() == 0
