"""Score documents for quality with an additive model over plain text statistics.

The features describe form only: how long, repetitive, loud or broken up a text is. The model is
learned from labelled documents; its tables are small and travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.additive_model import AdditiveModel
from clickflow.llm.words import scan_words, text_blocks, window_hashes
from clickflow.sources.tables import table_path

ACCEPTED = 0.7
#: Labelled documents that the model learns from, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000

_BYTE_CLASSES = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "space": [32, 9],
    "line": [10, 13],
    "bar": [ord("|")],
    "loud": [ord("!"), ord("?")],
    "point": [ord("."), ord(","), ord(";"), ord(":")],
    "sign": [ord(c) for c in "#$%&*+<=>@\\^_`{}~/"],
    "other": [*range(128, 256)],
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, from the whole text; a null or empty text gives zeros."""
    words = scan_words(texts)
    size, count = np.diff(words.offsets), np.diff(words.first)
    columns = [np.log1p(size), np.log1p(count)]
    owner = np.repeat(np.arange(len(count)), count)

    def per_text(values: np.ndarray, owners: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, len(count)) / np.maximum(of, 1)

    for members in _BYTE_CLASSES.values():
        table = np.zeros(256, bool)
        table[members] = True
        seen = np.append(0, np.cumsum(table[words.data]))
        columns.append((seen[words.offsets[1:]] - seen[words.offsets[:-1]]) / np.maximum(size, 1))
    lengths = (words.ends - words.starts).astype(float)
    columns += [per_text(lengths, owner, count), per_text(lengths <= 3, owner, count), per_text(lengths >= 12, owner, count)]
    for width in (1, 2):  # share of different words, and of different pairs of words
        order = np.lexsort((hashes := window_hashes(words.hashes, width), owner))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        columns.append(per_text(new, owner[order], count))
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    columns.append(per_text(again, owner, count))
    return np.stack(columns, axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        rows = pa.array(text_features(block.column("text")).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows, block.column("label")], names=["features", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn from labelled documents whose id does not fall into the held-out quarter.

    ``labels`` holds ``doc_id`` and a label of 0 or 1; other labels and null ids are ignored. At most ``max_rows``
    labels are used, so the table of features that reaches the driver has a fixed bound."""
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = texts.mapInArrow(_features, "features array<double>, label int").toArrow()
    rows = rows.slice(0, max_rows) if rows.num_rows <= max_rows else rows.take(np.linspace(0, rows.num_rows - 1, max_rows).astype(int))
    width = text_features(pa.array([""])).shape[1]
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width)
    return AdditiveModel().fit(features, rows.column("label").to_numpy().astype(float))


def held_out(doc_id):
    """Whether a document is kept out of training, to measure the model: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``row`` (all columns of the document) and ``score``, from 0 to 1; higher is better."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            scores = model.score(text_features(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(scores)], names=["row", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    return rows.mapInArrow(score, rows.select("row", F.lit(0.0).alias("score")).schema)


def keep_good_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of ``docs`` that a model learned from ``labelled`` and ``labels`` accepts, with all columns.

    Without any label to learn from, nothing speaks against a document, and all are kept."""
    model = train_quality_model(labelled, labels)
    if not model.learned_rows:
        return docs
    return score_quality(docs, model).where(F.col("score") >= ACCEPTED).select("row.*")


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_quality(docs, model).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
