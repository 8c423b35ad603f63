"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes the result of every stage
as Parquet below the shared checkpoint folder and reads it again for the next one, so a lost
executor never sends the work back to the beginning.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.decontamination import remove_contamination
from clickflow.llm.lineage import checkpoint_folder
from clickflow.llm.near_duplicates import drop_near_duplicates
from clickflow.llm.packing import pack_documents
from clickflow.llm.quality import keep_good_documents
from clickflow.llm.secret_scan import redact_secrets
from clickflow.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_good_documents(docs, docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _with_length(remove_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets, encoded ones too, with a mark."""
    return _with_length(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give every token its place in a training sequence; the token ids are in the result."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_copies),
    ("benchmark passages", cut_benchmarks),
    ("secrets", cut_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; ``spark.checkpoint.dir`` must name a shared folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
