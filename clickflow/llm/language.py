"""Predict the language of documents, word by word with a backoff to letter groups.

The model holds the log frequency of common words in each language. A word that it does not know is
judged by its letter groups: those of five letters, or if none of them is known those of four, and so on
down to single letters. Words add up to one log probability per language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import table_path

UNKNOWN = "und"
#: Documents of each language that the model learns from, chosen by a hash of their id.
ROWS_PER_LANGUAGE = 5_000
#: Most frequent words, and letter groups of each length, that the model keeps of each language.
KEPT_PER_LANGUAGE = 20_000
#: The same for all languages together: with more than ten languages, each has an equal share.
KEPT_IN_ALL = 200_000
LONGEST_GROUP = 5
#: Words whose frequencies are remembered while scoring, and the most numbers that they may take.
_REMEMBERED_WORDS, _REMEMBERED_NUMBERS = 300_000, 6_000_000
_WORDS_AT_ONCE = 10_000
_FEW_LANGUAGES = 10


def letters_of(chunk: str) -> str:
    """The letters of a chunk of text, in lower case."""
    return chunk.lower() if chunk.isalpha() else "".join(filter(str.isalpha, chunk)).lower()


def letter_groups(word: str, size: int) -> list[str]:
    """Groups of ``size`` letters, with a mark for both ends of the word."""
    marked = f"^{word}$"
    return [marked[k : k + size] for k in range(len(marked) - size + 1)]


class UnitTable(NamedTuple):
    """Log frequencies of units; only those of the languages that know a unit are stored."""

    #: log frequency, in each language, of a unit that the language does not know
    unknown: np.ndarray
    #: number of each unit; those from ``first[number]`` to ``first[number + 1]`` are its entries
    numbers: dict[str, int]
    first: np.ndarray
    languages: np.ndarray
    #: how much the log frequency lies above ``unknown``
    above: np.ndarray
    #: with few languages, also the log frequency of every unit in each, which is faster to look up
    dense: np.ndarray | None = None

    def mean(self, numbers: list[int]) -> np.ndarray:
        """Mean log frequency of some units in each language."""
        if self.dense is not None:
            return self.dense[numbers[0]] if len(numbers) == 1 else self.dense[numbers].sum(axis=0) / len(numbers)
        total = np.zeros(len(self.unknown))
        for k in numbers:
            entries = slice(self.first[k], self.first[k + 1])
            total[self.languages[entries]] += self.above[entries]
        return self.unknown + total / len(numbers)


class LanguageModel(NamedTuple):
    languages: list[str]
    #: by length of the group, 0 for whole words
    tables: dict[int, UnitTable]

    def word(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, or the mean of its longest known letter groups."""
        if (known := self.tables[0].numbers.get(word)) is not None:
            return self.tables[0].mean([known])
        for size in range(LONGEST_GROUP, 0, -1):
            numbers = self.tables[size].numbers
            if found := [x for g in letter_groups(word, size) if (x := numbers.get(g)) is not None]:
                return self.tables[size].mean(found)
        return np.zeros(len(self.languages))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 0) and letter groups with their counts, added up within each batch."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            counts.setdefault(lang, Counter()).update((text.as_py() or "").split())
        for lang, chunks in counts.items():
            units: Counter = Counter()
            for chunk, n in chunks.items():
                if word := letters_of(chunk):
                    units[0, word] += n
                    for size in range(1, LONGEST_GROUP + 1):
                        for group in letter_groups(word, size):
                            units[size, group] += n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(units), pa.string()),
                    pa.array([size for size, _ in units], pa.int32()),
                    pa.array([unit for _, unit in units], pa.string()),
                    pa.array(list(units.values()), pa.int64()),
                ],
                names=["lang", "size", "unit", "n"],
            )


def held_out(doc_id):
    """Whether a document is kept out of training, to measure the model: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_language_model(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, kept: int = KEPT_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of documents that are not held out; null languages and texts are left out.

    Every language is learned. About ``rows_per_language`` documents of each are used, all of them where there are
    fewer, and ``kept`` units of each kind, or an equal share of ``KEPT_IN_ALL`` if that is less; this bounds the
    model, which travels with every scoring task."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").where(~held_out(F.col("doc_id")))
    sizes = [(r[0], r[1]) for r in known.groupBy("lang").count().collect()]
    kept = min(kept, max(1, KEPT_IN_ALL // max(1, len(sizes))))
    # Texts stay where they are: the few counts go to them.
    rows = F.broadcast(docs.sparkSession.createDataFrame(sizes, "lang string, rows long"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(rows, "lang").where(chance * F.col("rows") < rows_per_language).select("text", "lang")
    units = sample.mapInArrow(_count, "lang string, size int, unit string, n long").groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    kind = Window.partitionBy("lang", "size")
    top = (
        units.withColumn("total", F.sum("n").over(kind))
        .withColumn("rank", F.row_number().over(kind.orderBy(F.desc("n"), "unit")))
        .where(F.col("rank") <= kept)
        .drop("rank")
        .toPandas()
    )
    languages = sorted(top["lang"].unique())
    top["place"] = np.searchsorted(np.array(languages, object), top["lang"].to_numpy(object))
    tables = {}
    for size in range(LONGEST_GROUP + 1):
        part = top[top["size"] == size].sort_values(["unit", "place"])
        totals = np.ones(len(languages))
        totals[part["place"]] = part["total"]
        units, first = np.unique(part["unit"].to_numpy(object), return_index=True)
        # A unit that a language does not know counts as half a unit.
        tables[size] = UnitTable(
            np.log(0.5 / totals),
            {unit: k for k, unit in enumerate(units)},
            np.append(first, len(part)),
            part["place"].to_numpy(np.int32),
            np.log(part["n"].to_numpy(float) / 0.5),
        )
        if len(languages) <= _FEW_LANGUAGES:
            table = tables[size]
            dense = np.tile(table.unknown, (len(units), 1))
            dense[np.repeat(np.arange(len(units)), np.diff(table.first)), table.languages] += table.above
            tables[size] = table._replace(dense=dense)
    return LanguageModel(languages, tables)


class _WordRows(dict):
    """Row number of each chunk of text in a growing table of log frequencies; -1 for chunks without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.rows = model, np.zeros((1024, len(model.languages)))
        self.used = 0

    def __missing__(self, chunk: str) -> int:
        word = letters_of(chunk)
        if not word:
            self[chunk] = -1
            return -1
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[self.used] = self.model.word(word)
        self[chunk] = self.used
        self.used += 1
        return self.used - 1


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row`` (all columns of the document), ``lang_pred`` and ``score``, the probability of that language.

    A text without letters, or a null text, is ``und`` with score 0, as is every text if no language was
    learned. Ties go to the language that comes first by name."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordRows(model)
        remembered = min(_REMEMBERED_WORDS, _REMEMBERED_NUMBERS // max(1, len(model.languages)))
        for batch in batches:
            languages, scores = [], []
            for text in batch.column("text"):
                if len(words) > remembered:
                    words = _WordRows(model)
                chunks = (text.as_py() or "").split()
                rows = np.fromiter(map(words.__getitem__, chunks), np.int64, len(chunks))
                rows = rows[rows >= 0]
                if not len(rows) or not model.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = sum(words.rows[rows[k : k + _WORDS_AT_ONCE]].sum(axis=0) for k in range(0, len(rows), _WORDS_AT_ONCE))
                best = int(np.argmax(total))
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    shape = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, shape)


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_language_model(docs)
    return predict_language(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score"
    )
