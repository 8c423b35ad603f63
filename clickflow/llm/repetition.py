"""Quality rules for texts, with repetition measured on suffix arrays.

A text that says the same thing again and again teaches a model little. Every text is sorted by its
suffixes, word by word. Neighbours in that order share the longest beginnings, so the lengths they have in common
tell, for each word, the longest passage from there that occurs elsewhere in the text too. The spans
of these passages together are the repeated part of the text; its share and the longest single
repeat are limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import Words, scan_words, text_blocks
from clickflow.sources.tables import table_path

#: Only blanks and line ends separate words here. Zero marks a separator, so the zero byte takes the place of a blank.
_BLANKS = (0x20, *range(0x09, 0x0E))
VISIBLE_BYTES = np.array([0 if b in _BLANKS else b or 0x20 for b in range(256)], np.uint8)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Limits(NamedTuple):
    """When a text is rejected."""

    #: fewest words
    words: int = 20
    #: a repeat shorter than this many words is ordinary language
    repeat_words: int = 8
    #: largest share, in percent, of words within repeats
    repeated_percent: int = 30
    #: largest share, in percent, of characters within repeats
    covered_percent: int = 40
    #: longest passage, in words, that may occur twice
    longest_repeat: int = 400


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (0, 1, 2 ...) in sorted order, by prefix doubling.

    After each step the order is right for prefixes twice as long; only suffixes that still tie are sorted again."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(sorted_symbols, sorted_symbols)
    shared = np.bincount(rank, minlength=n)[rank] > 1
    tied, length = np.flatnonzero(shared), 1
    while len(tied):
        after = tied + length
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(rank[tied] * (n + 1) + following)
        tied, following = tied[by], following[by]
        group = rank[tied]
        begins = np.r_[True, (group[1:] != group[:-1])]
        parts = begins | np.r_[True, following[1:] != following[:-1]]
        place = np.arange(len(tied))
        rank[tied] = group + np.maximum.accumulate(np.where(parts, place, 0)) - np.maximum.accumulate(np.where(begins, place, 0))
        tied = tied[~(parts & np.r_[parts[1:], True])]
        length *= 2
    order[rank] = np.arange(n)
    return order


def common_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many symbols its suffix shares with the one before it in sorted ``order``.

    Where the symbols in front of both suffixes agree too, the length is one less than that of the position before.
    Only the others are compared, and their lengths add up to no more than n log n."""
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    reducible = (here > 0) & (before > 0)
    reducible[reducible] = symbols[here[reducible] - 1] == symbols[before[reducible] - 1]
    length = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~reducible & (before >= 0))
    other, matched = before[open_], 0
    while len(open_) > 64:
        last = np.maximum(open_, other) + matched
        same = last < n
        same[same] = symbols[open_[same] + matched] == symbols[other[same] + matched]
        length[open_[~same]] = matched
        open_, other, matched = open_[same], other[same], matched + 1
    for a, b in zip(open_.tolist(), other.tolist()):  # few long ones: compare in growing steps
        at, step = matched, 64
        while True:
            end = min(step, n - max(a, b) - at)
            differ = np.flatnonzero(symbols[a + at : a + at + end] != symbols[b + at : b + at + end])
            if len(differ) or end < step:
                length[a] = at + (differ[0] if len(differ) else end)
                break
            at, step = at + end, step * 2
    known = np.where(reducible, -1, length + here)
    return np.maximum(np.maximum.accumulate(known) - here, 0)


def repeats(words: Words) -> np.ndarray:
    """For each word, the length in words of the longest passage that begins there and occurs elsewhere in its text."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    # Words of different texts count as different, so no passage is found across texts.
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    symbols = np.unique(words.hashes, return_inverse=True)[1] + text * n
    symbols = np.unique(symbols, return_inverse=True)[1]
    order = suffix_order(symbols)
    shared = common_lengths(symbols, order)
    longest = shared.copy()
    longest[order[:-1]] = np.maximum(shared[order[:-1]], shared[order[1:]])
    return longest


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[first[1:]] - total[first[:-1]]


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat")


def _measure(batches: Iterator[pa.RecordBatch], repeat_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words = scan_words(batch.column("text"), VISIBLE_BYTES)
        characters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)]  # all bytes but continuations
        size = characters[words.ends] - characters[words.starts]
        longest = repeats(words)
        begin = np.flatnonzero(longest >= repeat_words)
        edges = np.bincount(begin, minlength=len(size) + 1) - np.bincount(begin + longest[begin], minlength=len(size) + 1)
        inside = np.cumsum(edges)[: len(size)] > 0
        top = np.zeros(batch.num_rows, np.int64)
        np.maximum.at(top, np.searchsorted(words.first, begin, "right") - 1, longest[begin])
        counts = [
            np.diff(words.first),
            _per_text(size, words.first),
            _per_text(_SYMBOLS[words.data], words.offsets),
            np.array([_repeated_lines(text) for text in batch.column("text").to_pylist()], np.int64),
            _per_text(inside, words.first),
            _per_text(size * inside, words.first),
            top,
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x, pa.int64()) for x in counts)], names=["row", *_COUNTS])


def measure_repetition(docs: DataFrame, repeat_words: int = Limits().repeat_words) -> DataFrame:
    """Count words, symbols and repeats of every whole ``text``.

    Returns ``row`` (all columns of the document) and ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` and ``repeat_chars`` (words, and their
    characters, in passages of at least ``repeat_words`` words that occur twice or more), ``longest_repeat`` (words). A null or empty
    text has none of these. Rows that repeat are counted alike."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    shape = docs.select(row, *(F.lit(0).cast("long").alias(name) for name in _COUNTS)).schema
    return docs.select(row, "text").mapInArrow(lambda batches: _measure(batches, repeat_words), shape)


def judge_repetition(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The counts of ``measure_repetition`` with ``base_failed`` (too short, or too many repeated words) and ``kept``.

    A text is kept if it doesn't fail those two rules, its repeats hold at most ``covered_percent`` of its characters, and
    no passage of over ``longest_repeat`` words occurs twice. The limits themselves are still allowed."""
    failed = (F.col("n_words") < limits.words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    little = 100 * F.col("repeat_chars") <= limits.covered_percent * F.col("word_chars")
    return (
        measure_repetition(docs, limits.repeat_words)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & little & (F.col("longest_repeat") <= limits.longest_repeat))
    )


def repetition_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules for every document: its counts, whether it breaks a basic rule, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return judge_repetition(docs).select("row.doc_id", *_COUNTS[:5], "base_failed", "kept", *_COUNTS[5:])
