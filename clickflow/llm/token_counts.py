"""Count word pieces without building them.

Greedy longest-match splitting takes the longest piece of the vocabulary that starts a word, then goes
on behind it. A trie over the vocabulary with failure links does this in one pass over the word: where the trie
has no way on, the link leads to the node for what is left of the word once its first pieces are split
off, and the number of those pieces was worked out beforehand.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tokens import byte_letters
from clickflow.sources.tables import table_path

#: Stands behind the last byte of a word, so that pieces may be bound to the end of words.
WORD_END = 256
#: Runs of letters, single digits, and runs of other signs are words of their own.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_REMEMBERED = 300_000


class PieceCounter:
    """Automaton over pieces, each a tuple of byte values that may end in ``WORD_END``."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for symbol in piece:
                node = self.next[node].setdefault(symbol, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            ends.add(node)
        #: -1: what has been read cannot be split into pieces
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in self.next[parent].items():
                waiting.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and symbol not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][symbol], popped

    def count(self, word: bytes) -> int:
        """Number of pieces of a word; 1 for a word that the pieces cannot spell, which is one unknown token."""
        node = total = 0
        for symbol in (*word, WORD_END):
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return total


def read_pieces(tokenizer_dir: str) -> list[tuple[int, ...]]:
    """Pieces of the vocabulary ``word_bpe_49k.json``; those marked ``</w>`` are bound to the end of a word."""
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    letters = byte_letters()
    pieces = []
    for piece in described["model"]["vocab"]:
        if piece not in special:
            body = piece.removesuffix("</w>")
            pieces.append((*map(letters.__getitem__, body), *[WORD_END] * (body != piece)))
    return pieces


class _Counts(dict):
    """Words and pieces of each chunk between white space."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, chunk: str) -> tuple[int, int]:
        words = _WORDS.findall(chunk)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[chunk] = len(words), sum(self.counter.count(word.encode()) for word in words)
        return self[chunk]


def count_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``row`` (all columns of the document), ``n_words`` and ``n_tokens`` of its whole lower-case ``text``.

    A null or empty text has none of either."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(PieceCounter(read_pieces(tokenizer_dir)))
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                found = list(map(counts.__getitem__, (text.as_py() or "").lower().split()))
                totals.append((sum(w for w, _ in found), sum(p for _, p in found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([w for w, _ in totals], pa.int64()), pa.array([p for _, p in totals], pa.int64())],
                names=["row", "n_words", "n_tokens"],
            )

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    zero = F.lit(0).cast("long")
    return rows.mapInArrow(count, rows.select("row", zero.alias("n_words"), zero.alias("n_tokens")).schema)


def token_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document; the vocabulary is that of ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs, os.environ["TOKENIZER_DIR"]).select("row.doc_id", "n_words", "n_tokens")
