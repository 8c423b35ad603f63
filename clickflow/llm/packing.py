"""Pack tokenised documents into sequences of fixed length with almost no padding.

Documents longer than a sequence are cut; what remains of each is placed whole. Every task packs its own documents, a
window of a few thousand sequences at a time, so no token is shuffled or held for longer. Only the
number of pieces of each length matters for the plan of a window. It fills one sequence at a time by minimum bin slack: the longest
piece goes in first, then a subset-sum search over a bitset of reachable totals finds the lengths that come closest
to the capacity. That combination is repeated for as many sequences as the counts allow.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tokens import ByteTokenizer
from clickflow.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Tokens that a task packs together, unless one document has more.
WINDOW_TOKENS = 1 << 22


def _splits(count: int) -> Iterator[int]:
    """Numbers that add up to every total from 0 to ``count``: powers of two and a rest."""
    power = 1
    while count > 0:
        yield min(power, count)
        count -= power
        power *= 2


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take, so that their sum is as close below ``capacity`` as possible."""
    reachable, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for times in _splits(min(counts[length], capacity // length)):
            steps.append((reachable, length, times))
            reachable |= (reachable << (length * times)) & within
        if reachable >> capacity:
            break
    total, taken = reachable.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:  # this total needs the step
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: ``length, from_rank, to_rank, first_sequence, per_sequence, offset``.

    The pieces of a length are numbered from 0; those from ``from_rank`` on fill ``per_sequence`` places
    from ``offset`` in each sequence from ``first_sequence`` on. Every round uses up at
    least one length or leaves fewer pieces than one more sequence needs, so the plan stays small."""
    left = {length: n for length, n in counts.items() if n > 0}
    used, places, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest) and k <= capacity - longest}
        take = closest_fill(rest, capacity - longest) if longest < capacity else {}
        take[longest] = take.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in take.items())
        offset = 0
        for length in sorted(take, reverse=True):
            n = take[length]
            places.append((length, used[length], used[length] + n * repeats, sequence, n, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
            offset += n * length
        sequence += repeats
    return places


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def fill_sequences(pieces: list[Piece], sequence_tokens: int) -> Iterator[tuple[Piece, int, int]]:
    """Every piece with the number of its sequence and its offset there."""
    of_length = defaultdict(list)
    for piece in pieces:
        of_length[len(piece.ids)].append(piece)
    counts = {length: len(own) for length, own in of_length.items()}
    for length, low, high, sequence, per_sequence, offset in plan_sequences(counts, sequence_tokens):
        for k, piece in enumerate(of_length[length][low:high]):
            yield piece, sequence + k // per_sequence, offset + k % per_sequence * length


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    keep_ids: bool = False,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Place every token of every document (``doc_id``, ``text``) in one sequence.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``,
    and with ``keep_ids`` the token ids of the piece (little-endian, 4 bytes each). A null or empty text is the end token alone.
    Sequences hold documents of one task, of about ``window_tokens`` tokens that follow each other; the last sequences of a
    window take what is left. Write the result before you use it twice: sequences follow the order in which ``docs`` are read."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids]

    def rows(placed: list[tuple[Piece, int, int]], first: int, kind: pa.DataType) -> pa.RecordBatch:
        pieces, sequences, offsets = zip(*placed)
        columns = [
            pa.array([x.doc_id for x in pieces], kind),
            *(
                pa.array(values, pa.int64())
                for values in (
                    [x.start for x in pieces],
                    [len(x.ids) for x in pieces],
                    [zlib.crc32(x.ids) for x in pieces],
                    [x.doc_tokens for x in pieces],
                    [first + k for k in sequences],
                    offsets,
                )
            ),
        ]
        if keep_ids:
            columns.append(pa.array([x.ids.tobytes() for x in pieces], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        first = TaskContext.get().partitionId() << 40  # no task fills that many sequences
        window, held, kind = [], 0, None

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            placed = fill_sequences(window, sequence_tokens)
            last = 0
            while part := list(islice(placed, 1000)):
                last = max(last, *(k for _, k, _ in part))
                yield rows(part, first, kind)
            first += last + 1

        for batch in batches:
            kind = batch.column("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_ID))
                window += [Piece(doc, k, ids[k : k + sequence_tokens], len(ids)) for k in range(0, len(ids), sequence_tokens)]
                held += len(ids)
                if held >= window_tokens:
                    yield from packed()
                    window, held = [], 0
        if window:
            yield from packed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, kinds + ", ids binary" * keep_ids)


def padded_sequences(packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """Token ids of each sequence (``sequence_id, ids, n_tokens``) from pieces packed with ``keep_ids``.

    Sequences are filled up with ``pad_id``, except those whose length is a power of two."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one piece per token
    n_tokens = F.sum("length")
    joined = packed.groupBy("sequence_id").agg(pieces.alias("pieces"), n_tokens.alias("n_tokens"))
    ids = F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    pad = F.unhex(F.repeat(F.lit(np.uint32(pad_id).tobytes().hex()), (F.lit(sequence_tokens) - F.col("n_tokens")).cast("int")))
    whole = F.bit_count("n_tokens") == 1
    return joined.select("sequence_id", F.when(whole, ids).otherwise(F.concat(ids, pad)).alias("ids"), "n_tokens")


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer is that of ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])
