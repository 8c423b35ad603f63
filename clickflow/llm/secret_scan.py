"""Find secrets in texts, also inside encoded and compressed layers, and cut them out.

Three kinds of secrets are known: values assigned to a password-like name, access keys, and long
hexadecimal strings. A worklist unwraps what may hide more of them: URL and Unicode escapes,
base64, and compressed data within base64. Each layer is scanned like the text itself and
may hold further layers; a layer seen before at the same place is skipped, so the search ends. Every finding is
mapped back to the characters of the original text that encode it.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.spans import merge_spans, without_spans
from clickflow.sources.tables import table_path

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_NAMES = ("passw", "secret", "token", "api")
#: These two take whole runs, so a minimum length within the pattern drops short runs only.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: URL escapes stand for bytes; a percent sign that was escaped again and again is decoded at once. Secrets are
#: plain ASCII, so it does not matter that the bytes of other characters stay apart.
_ESCAPE = re.compile(r"%(?:25)*[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_LINE_END = re.compile(r"[\x20\t]*(?:\r\n?|\n|(?:\\r)?\\n)[\x20\t]*")
#: A run goes on over line ends, also over those written as an escape.
_BASE64 = re.compile(
    r"(?<![B])(?:[B]{16,}+|[B]++(?=E[B]))(?:E[B]++)*+={0,2}".replace("B", "A-Za-z0-9+/_-").replace("E", f"(?:{_LINE_END.pattern})")
)
_SHORTEST_BASE64 = 16
#: How gzip, zlib, bzip2 and xz data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
#: Unpacked data is scanned in pieces of this size, each with the end of the piece before.
PIECE_BYTES, OVERLAP_BYTES = 8 << 20, 64 << 10
#: A base64 run that is still open there is repeated from its beginning, unless it is longer than this.
RUN_BYTES = 16 << 20
#: Where a run ends for certain: another character, or blanks within a line.
_BREAK = re.compile(rb"[^A-Za-z0-9+/_=\-\r\n\t\x20\\]|[^\r\n\t\x20n][\t\x20]+[^\r\n\t\x20\\]")
#: Packed data is read in steps of this size; damage costs no more than the step it is in.
_STEP_BYTES = 256


class Layer(NamedTuple):
    """A text, and for each character where its encoded form begins and ends in the original text."""

    text: str
    start: np.ndarray
    end: np.ndarray

    def state(self) -> tuple[bytes, int, int]:
        """Tells whether a layer was seen before, without keeping its text."""
        return _digest(self.text), int(self.start[0]), int(self.end[-1])


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _same_place(layer: Layer) -> bool:
    """Whether all characters come from one packed run; its place is then stored once."""
    return layer.start.strides == (0,)


def _placed(text: str, start: int, end: int) -> Layer:
    return Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of every secret that is written in plain."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unescaped(layer: Layer) -> Layer:
    """The whole layer with its URL and Unicode escapes decoded, each to one character."""

    def character(m: re.Match) -> str:
        return chr(int(m[0][-2:] if m[0][1] != "u" else m[0][2:], 16))

    if _same_place(layer):
        return _placed(_ESCAPE.sub(character, layer.text), layer.start[0], layer.end[0])
    first, after = np.array([m.span() for m in _ESCAPE.finditer(layer.text)]).T
    change = np.zeros(len(layer.text) + 1, np.int8)
    change[first + 1], change[after] = 1, -1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    end = layer.end.copy()
    end[first] = layer.end[after - 1]
    return Layer(_ESCAPE.sub(character, layer.text), layer.start[kept], end[kept])


def _open_run(piece: bytearray) -> int:
    """Where the last part of a piece begins that the next piece needs as well."""
    window = OVERLAP_BYTES
    while window < min(len(piece), RUN_BYTES):
        if _BREAK.search(piece, len(piece) - window):
            return len(piece) - window
        window *= 2
    return len(piece) - window if window <= RUN_BYTES and window <= len(piece) else max(0, len(piece) - OVERLAP_BYTES)


def _unpacked(data: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """Contents of the packed data that begins at ``start``, in pieces, each with the end of what was read for it."""
    kind = data[start : start + 1]
    reader = bz2.BZ2Decompressor() if kind == b"B" else lzma.LZMADecompressor() if kind == b"\xfd" else zlib.decompressobj(47)
    piece, end, fresh = bytearray(), start, 0
    try:
        while end < len(data) and not reader.eof:
            step = data[end : end + _STEP_BYTES]
            end += len(step)
            more = True
            while more:
                new = reader.decompress(step, PIECE_BYTES)
                step = getattr(reader, "unconsumed_tail", b"")
                piece += new
                fresh += len(new)
                more = not reader.eof and (step or len(new) == PIECE_BYTES)
                if fresh >= PIECE_BYTES:
                    yield bytes(piece), end
                    del piece[: _open_run(piece)]
                    fresh = 0
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass  # not packed data after all, or damaged from here on
    if piece:
        yield bytes(piece), end - len(reader.unused_data)


def _base64_layers(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """What a base64 run decodes to, whatever its bytes are, and the text within packed data.

    Encoded data may begin anywhere in the run, as behind a path or a word on the line before. Four characters
    make three bytes, so decoding from each of the first four characters meets every beginning."""
    letters = _LINE_END.sub("", run[0]).rstrip("=").replace("-", "+").replace("_", "/")
    if len(letters) < _SHORTEST_BASE64:
        return
    together = _same_place(layer)
    if not together:
        inside = np.ones(len(run[0]), bool)
        for gap in _LINE_END.finditer(run[0]):
            inside[gap.start() : gap.end()] = False
        place = run.start() + np.flatnonzero(inside)
    for skipped in range(4):
        body = letters[skipped : len(letters) - ((len(letters) - skipped) % 4 == 1)]
        data = base64.b64decode(body + "=" * (-len(body) % 4))
        if together:
            decoded = _placed(data.decode("latin-1"), layer.start[0], layer.end[0])
        else:
            byte = np.arange(len(data))
            start, end = layer.start[place[skipped + byte * 4 // 3]], layer.end[place[skipped + (byte * 8 + 7) // 6]]
            decoded = Layer(data.decode("latin-1"), start, end)
        yield decoded
        for packed in _PACKED.finditer(data):
            last = max((x for _, x in _unpacked(data, packed.start())), default=0)
            high = layer.end[run.end() - 1] if last == len(data) else decoded.end[last - 1]
            for piece, _ in _unpacked(data, packed.start()):
                yield _placed(piece.decode("latin-1"), decoded.start[packed.start()], high)


def _inner_layers(layer: Layer, decoded: set) -> Iterator[Layer]:
    """What is encoded within a layer, one layer at a time; runs in ``decoded`` were unwrapped before."""
    for run in _BASE64.finditer(layer.text):  # those without escapes come again in the layer without escapes
        state = (_digest(run[0]), int(layer.start[run.start()]), int(layer.end[run.end() - 1]))
        if state not in decoded:
            decoded.add(state)
            yield from _base64_layers(layer, run)
    if ("%" in layer.text or "\\" in layer.text) and _ESCAPE.search(layer.text):
        yield _unescaped(layer)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets written in plain, and all secrets, as start, number of the kind, and end.

    The worklist holds the layers on the way to the current one, and no others."""
    base = plain_secrets(text)
    found, decoded = set(base), set()
    if not _BASE64.search(text) and not _ESCAPE.search(text):
        return base, base
    place = np.arange(len(text), dtype=np.int32)
    whole = Layer(text, place, place + 1)
    seen, work = {whole.state()}, [_inner_layers(whole, decoded)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (state := layer.state()) not in seen:
            seen.add(state)
            found.update((int(layer.start[a]), kind, int(layer.end[b - 1])) for a, kind, b in plain_secrets(layer.text))
            work.append(_inner_layers(layer, decoded))
    return base, sorted(found)


_FOUND = "array<struct<kind:string,start:int,end:int>>"
_FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_CUTS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def named(spans):
        return [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans]

    for batch in batches:
        results = [find_secrets(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("text"),
                pa.array([named(base) for base, _ in results], _FOUND_ARROW),
                pa.array([named(found) for _, found in results], _FOUND_ARROW),
                pa.array([merge_spans([(a, b) for a, _, b in found]) for _, found in results], _CUTS_ARROW),
            ],
            names=["row", "text", "plain", "secrets", "spans"],
        )


def scan_documents(docs: DataFrame) -> DataFrame:
    """Scan the whole ``text`` of every row.

    Returns ``row`` (all columns of the document), ``text``, ``plain`` (secrets written in plain),
    ``secrets`` (all, in order of start and kind) and ``spans`` (what they cover, without overlaps).
    Positions are code points, the end is exclusive. A null text has no secrets."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    shape = docs.select(
        row.alias("row"),
        "text",
        F.array().cast(_FOUND).alias("plain"),
        F.array().cast(_FOUND).alias("secrets"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    ).schema
    return docs.select(row.alias("row"), "text").mapInArrow(_scan, shape)


def redact_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """Put ``mark`` in place of every secret; all rows and columns stay."""
    clean = without_spans(F.col("text"), F.col("spans"), mark)
    return scan_documents(docs).select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of plain ones by kind, their digest, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_documents(docs).select(
        "row.doc_id", *map(count, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined("secrets").alias("spans")
    )
