"""Repair conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A sound conversation has an optional system message and then user and assistant in turn, each with something
to say. The cheapest edits that make one are found message by message: for each role that may be due next, the search
keeps the best edits so far. Edits are linked to those before them, so all candidates share what they have in common. Equally cheap
edits are compared letter by letter, without reading them from the start: each knows a hash of the whole way to it and
some of its ancestors, which leads to the first difference in a few jumps.

Only roles, faults and digests of messages take part in the search. A conversation is cut into blocks of turns
that are searched separately for every role they may begin with, so a very long one keeps many tasks busy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm.lineage import checkpointed

#: What the edited conversation ends with so far: nothing, a system message, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: Which role may follow. A system message can only be kept, so it is never due.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FINISHED = (START, ASSISTANT)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: Turns that are searched together.
BLOCK_TURNS = 10_000
_PRIME = (1 << 61) - 1


class Edits:
    """One edit, linked to those before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * 257 + ord(letter)) % _PRIME if before else 0
        self.up: list[Edits] = []  # the edits 1, 2, 4, 8 ... steps back
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def at(self, depth: int) -> Edits:
        """The edit at ``depth`` on the way here."""
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit

    def letters(self) -> str:
        found, edit = [], self
        while edit.depth:
            found.append(edit.letter)
            edit = edit.up[0]
        return "".join(reversed(found))


def same_way(a: Edits, b: Edits) -> bool:
    """Whether the letters up to ``a`` and ``b``, which are equally many, agree; equal hashes are checked."""
    if a.hash != b.hash:
        return False
    while a is not b:  # ends where the two ways join
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the letters up to ``a`` sort before those up to ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if same_way(x, y):
        return a.depth < b.depth
    for k in range(len(x.up) - 1, -1, -1):
        if k < len(x.up) and not same_way(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


Best = dict[str, tuple[int, Edits]]


def _offer(best: Best, end: str, cost: int, before: Edits, letter: str) -> bool:
    known = best.get(end)
    if known and cost > known[0]:
        return False
    edits = Edits(before, letter)
    if known and cost == known[0] and not comes_first(edits, known[1]):
        return False
    best[end] = (cost, edits)
    return True


def _insert(best: Best) -> Best:
    """Also consider messages put in here."""
    changed = True
    while changed:
        changed = False
        for end, (cost, edits) in list(best.items()):
            changed |= _offer(best, DUE[end], cost + COSTS[INSERT], edits, INSERT)
    return best


def best_edits(messages: Iterable[tuple[str, str]], begin: str | None = None) -> dict[str, tuple[int, str]]:
    """Cheapest edits (ties: least in ASCII order) of ``messages``, given as initial of the role and fault, for every possible end.

    With ``begin`` the conversation has begun before, and so ended; otherwise it begins here."""
    best = {begin: (0, Edits())} if begin is not None else _insert({START: (0, Edits())})
    for initial, fault in messages:
        after: Best = {}
        for end, (cost, edits) in best.items():
            _offer(after, end, cost + COSTS[DELETE], edits, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            stay = cost + TRUNCATED_COST * (fault == "truncated")
            if initial == DUE[end] or (initial == SYSTEM and end == START):
                _offer(after, initial, stay + COSTS[KEEP], edits, KEEP)
            if initial != DUE[end]:
                _offer(after, DUE[end], stay + COSTS[REROLE], edits, REROLE)
        best = _insert(after)
    return {end: (cost, edits.letters()) for end, (cost, edits) in best.items()}


LEGAL = ("su", "ua", "au")
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns", "low", "high")
_NUMBERS = "".join(f", {name} long" for name in _COUNTS)
_SEARCHED = f"block long, first string, last string{_NUMBERS}, ways array<struct<begin:string,end:string,cost:long,edits:string>>"
_CHOSEN = f"block long{_NUMBERS}, cost long, edits string, messages array<struct<position:long,edit:string,number:long,role:string>>"


def _map_groups(rows: DataFrame, keys: list[str], order: list[Column], fields: str, work: Callable) -> DataFrame:
    """Call ``work`` with the rows of each group of ``keys`` in ``order``; it yields tuples of ``fields``.

    The first key is put in front of them. One group is held at a time."""
    shape = rows.select(keys[0], *(F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(fields))).schema
    schema = to_arrow_schema(shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        groups = (list(group) for _, group in groupby(values, itemgetter(*range(len(keys)))))
        found = ((group[0][0], *result) for group in groups for result in work(group))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*part), schema)], schema=schema)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, shape)


def _search_block(rows: list[tuple]) -> Iterator[tuple]:
    """Counts of a block of turns, and its best edits from every role that it may begin with."""
    _, blocks, _, turns, initials, faults = zip(*rows)
    ways = [
        {"begin": begin, "end": end, "cost": cost, "edits": edits}
        for begin in ([None] if blocks[0] == 0 else DUE)  # turns before the first block don't exist
        for end, (cost, edits) in best_edits(zip(initials, faults), begin).items()
    ]
    known = {turn for turn in turns if turn is not None}
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    counts = [*map(faults.count, _COUNTS[:3]), illegal, len(known), min(known, default=None), max(known, default=None)]
    yield blocks[0], initials[0], initials[-1], *counts, ways


def _choose_edits(blocks: list[tuple]) -> Iterator[tuple]:
    """Join the edits of all blocks of a conversation to the cheapest whole, and say what becomes of each message."""
    so_far = {end: (cost, edits, [edits]) for end, (cost, edits) in best_edits([]).items()}
    for *_, ways in blocks:
        joined: dict = {}
        for way in ways:
            if way["begin"] is None:
                cost, edits, parts = 0, "", [""]
            elif way["begin"] in so_far:
                cost, edits, parts = so_far[way["begin"]]
            else:
                continue
            cost, edits = cost + way["cost"], edits + way["edits"]
            if way["end"] not in joined or (cost, edits) < joined[way["end"]][:2]:
                joined[way["end"]] = (cost, edits, [*parts, way["edits"]])
        so_far = joined
    cost, edits, (inserted, *parts) = min(so_far[end] for end in FINISHED if end in so_far)
    parts[0] = inserted + parts[0]
    with_system = (len(edits) - edits.count(DELETE)) % 2  # all other messages come in pairs
    position, last = 0, None
    for (_, block, first, final, blank, duplicate, truncated, illegal, *turns, _), part in zip(blocks, parts):
        messages, number = [], 0
        for edit in part:
            number += edit != INSERT
            if edit != DELETE:
                role = None if edit == KEEP else ("user", "assistant")[(position - with_system) % 2]
                messages.append({"position": position, "edit": edit, "number": None if edit == INSERT else number, "role": role})
                position += 1
        illegal += last is not None and last + first not in LEGAL
        yield block, blank, duplicate, truncated, illegal, *turns, cost, part, messages
        last = final


def repair_conversations(messages: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Find and apply the cheapest edits that make every conversation sound.

    ``messages`` has ``conv_id, turn, role, text``. They are taken by turn (null first), ties by role and text. A message is
    blank, or a duplicate (role and text occurred before), or truncated (doesn't end with ``.``, ``!`` or ``?``). Blank ones and
    duplicates are deleted (cost 2); others may be kept (0), given the role user or assistant (1) or deleted (2), and empty
    messages of these roles put in (5). A truncated message that stays costs 5 more.

    Returns two tables. The report has a row for each ``conv_id``: ``gaps`` (turns missing between the first and the last),
    ``blank, duplicate, truncated, illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``, the first letters of the edits (insert, delete, keep, rerole) in order. The other table has the repaired messages:
    ``conv_id, position`` (from 0), ``edit, turn, role, text``. ``block_turns`` turns are searched together. A null role or text counts as empty; messages
    without ``conv_id`` belong to no conversation and are left out."""
    turn = F.col("turn")
    rows = messages.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.greatest(F.floor(turn / block_turns), F.lit(0)), F.lit(0)).cast("long").alias("block"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = checkpointed(rows.withColumn("number", F.row_number().over(in_block).cast("long")))

    said = [F.col("conv_id"), F.col("role"), F.sha2("text", 256).alias("digest")]
    light = rows.select(
        *said, "block", "number", "turn", (~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).alias("blank"),
        (~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*+\z"))).alias("truncated"),
    )
    place = F.struct("block", "number")
    earliest = light.where(~F.col("blank")).groupBy("conv_id", "role", "digest").agg(F.min(place).alias("earliest"))
    fault = F.when(F.col("blank"), "blank").when(place > F.col("earliest"), "duplicate").when(F.col("truncated"), "truncated")
    faults = light.join(earliest, ["conv_id", "role", "digest"], "left").select(
        "conv_id", "block", "number", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )
    searched = _map_groups(faults, ["conv_id", "block"], [F.col("number")], _SEARCHED, _search_block)
    chosen = checkpointed(_map_groups(searched, ["conv_id"], [F.col("block")], _CHOSEN, _choose_edits))

    parts = F.array_sort(F.collect_list(F.struct("block", "edits")))
    report = chosen.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")),
        F.max("cost").alias("cost"),
        F.array_join(F.transform(parts, lambda part: part["edits"]), "").alias("audit"),
    )
    stay = chosen.select("conv_id", "block", F.explode("messages").alias("m")).select("conv_id", "block", "m.*")
    repaired = stay.withColumnRenamed("role", "due").join(rows, ["conv_id", "block", "number"], "left").select(
        "conv_id", "position", "edit", "turn", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256``: digest of the lines ``role:text`` of each conversation, by ``position``; texts are read one at a time."""
    shape = messages.select("conv_id", F.lit("").alias("sha256")).schema
    schema = to_arrow_schema(shape)

    def digest(lines: Iterator[tuple]) -> str:
        _, first = next(lines)
        state = hashlib.sha256(first.encode())
        for _, line in lines:
            state.update(b"\n" + line.encode())
        return state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = ((conv, digest(group)) for conv, group in groupby(lines, itemgetter(0)))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*part), schema)], schema=schema)

    lines = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(run, shape)
