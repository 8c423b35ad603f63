"""Turn conversations into training examples, one for each assistant turn.

An example is the conversation up to and including one reply; only that reply is trainable. Turns are
written as::

    <turn>assistant
    text
    </turn>

A turn mark within a text gets a backslash in front, and one that already has backslashes gets one
more, so texts can neither end a turn nor begin one, and reading an example gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
_OPEN, _CLOSE = "<turn>", "\n</turn>\n"
# Only the first backslash of a run may begin a match: long runs stay cheap.
_MARK = r"(?<!\\)(\\*+</?turn>)"
_ESCAPED_MARK = r"(?<!\\)\\(\\*+</?turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "$1")


def _role_line(role: Column) -> Column:
    """A role on one line; line breaks and backslashes in it are spelled out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation (``conv_id``, ``turn``, ``role``, ``text``): ``formatted`` and its ``replies``.

    ``replies`` holds the code points at which each reply begins and ends. Turns are in order of ``turn``, then
    of role and text. Null roles and texts count as empty; repeated rows are repeated turns."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == REPLY_ROLE).alias("reply"),
                F.concat(F.lit(_OPEN), _role_line(t["role"]), F.lit("\n")).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    at = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("replies"))

    def measure(seen: Column, t: Column) -> Column:
        start = seen["end"] + F.length(t["head"])
        end = start + F.length(t["body"])
        reply = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(_CLOSE)).alias("end"),
            F.when(t["reply"], F.concat(seen["replies"], reply)).otherwise(seen["replies"]).alias("replies"),
        )

    return written.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_CLOSE))), "").alias("formatted"),
        F.aggregate("turns", at, measure)["replies"].alias("replies"),
    )


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, text, loss_start, loss_end``.

    ``text`` is the conversation up to the end of the reply; the loss covers the code points from ``loss_start`` to
    ``loss_end`` (exclusive) and nothing else. Turns behind the last reply, or a conversation without replies, give one more
    row with the whole conversation and an empty loss, so that no turn is lost."""
    whole = F.struct(F.length("formatted").alias("start"), F.length("formatted").alias("end"))
    last = F.coalesce(F.try_element_at("replies", F.lit(-1))["end"] + len(_CLOSE), F.lit(0))
    targets = F.when(last < F.length("formatted"), F.concat("replies", F.array(whole))).otherwise(F.col("replies"))
    cut = format_conversations(turns).select("conv_id", "formatted", F.posexplode(targets).alias("example", "loss"))
    return cut.select(
        "conv_id",
        "example",
        F.substring("formatted", F.lit(1), F.col("loss.end") + len(_CLOSE)).alias("text"),
        F.col("loss.start").alias("loss_start"),
        F.col("loss.end").alias("loss_end"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, to check them: ``conv_id, turns, losses, formatted_chars``.

    ``turns`` (role and text) come from the longest example, ``losses`` are the trainable texts in order."""
    loss = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    joined = examples.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.max_by("text", "example").alias("text"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parts = F.slice(F.split("text", r"\n</turn>\n"), F.lit(1), F.size(F.split("text", r"\n</turn>\n")) - 1)

    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        spelled = F.replace(F.replace(unescape(F.substring(role, F.lit(len(_OPEN) + 1), F.length(role))), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))
        return F.struct(spelled.alias("role"), unescape(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    return joined.select(
        "conv_id",
        F.transform(parts, read).alias("turns"),
        F.transform("losses", lambda x: unescape(x["loss"])).alias("losses"),
        "formatted_chars",
    )


def example_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from the training examples."""
    read = read_examples(training_examples(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("losses", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
