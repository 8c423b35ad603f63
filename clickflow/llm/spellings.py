"""Group the spelling variants of words, so that rare misspellings lead to the word they stand for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They then agree in all
letters before the error and in all after it. Every word is filed under what is left of it when a few letters in a row are
taken out, once for each place; near words meet in the file of the place where they first differ, and only there.
A file is searched through bit sets over its words: one set for each position and letter.
Reading a word letter by letter, a few operations on these sets follow all words of the file at once, both those that agree so
far and those with one error, which read one position behind or ahead if the error was an insertion or a deletion.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.lineage import checkpointed
from clickflow.llm.words import text_blocks

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Letters taken out of a word to find its file. The words of a file differ in these only, which bounds its size.
GAP = 3
_BATCH_ROWS = 10_000


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``word, n``: how often each word of at least ``shortest`` letters occurs in the texts.

    Words are runs of Latin letters, accented ones included; only A-Z become lower case. A null text has no words."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 1 << 24):
            words = Counter()
            for text in batch.column("text"):
                words.update(runs.findall((text.as_py() or "").translate(_LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LetterIndex:
    """Bit sets over a list of short strings: for each position and letter, which strings have that letter there."""

    def __init__(self, strings: list[str]):
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        for k, string in enumerate(strings):
            self.lengths[len(string)] |= 1 << k
            for place in enumerate(string):
                self.letters[place] |= 1 << k
        self.all = (1 << len(strings)) - 1

    def near(self, string: str, gap: int) -> tuple[int, int]:
        """The strings that ``string`` turns into by one error within the first ``gap`` letters: shorter ones, and all others."""
        letters = self.letters
        same, replaced, without, extra = self.all, 0, 0, 0
        for k, letter in enumerate(string):
            here = letters.get((k, letter), 0)
            ahead = letters.get((k + 1, letter), 0)
            wrong = same & ~here if k < gap else 0  # these agree up to here and no further
            same &= here
            replaced = replaced & here | wrong
            without = without & letters.get((k - 1, letter), 0) | wrong
            extra = (extra | wrong) & ahead
        size = len(string)
        if size < gap:
            extra |= same
        return without & self.lengths.get(size - 1, 0), replaced & self.lengths.get(size, 0) | extra & self.lengths.get(size + 1, 0)


def _search(rows: Iterable[tuple[str, str, bool, int, str]], gap: int) -> Iterator[tuple[str, int, int, str]]:
    """``word, n_near, near_n, near_word`` of every word with near words in its file; the last two are the most frequent one's.

    ``rows`` are ``file, middle, longer, n, word``, in order of file, falling n and word, so the lowest bit of a set is its
    most frequent word. ``longer`` words only look for those one letter shorter: among themselves they meet in other files. A file is held whole: it has at most one word for each way to fill the gap."""
    for _, file in groupby(rows, itemgetter(0)):
        _, middle, longer, n, word = zip(*file)
        if len(word) == 1:
            continue
        index = LetterIndex(middle)
        for k, string in enumerate(middle):
            shorter, others = index.near(string, gap)
            if near := shorter if longer[k] else others:
                best = (near & -near).bit_length() - 1
                yield word[k], near.bit_count(), n[best], word[best]


def near_words(words: DataFrame, shortest: int = 7, gap: int = GAP) -> DataFrame:
    """``word, n_near, near_n, near_word`` for each word of ``words`` (``word, n``; every word once) with near words."""
    length = F.length("word")
    # A word meets others of its length and longer ones in files of its own length, shorter ones in those of one less.
    files = words.withColumn("size", F.explode(F.filter(F.array(length, length - 1), lambda x: x >= shortest)))
    files = files.withColumn("at", F.explode(F.sequence(F.lit(0), "size", F.lit(gap))))
    after = F.greatest(F.col("size") - F.col("at") - gap, F.lit(0))
    files = files.select(
        F.concat_ws(":", "size", "at", F.substring("word", F.lit(1), F.col("at")), F.substring("word", length - after + 1, after)).alias("file"),
        F.substring("word", F.col("at") + 1, length - F.col("at") - after).alias("middle"),
        (length > F.col("size")).alias("longer"),
        "n",
        "word",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = _search(rows, gap)
        while part := list(islice(found, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], names=["word", "n_near", "near_n", "near_word"])

    found = (
        files.repartition("file")
        .sortWithinPartitions("file", F.desc("n"), "word")
        .mapInArrow(search, "word string, n_near long, near_n long, near_word string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near_word")
    )


def _follow(links: DataFrame, steps: int) -> DataFrame:
    """The last word that ``word`` leads to over ``form``; each step doubles the distance."""
    ends = links.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        onward = ends.select(F.col("word").alias("_via"), F.col("root").alias("_next"))
        ends = ends.join(onward, F.col("root") == F.col("_via"), "left").select("word", F.coalesce("_next", "root").alias("root"))
    return ends


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word that occurs at least ``least`` times in the ``text`` of ``docs``, with the spelling it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most frequent near word (ties: the smallest) if it
    occurs at least ``ratio`` times as often, else null. ``root`` is where the forms lead in the end, the word
    itself if it has none. Rows that repeat count again; without texts there are no words."""
    words = checkpointed(count_words(docs, shortest).where(F.col("n") >= least))
    near = near_words(words, shortest)
    taken = F.col("near_n") >= ratio * F.col("n")
    forms = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            F.when(taken, F.col("near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("near_n")).alias("form_n"),
        )
    )
    most = forms.agg(F.max("n")).first()[0] or 0
    longest = int(math.log(max(most / least, 1), ratio)) + 1  # n grows by the ratio from form to form
    roots = _follow(forms.where(F.col("form").isNotNull()), longest.bit_length())
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
