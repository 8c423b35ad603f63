"""Repetition rules, spelling variants and conversation repair against plain Python versions."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest

from clickflow.llm import conversation_repair as repair
from clickflow.llm import repetition, spellings

#: The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, n_words string, word string, n long"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "r", "w", "x", 1) for k, text in enumerate(texts)], SCHEMA)


def measured(text):
    """Counts of ``measure_repetition`` by comparing all windows and all pairs of places."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(k, k + 8)}
    longest = 0
    for k in range(len(words)):
        for j in range(k):
            same = 0
            while k + same < len(words) and words[k + same] == words[j + same]:
                same += 1
            longest = max(longest, same)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    covered = sum(len(words[k]) for k in repeated)
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), covered, longest if longest > 7 else 0)


def test_repetition_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a " * 50, "x\0y x y\0 # é ü z k"]
    texts += ["".join(rng.choice(["a", "b", "é#", "cd", " ", "\n", " ", "  "]) for _ in range(rng.randrange(400))) for _ in range(150)]
    texts += texts[10:20]  # repeated rows
    found = {r.row.doc_id: r for r in repetition.judge_repetition(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        counts = measured(text)
        assert tuple(found[k][name] for name in repetition._COUNTS) == counts, text
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert found[k].base_failed == failed
        assert found[k].kept == (not failed and 100 * counts[5] <= 40 * counts[1] and counts[6] <= 400)
    assert repetition.judge_repetition(documents(spark, []).limit(0)).count() == 0


def test_longest_repeat_in_long_texts(spark):
    rng = random.Random(2)
    passage = " ".join(str(rng.random()) for _ in range(30_000))
    rest = " ".join(str(rng.random()) for _ in range(200_000))
    rows = repetition.judge_repetition(documents(spark, ["a " * 300_000, f"{passage} {rest} {passage}"])).orderBy("row.doc_id").collect()
    assert [r.longest_repeat for r in rows] == [299_999, 30_000]
    # A tenth of the words is repeated twice: only the length of the repeat speaks against the second text.
    assert [(r.base_failed, r.kept) for r in rows] == [(True, False), (False, False)]
    assert rows[1].n_repeat_words == 60_000


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_spelling_variants_equal_brute_force(spark, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    words += [w[:k] + rng.choice(letters) * rng.randrange(3) + w[k + 1 :] for w in words for k in (0, len(w) // 2, len(w) - 1)]
    drawn = [w for w in words for _ in range(rng.choice([1, 2, 3, 25, 300]))]
    drawn += ["chainedword"] * 400 + ["chainedwor"] * 30 + ["chainedwo"] * 3
    rng.shuffle(drawn)
    texts = [None, "", "1234567 .,-", *(", ".join(drawn[k::20]).upper().replace("É", "é") for k in range(20))]
    counts = {w: n for w, n in Counter(drawn).items() if n >= 2 and len(w) >= 7}
    expected = {}
    for word, n in counts.items():
        partners = sorted((w for w in counts if near(w, word)), key=lambda w: (-counts[w], w))
        form = partners[0] if partners and counts[partners[0]] >= 10 * n else None
        expected[word] = (form, n, len(partners), counts.get(form))
    found = {r.word: r for r in spellings.spelling_variants(documents(spark, texts)).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    for word, row in found.items():
        while expected[word][0]:
            word = expected[word][0]
        assert row.root == word
    assert (found["chainedwo"].form, found["chainedwo"].root) == ("chainedwor", "chainedword")


def test_no_near_word_is_lost_between_batches(spark):
    pairs = [f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}zzzz{x}" for k in range(15_000) for x in ("", "y")]
    words = spark.createDataFrame([(w, 5) for w in pairs], "word string, n long").coalesce(1)
    found = spellings.near_words(words)
    assert found.count() == 30_000
    assert spellings.spelling_variants(documents(spark, []).limit(0)).count() == 0


def cheapest(messages):
    """Cost and letters of the best edits, by a shortest-path search over whole strings, and the roles they give."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, k, roles = heapq.heappop(heap)
        if (k, roles[-1:]) in done:
            continue
        done.add((k, roles[-1:]))
        if k == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        steps = [(5, "I", k, role) for role in "ua"]
        if k < len(messages):
            initial, fault = messages[k]
            steps.append((2, "D", k + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                steps += [(more + 1, "R", k + 1, role) for role in "ua"]
                steps += [(more, "K", k + 1, initial)] * bool(initial)
        for price, letter, after, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, edits + letter, after, roles + role))


def test_best_edits_equal_brute_force():
    rng = random.Random(3)
    for _ in range(5000):
        messages = [
            (rng.choice(["s", "u", "a", "u", "a", "", " ", "x"]), rng.choice([None] * 6 + ["blank", "duplicate", "truncated"]))
            for _ in range(rng.randrange(12))
        ]
        ways = repair.best_edits(messages)
        assert min(ways[end] for end in repair.FINISHED if end in ways) == cheapest(messages)[:2]


def test_equal_hashes_are_checked():
    root = repair.Edits()
    a, b = repair.Edits(repair.Edits(root, "D"), "K"), repair.Edits(repair.Edits(root, "K"), "K")
    b.hash = a.hash  # pretend that the hashes collide
    assert repair.comes_first(a, b) and not repair.comes_first(b, a)


@pytest.mark.parametrize("block_turns", [3, 10_000])
def test_repaired_conversations(spark, block_turns):
    # Made-up messages with every fault, null values and repeated turns.
    rng = random.Random(4)
    texts = ["Yes.", "Why? ", "no end", "", " \n", None, "One!", "Two.", "Three.", "Four.", "é?"]
    rows = [
        (conv, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(texts))
        for conv in range(80)
        for _ in range(rng.randrange(1, 14))
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows] + [(None, 1, "user", "Hi.", "x")], "conv_id long, turn int, role string, text string, block string")
    report, repaired = repair.repair_conversations(table, block_turns)
    reports = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    messages = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(reports) == {row[0] for row in rows}
    for conv in reports:
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
        seen, faults = set(), []
        for _, role, text in own:
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            cut = "truncated" if visible and visible[-1] not in ".!?" else None
            faults.append("blank" if not visible else "duplicate" if (role, text) in seen else cut)
            seen.add((role, text))
        initials = [role[:1] for _, role, _ in own]
        turns = {turn for turn, _, _ in own if turn is not None}
        cost, edits, roles = cheapest(list(zip(initials, faults)))
        row = reports[conv]
        assert (row.cost, row.audit) == (cost, edits)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        left, expected = iter(own), []
        due = iter([{"s": "system", "u": "user", "a": "assistant"}[role] for role in roles])
        for edit in edits:
            text = "" if edit == "I" else next(left)[2]
            if edit != "D":
                expected.append((next(due), text))
        assert messages.get(conv, []) == expected
        if expected:
            assert digests[conv] == hashlib.sha256("\n".join(map(":".join, expected)).encode()).hexdigest()
    report, repaired = repair.repair_conversations(table.limit(0))
    assert report.count() == repaired.count() == repair.conversation_digests(repaired).count() == 0
