"""Text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import random
import re
import tracemalloc
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import decontamination, language, near_duplicates, packing, quality, secret_scan, token_counts
from clickflow.llm.tokens import ByteTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double"
_LETTERS = re.compile(r"(?<!\\)[A-Za-z0-9+/]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def table(spark, texts):
    """Documents with an id, a text and further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "r", 0.5) for i, t in texts], SCHEMA)


def invented(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def overlap(a, b):
    def bag(text):
        w = words_of(text)
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for group in range(12):
        base = invented(group, 120)
        for copy in range(6):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    texts += ["", "", "one two", "One, two!", "three", None, None, texts[0], "a b " * 300, "a b " * 310]
    docs = list(enumerate(texts))
    parent = {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in docs:
        for j, b in docs[:i]:
            if a is not None and b is not None and (a == b or overlap(a, b) >= 0.8):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    found = near_duplicates.near_duplicates(table(spark, docs)).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: root(i) for i, _ in docs}
    kept = near_duplicates.drop_near_duplicates(table(spark, docs))
    assert kept.columns == table(spark, docs).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i, _ in docs})


def test_large_buckets_in_parts_give_the_same_groups(spark, monkeypatch):
    base = invented(3, 100)
    docs = [(k, " ".join(base[:k] + [f"y{k}"] + base[k + 1 :])) for k in range(40)]
    whole = near_duplicates.near_duplicates(table(spark, docs)).collect()
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 500)
    assert sorted(near_duplicates.near_duplicates(table(spark, docs)).collect()) == sorted(whole)
    assert {r.group_id for r in whole} == {0}


def test_signatures_estimate_weighted_overlap():
    # Shares 300 of 500 counted items: counts matter, not only which shingles occur.
    text = np.array([0, 0, 1, 1])
    shingle = np.array([5, 9, 5, 9], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = near_duplicates.bag_signatures(text, shingle, np.array([100, 300, 200, 200]), 2, 4000)
    assert abs((rows[0] == rows[1]).mean() - 300 / 500) < 0.04


def test_no_documents(spark):
    empty = table(spark, [])
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, os.environ["TOKENIZER_DIR"]).count() == 0
    assert decontamination.remove_contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good_documents(empty, empty, labels).count() == 0
    assert language.predict_language(empty, language.train_language_model(empty)).count() == 0


@pytest.mark.parametrize("at_once", [200_000, 20])
def test_benchmark_windows_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    items = {1: " ".join(invented(1, 15)), 2: "Short item, here", 3: "...", 4: None, 10: " ".join(invented(1, 15)[3:14])}
    passage = words_of(items[1])
    texts = [
        "Ä start. " + " -- ".join(passage).replace("w", "W") + " end", " ".join(passage[:9]), " ".join(passage[2:12]) + " short ITEM here",
        "", None, "short item", "short item here short item here", " ".join(invented(5, 3000)) + " " + items[1],
    ]
    docs, benchmark = table(spark, enumerate(texts)), spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r["row"]["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words_of(text), set(), set()
        for item, body in items.items():
            b = words_of(body)
            size = min(10, len(b))
            windows = {tuple(b[k : k + size]) for k in range(len(b) - size + 1)} if size else set()
            for k in range(len(w) - size + 1):
                if size and tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        assert got[i].n_words == len(w)
        assert {x for r in got[i].hit_words for x in range(r["start"], r["end"])} == hit
        assert got[i]["items"] == sorted(found)
    clean = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark).collect()}
    assert 6 not in clean and clean[4] is None and clean[5] == "short item"
    assert clean[0] == "Ä start. \n end"


def test_secrets_in_plain_and_nested(spark):
    # All credentials below are made up for this test.
    key, value = "AKIA" + "Q" * 16, "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(f"see {key} here".encode())).decode()
    twice = base64.b64encode(urllib.parse.quote(f"x {value} y", safe="").encode()).decode()
    spelled = "".join(f"\\u{ord(c):04x}" for c in value)
    texts = [f"é {value}, Token: 'abc' {'a1' * 16}", f"é {packed} z", f"é {twice} z", f"é {spelled} z", "%70assword%3Dhunter2hunter2", "", None, "pa\u017fsword=12345678 to\u212aen=12345678", "%" * 50]
    found = {r["row"]["doc_id"]: r for r in secret_scan.scan_documents(table(spark, enumerate(texts))).collect()}

    def spans(i):
        return [(s["kind"], s["start"], s["end"]) for s in found[i].secrets]

    assert spans(0) == [("assign", 2, 2 + len(value)), ("hex", len(texts[0]) - 32, len(texts[0]))]
    assert spans(1) == [("access", 2, 2 + len(packed))]
    (kind, start, end), = spans(2)
    assert kind == "assign" and 2 < start < end < 2 + len(twice)
    assert b"password" in base64.b64decode(twice)[(start - 2) * 3 // 4 :]
    assert spans(3) == [("assign", 2, 2 + len(spelled))]
    assert spans(4) == [("assign", 0, len(texts[4]))]
    assert not any(spans(i) for i in (5, 6, 7, 8))
    assert [found[i].plain for i in (1, 2, 3)] == [[], [], []]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, enumerate(texts))).collect()}
    assert clean[1] == "é [removed] z" and clean[6] is None and clean[5] == ""


def secret_parts(text):
    """What the secrets of a text cover, without a session."""
    return [text[a:b] for a, _, b in secret_scan.find_secrets(text)[1]]


def test_secrets_with_blanks_between_escapes():
    # All credentials below are made up for this test.
    assert secret_parts(r"{\u0022password\u0022: \u0022hunter2hunter2\u0022}") == [r"password\u0022: \u0022hunter2hunter2"]
    assert secret_parts("é password%3A hunter2hunter2 z") == ["password%3A hunter2hunter2"]
    assert secret_parts(r"a%20b token%25253D \x61bcdefgh") == [r"token%25253D \x61bcdefgh"]


def test_secrets_among_bytes_that_are_no_text():
    # All credentials below are made up for this test.
    secret = b"password=hunter2hunter2"
    for before in (b"", b"\xef\xbb\xbf", b"\x1b[31m ", b"\0\0 ", b"caf\xe9 ", "\u00a0".encode(), b"x" * 300 + b"\0", b"x "):
        (part,) = secret_parts(f"é {base64.b64encode(before + secret + b' ' + before).decode()} z")
        assert len(part) in (31, 32), before


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    ", r"\n"])
@pytest.mark.parametrize("width", [10, 64, 76])
def test_secrets_in_wrapped_base64(line_end, width):
    # All credentials below are made up for this test.
    filler = " ".join(invented(3, 200)).encode()
    secret = b" password=hunter2hunter2 "

    def wrapped(data):
        encoded = base64.b64encode(data).decode()
        return line_end.join(encoded[k : k + width] for k in range(0, len(encoded), width))

    for before in range(40, 60):
        (part,) = secret_parts(f"see below{line_end}{wrapped(filler[:before] + secret + filler)}{line_end}and more")
        assert len(_LETTERS.findall(part)) in (31, 32)
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress):
        encoded = wrapped(pack(filler + secret))
        assert secret_parts(f"see below{line_end}{encoded}{line_end}and more") == [encoded]


def test_secrets_in_base64_behind_other_letters():
    # All credentials below are made up for this test.
    encoded = base64.b64encode(b"password=hunter2hunter2!").decode()
    packed = base64.b64encode(gzip.compress(b"password=hunter2hunter2!")).decode()
    for before in ("https://example.com/", "https://example.com/a/", "key-", "id_", "abc", ""):
        assert [len(x) for x in secret_parts(before + encoded)] == [31]
        assert secret_parts(before + packed) == [packed]


def test_secrets_across_pieces_of_unpacked_data(monkeypatch):
    # All credentials below are made up for this test.
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 20_000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 500)
    rng = random.Random(6)
    filler = " ".join(invented(6, 15_000)).encode()
    inner = base64.b64encode(gzip.compress(rng.randbytes(5000) + b" password=hunter2hunter2 "))
    for before in range(12_000, 22_000, 1700):
        text = base64.b64encode(gzip.compress(filler[:before] + b" " + inner + b" " + filler)).decode()
        assert secret_parts(text) == [text], before


def test_memory_for_text_that_unpacks_to_much_more():
    # The credential is made up for this test.
    text = base64.b64encode(gzip.compress(b"ab cd " * 15_000_000 + b"password=hunter2hunter2")).decode()
    tracemalloc.start()
    try:
        assert secret_parts(text) == [text]
        assert tracemalloc.get_traced_memory()[1] < 80 << 20  # of 90 MB when unpacked
    finally:
        tracemalloc.stop()


def test_token_ids_equal_the_tokenizer_file():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    exact, own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), ByteTokenizer(folder)
    parts = [" ", "  ", "\n", "\t", "Bé", "12", "'s", "'re", "'", "!!", "<|endoftext|>", "日本", "\u00a0", "x", "\x00"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert own.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids
    blanks = " " * 1_000_000 + "x"
    assert own.ids(blanks).tolist() == exact.encode(blanks, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [" ".join(invented(k, k * 7 % 300)) for k in range(60)] + ["", None, "same", "same", " ".join(invented(9, 5000))]
    docs = table(spark, enumerate(texts)).coalesce(1)
    rows = packing.pack_documents(docs, folder, 256, keep_ids=True).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    tokenizer = ByteTokenizer(folder)
    for i, text in enumerate(texts):
        assert b"".join(x for _, x in sorted(pieces[i])) == np.append(tokenizer.ids(text or ""), np.uint32(1)).tobytes()
    assert len(sequences) == -(-sum(r.length for r in rows) // 256)
    packed = packing.pack_documents(table(spark, enumerate(texts)), folder, 256, keep_ids=True)
    for r in packing.padded_sequences(packed, 256).collect():
        assert len(r.ids) == 4 * (r.n_tokens if r.n_tokens & (r.n_tokens - 1) == 0 else 256)


def test_packing_in_small_windows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = table(spark, enumerate(" ".join(invented(k, k * 7 % 300)) for k in range(300)))
    whole = packing.pack_documents(docs, folder, 256)
    rows = packing.pack_documents(docs.repartition(3), folder, 256, window_tokens=5000)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert sorted(rows.select(columns).collect()) == sorted(whole.select(columns).collect())
    places = {}
    for r in rows.collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert len(places) < 1.1 * sum(n for own in places.values() for _, n in own) / 256


def test_closest_fill_equals_trying_everything():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = packing.closest_fill(counts, 50)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= 50)


def test_piece_counts_equal_greedy_splitting():
    rng = random.Random(5)
    for _ in range(60):
        pieces = {tuple(rng.choices(b"abc", k=rng.randrange(1, 5))) for _ in range(12)}
        pieces |= {(*p, token_counts.WORD_END) for p in rng.sample(sorted(pieces), 4)}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(60):
            word = bytes(rng.choices(b"abc", k=rng.randrange(1, 12)))
            left, n = (*word, token_counts.WORD_END), 0
            while left:
                size = next((k for k in range(len(left), 0, -1) if left[:k] in pieces), 0)
                left, n = (left[size:], n + 1) if size else ((), None)
                if n is None:
                    break
            assert counter.count(word) == (n or 1)


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train_language_model(docs)
    rows = language.predict_language(docs, model).where(language.held_out(language.F.col("row.doc_id"))).collect()
    assert np.mean([r["row"]["lang"] == r.lang_pred for r in rows]) > 0.97
    odd = {r["row"]["doc_id"]: r.lang_pred for r in language.predict_language(table(spark, [(1, None), (2, " 12 !"), (3, "the")]), model).collect()}
    assert odd[1] == odd[2] == "und" and odd[3] in model.languages


def test_every_language_is_learned(spark):
    # The languages are made up for this test: each has its own words.
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghij", k=2)) + "".join(chr(97 + int(c)) for c in f"{lang:03}") for _ in range(20))

    rows = [(8 * lang + k, text(lang, 8 * lang + k), f"l{lang:03}") for lang in range(230) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert len(model.languages) == 230
    found = language.predict_language(docs, model).collect()
    assert np.mean([r["row"]["lang"] == r.lang_pred for r in found]) > 0.97


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels)
    scored = quality.score_quality(docs, model).select("row.doc_id", "score").join(labels, "doc_id")
    rows = scored.where(quality.held_out(quality.F.col("doc_id"))).collect()
    assert np.mean([(r.score >= quality.ACCEPTED) == (r.quality == 1) for r in rows]) > 0.95
    odd = quality.score_quality(table(spark, [(1, None), (2, ""), (3, "x" * 3_000_000)]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_all_documents_are_kept_without_labels_to_learn_from(spark):
    docs = table(spark, [(i, f"text {i}") for i in range(20)])
    held_out = docs.where(quality.held_out(quality.F.col("doc_id"))).selectExpr("doc_id", "1 as quality")
    assert held_out.count() > 0
    for labels in (held_out.limit(0), held_out, docs.selectExpr("doc_id", "cast(null as int) as quality")):
        assert quality.keep_good_documents(docs, docs, labels).count() == 20


def test_digest_of_equal_text_keys():
    assert near_duplicates._text_key(b"a", 1) == hashlib.md5(b"a").digest()
    assert near_duplicates._text_key(None, 1) != near_duplicates._text_key(None, 2)
