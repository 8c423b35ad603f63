"""keyed_scan against plain Python over random rows, with buckets small enough to split keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickflow.operators.scan import Neighbor, Running, keyed_scan


def test_keyed_scan_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        key = rng.choice(["a", "b", None, "hot", "hot", "hot"])
        rows.append((seq, key, rng.randint(0, 60), rng.choice([None, rng.randint(-5, 9)])))
    df = spark.createDataFrame(rows, "seq long, k string, t long, v long")
    out = keyed_scan(
        df,
        ["k"],
        order=[F.col("t"), F.col("seq")],
        bucket=F.floor(F.col("t") / 7),
        running=[
            Running("s", "sum", F.col("v")),
            Running("mx", "max", F.col("v"), inclusive=False),
            Running("mn", "min", F.col("v")),
            Running("last", "last", F.col("v")),
        ],
        neighbors=[Neighbor("p", "prev", F.col("v")), Neighbor("n", "next", F.col("seq"))],
    ).collect()
    got = {r.seq: (r.s, r.mx, r.mn, r.last, r.p, r.n) for r in out}
    assert len(got) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(items):
            upto = [x[3] for x in items[: i + 1] if x[3] is not None]
            before = [x[3] for x in items[:i] if x[3] is not None]
            expect = (
                sum(upto),
                max(before) if before else None,
                min(upto) if upto else None,
                upto[-1] if upto else None,
                items[i - 1][3] if i > 0 else None,
                items[i + 1][0] if i + 1 < len(items) else None,
            )
            assert got[r[0]] == expect, (r, got[r[0]], expect)


def test_range_counts_match_brute_force(spark):
    from collections import Counter

    from clickflow.operators.windows import range_counts

    rng = random.Random(31)
    rows = []
    for _ in range(500):
        lo = rng.randint(-20, 200)
        rows.append((rng.choice(["a", None, "b", "hot", "hot"]), lo, lo + rng.choice([-1, 0, 3, 11, 119]), rng.randint(1, 4)))
    df = spark.createDataFrame(rows, "k string, lo long, hi long, w long")
    got = {(r.k, r.point): r.cnt for r in range_counts(
        df, ["k"], F.col("lo"), F.col("hi"), weight=F.col("w"), bucket_points=16
    ).collect()}
    expect = Counter()
    for k, lo, hi, w in rows:
        for p in range(lo, hi + 1):
            expect[(k, p)] += w
    assert got == {key: v for key, v in expect.items() if v > 0}
