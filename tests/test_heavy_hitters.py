"""Approximate top-k against exact counts: the error bounds of the summary must hold."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from clickflow.operators.heavy_hitters import approx_top_k

ORIGIN = dt.datetime(2024, 1, 1)


def test_bounds_hold_with_a_hot_key_and_a_flat_tail(spark):
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        key = 7 if rng.random() < 0.2 else rng.choice([3, 5, 9]) if rng.random() < 0.2 else rng.randint(100, 900)
        rows.append((key, ORIGIN + dt.timedelta(seconds=rng.randint(0, 3 * 3600))))
    df = spark.createDataFrame(rows, "item long, ts timestamp").repartition(4)
    eps, k = 0.02, 3
    got = approx_top_k(df, "item", "ts", "1 hour", "5 minutes", k, epsilon=eps).collect()
    by_window = {}
    for item, ts in rows:
        pane = int((ts - ORIGIN).total_seconds()) // 300
        for end in range(pane + 1, pane + 13):
            by_window.setdefault(end, Counter())[item] += 1
    reported = {}
    for r in got:
        end = int((r.window_end - ORIGIN).total_seconds()) // 300
        reported.setdefault(end, {})[r.item] = r.cnt
    assert set(reported) == set(by_window)
    for end, counts in by_window.items():
        n = sum(counts.values())
        e = eps * n
        ordered = sorted(counts.values(), reverse=True)
        kth = ordered[min(k, len(ordered)) - 1]
        mine = reported[end]
        assert len(mine) == min(k, len(counts))
        for item, cnt in mine.items():
            assert abs(cnt - counts[item]) <= e
            assert counts[item] >= kth - 2 * e
        for item, c in counts.items():
            if c > kth + 2 * e:
                assert item in mine
