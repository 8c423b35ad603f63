"""Sliding counts and rankings on random rows built here."""

from __future__ import annotations

import datetime as dt
import random

from clickflow.operators.windows import sliding_count, top_n, top_n_of_many

ORIGIN = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def test_short_windows_are_counted_without_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), ORIGIN + dt.timedelta(seconds=rng.randrange(-20_000, 20_000))) for _ in range(300)]
    events = spark.createDataFrame([*rows, (1, None)], "item long, ts timestamp")
    counts = sliding_count(events, "ts", "1 hour", "5 minutes", ["item"])
    expected = sliding_count(events, "ts", "1 hour", "5 minutes", ["item"], method="native")
    assert sorted(map(str, counts.collect())) == sorted(map(str, expected.collect()))
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()


def test_best_of_many_keys_equal_a_full_ranking(spark):
    rng = random.Random(5)
    rows = [(group, key, rng.choice([1, 1, 1, 2, 3])) for group, size in enumerate([3, 40, 3_000]) for key in [None, *range(-5, size)]]
    counts = spark.createDataFrame(rows, "window_end long, item long, cnt long")
    found, expected = top_n_of_many(counts, "window_end", "item", 5), top_n(counts, ["window_end"], "item", 5)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
