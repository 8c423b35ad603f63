"""Recommendations against a plain Python version, and daily loads that may be cut or repeated anywhere."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickflow.plans.recommendations import item_recommendations, views_before_last_day
from clickflow.sources.tables import SCHEMAS
from clickflow.streaming.daily import add_to_days, behavior_daily_load, read_days

from conftest import assert_same_rows, spark_rows

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def recommend(views, n):
    """Score every unseen item of every user."""
    category, seen = {}, defaultdict(set)
    for user, item, cat in views:
        seen[user].add(item)
        if cat is not None:
            category[item] = min(cat, category.get(item, cat))
    viewers = Counter(item for items in seen.values() for item in items)
    total = sum(viewers.values())
    part, own = Counter(), {user: Counter(category.get(i, -1) for i in items) for user, items in seen.items()}
    for item, count in viewers.items():
        part[category.get(item, -1)] += count / total
    same = sum(k * (k - 1) for counts in own.values() for k in counts.values())
    same /= sum(k * (len(seen[user]) - 1) for user, counts in own.items() for k in counts.values())
    taste = max(0, (same - sum(p * p for p in part.values())) / max(1 - same, 1e-6))
    found = {}
    for user, items in seen.items():
        def worth(item):
            kind = category.get(item, -1)
            return viewers[item] * (1 + taste * own[user][kind] / part[kind]) / (1 + taste * len(items))
        found[user] = sorted((-round(worth(item), 9), item) for item in viewers if item not in items)[:n]
    return found, taste


@pytest.mark.parametrize("loyal", [0.0, 0.8])
def test_recommendations_equal_a_full_search(spark, loyal):
    rng, views = random.Random(4), []
    for user in range(40):
        for _ in range(rng.choice([1, 5, 30, 150])):
            item = min(int(rng.expovariate(0.05)), 90)
            if rng.random() < loyal:
                item = item // 5 * 5 + user % 5
            views.append((user, item, None if item % 5 == 4 else item % 5))
    table = spark.createDataFrame(views, "user_id long, item_id long, category_id int")
    expected, taste = recommend(views, 10)
    assert (taste > 0.05) == (loyal > 0)
    found = defaultdict(dict)
    for user, rank, item in item_recommendations(table).collect():
        found[user][rank] = item
    for user, best in expected.items():
        assert sorted(found[user]) == list(range(1, len(best) + 1))
        # Equal worth may come out in another order where floating-point sums differ in the last digit.
        worth = {item: value for value, item in best}
        assert [worth.get(found[user][rank + 1], best[-1][0]) for rank in range(len(best))] == [value for value, _ in best]


def test_recommendations_of_nothing_and_of_everything_seen(spark):
    schema = "user_id long, item_id long, category_id int"
    assert item_recommendations(spark.createDataFrame([], schema)).count() == 0
    few = item_recommendations(spark.createDataFrame([(1, 5, None), (1, 6, 2), (2, 5, None), (2, 5, 1)], schema))
    assert few.collect() == [(2, 1, 6)]  # user 1 has seen all there is


def test_the_last_day_teaches_nothing(spark):
    rows = [(k, 1, k, 1, kind, ORIGIN + dt.timedelta(hours=h)) for k, (h, kind) in enumerate([(1, "pv"), (23, "pv"), (24, "pv"), (47, "pv"), (50, "buy")])]
    assert [r.seq for r in views_before_last_day(spark.createDataFrame(rows, SCHEMAS["behavior_log"])).collect()] == [0, 1]


def actions(n=300):
    """Made-up actions of three days, a third of them delivered again later, some with empty fields."""
    rng, rows = random.Random(9), []
    for seq in range(n):
        again = rng.choice(rows)[1:] if rows and rng.random() < 0.3 else None
        rows.append((seq, *(again or (rng.randint(1, 3), 7, rng.choice([None, 1]), rng.choice(["pv", None]), ORIGIN + dt.timedelta(hours=rng.randint(0, 71))))))
    return rows


def first_of_each(rows):
    first = {}
    for seq, *action in rows:
        first.setdefault(tuple(action), seq)
    return [(ts.date(), seq, *rest, ts.replace(tzinfo=None)) for (*rest, ts), seq in first.items()]


@pytest.mark.parametrize("cuts", [[], [100, 101, 250]])
def test_daily_load_is_the_same_however_it_is_cut(spark, tmp_path, cuts):
    rows, source, work = actions(), str(tmp_path / "source"), str(tmp_path / "work")
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[low:high], SCHEMAS["behavior_log"]).write.mode("append").parquet(source)
        table = behavior_daily_load(spark, source, work, 1000)
    assert_same_rows(spark_rows(table), first_of_each(rows))


def test_a_repeated_run_and_other_days_change_nothing(spark, tmp_path):
    path, rows = str(tmp_path / "days"), actions()
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("day=*/*.parquet")}
    add_to_days(spark.createDataFrame(rows, SCHEMAS["behavior_log"]), path)
    before = files()
    add_to_days(spark.createDataFrame(rows, SCHEMAS["behavior_log"]), path)
    assert files() == before
    late = (1000, 99, 7, None, None, ORIGIN + dt.timedelta(hours=30))
    add_to_days(spark.createDataFrame([late], SCHEMAS["behavior_log"]), path)
    assert {p.parent.name for p in set(files()) - set(before)} == {"day=2024-01-02"}
    assert before.items() <= files().items()
    assert_same_rows(spark_rows(read_days(spark, path)), first_of_each([*rows, late]))
