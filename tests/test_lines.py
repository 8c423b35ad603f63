"""Text-file lines: stable arrival numbers, and a round trip through raw feed lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickflow.sources.feeds import ingest_feed
from clickflow.sources.lines import place_lines, read_feed_files, read_lines
from clickflow.streaming.jobs import access_files_stream


def test_line_ids_follow_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    expected = []
    for name in ("a.txt", "b.txt", "c.txt"):
        lines = [f"{name}-{i}" for i in range(200)]
        expected += lines
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    rows = read_lines(spark, folder).orderBy("line_id").collect()
    assert [r.line for r in rows] == expected
    assert len({r.line_id for r in rows}) == len(rows)


def test_rows_round_trip_through_raw_lines(spark):
    origin = dt.datetime(2024, 1, 1)
    rows = [(i, 7 + i % 3, 300 + i, i % 5, ["pv", "cart", "PV", " pv"][i % 4], origin + dt.timedelta(seconds=i))
            for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp")
    rendered = df.orderBy("seq").select(
        F.concat_ws(",", "user_id", "item_id", "category_id", "behavior", F.unix_seconds("ts").cast("string")).alias("value")
    )
    folder = tempfile.mkdtemp(prefix="feed-") + "/behavior"
    rendered.coalesce(1).write.text(folder)
    good, bad = ingest_feed(read_feed_files(spark, folder, "behavior"), "behavior")
    assert bad.count() == 0
    back = sorted((r.user_id, r.item_id, r.category_id, r.behavior, r.ts) for r in good.collect())
    assert back == sorted(r[1:] for r in rows)
    ids = [r.seq for r in good.orderBy("seq").collect()]
    assert ids == sorted(set(ids))


def test_places_are_the_same_however_files_are_split_and_batched(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    places = {}
    for number in (1, 2, 10):
        lines = [f"192.0.2.{number} - - 06/04/2026:12:00:{k % 60:02} +0000 GET /{number}/{k}" if k % 7 else "" for k in range(300)]
        (source / f"access-{number}.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
        places |= {(number, k + 1): f"/{number}/{k}" for k in range(300) if k % 7}
        if number == 2:
            access_files_stream(spark, str(source), str(tmp_path / "work"))
    found = access_files_stream(spark, str(source), str(tmp_path / "work"))
    assert {(r.file_no, r.line_no): r.url for r in found.collect()} == places
    bad = spark.read.parquet(str(tmp_path / "work" / "quarantine")).select("file_no", "line_no").collect()
    assert sorted(map(tuple, bad)) == [(number, k + 1) for number in (1, 2, 10) for k in range(0, 300, 7)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # several splits a file
    try:
        assert found.count() == access_files_stream(spark, str(source), str(tmp_path / "again"), 3).join(found, ["file_no", "line_no", "url"]).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_get_their_places_without_being_sorted(spark):
    raw = spark.createDataFrame([("log-1", 0, 5, "a"), ("log-1", 0, 6, "b"), ("log-1", 9, 0, "c")], "file string, block long, __mono long, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lines were many
    try:
        placed = place_lines(raw)
        joins = placed._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, placed.collect())) == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]
    assert "BroadcastHashJoin" in joins and "SortMergeJoin" not in joins
