"""Jobs for a log and a table that keep growing: topic copies, archiving, search, charts, recommendations."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forumlens.operators import messages as msg
from forumlens.operators import search
from forumlens.operators.dashboard import post_dashboard
from forumlens.operators.recommend import recommend_communities
from forumlens.plans import stats, stats_sql, upkeep, upkeep_sql
from forumlens.schemas import MESSAGE_SCHEMA, POST_TOPIC, TYPED_POST_SCHEMA
from forumlens.sources import post_archive, topic_copy
from forumlens.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows, data_root

CASES = [
    (upkeep.archive_old_posts, upkeep_sql.ARCHIVE_OLD_POSTS_SQL),
    (stats.search_posts, stats_sql.SEARCH_POSTS_SQL),
    (stats.post_dashboard, stats_sql.POST_DASHBOARD_SQL),
    (stats.recommend_communities, stats_sql.RECOMMEND_COMMUNITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_copy_keeps_every_message_and_the_order_of_each_post(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    log = read_table(spark, data_dir, "post_messages")
    rows = upkeep.repartition_topic(spark, data_dir).collect()
    old = msg.distinct_positions(msg.decode_posts(msg.topic_messages(log)))
    assert_same_rows([(r.partition, r.offset, r.key, r.value, r.log_time) for r in rows],
                     old.select("partition", "offset", "id", "value", "log_time").collect())
    parts, keys = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r.new_partition].append(r.new_offset)
        if r.key is not None:
            keys[r.key].append(r)
    assert set(parts) <= set(range(12))
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in parts.values())
    for of_key in keys.values():
        assert len({r.new_partition for r in of_key}) == 1
        of_key.sort(key=lambda r: (r.offset, r.partition))
        assert [r.new_offset for r in of_key] == sorted(r.new_offset for r in of_key)
    if len(keys) >= 500:
        for part, offsets in parts.items():
            most = max(len(of_key) for of_key in keys.values() if of_key[0].new_partition == part)
            assert len(offsets) <= 2 * len(rows) / 12 + most


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_topic_copy_holds_the_same_posts_whatever_the_block(spark, small_dir, block):
    log = read_table(spark, small_dir, "post_messages")
    copy = topic_copy.repartitioned(log, 5, "copy", offsets_at_once=block)
    assert_same_rows(msg.latest_posts(copy, ["copy"]).collect(), msg.latest_posts(log).collect())
    ends = copy.groupBy("partition").agg(F.count(F.lit(1)), F.count_distinct("offset"), F.max("offset") + 1).collect()
    assert len(ends) == 5 and all(r[1] == r[2] == r[3] for r in ends)


# Made-up messages: (offset, id, day of March, title).
def _accepted(spark, rows):
    def message(offset, post, day, title):
        value = json.dumps({"id": post, "title": title, "text": "x", "url": "u", "community": "c", "username": "ann",
                            "timeStamp": "1", "score": "1"})
        return ("", value, POST_TOPIC, 0, offset, dt.datetime(2026, 3, day))
    return msg.accepted_posts(msg.validate_posts(msg.decode_posts(
        spark.createDataFrame([message(*r) for r in rows], MESSAGE_SCHEMA))))


def _titles(posts):
    return {r.id: r.title for r in posts.collect()}


def test_posts_return_from_the_archive_when_seen_again(spark, tmp_path):
    def take(*rows):
        return post_archive.archive_old_posts(_accepted(spark, rows), "archive_test", str(tmp_path))
    try:
        take((0, "a", 1, "a0"), (1, "b", 2, "b1"), (5, "c", 9, "c5"))
        assert _titles(post_archive.archived_posts(spark, "archive_test")) == {"a": "a0", "b": "b1"}
        take((6, "a", 9, "a6"), (4, "b", 1, "late and older"), (3, "d", 1, "d3"))
        assert _titles(post_archive.archived_posts(spark, "archive_test")) == {"b": "late and older", "d": "d3"}
        assert _titles(post_archive.live_posts(spark, "archive_test")) == {"a": "a6", "c": "c5"}
        before = spark.table("archive_test").collect()
        take()
        assert_same_rows(spark.table("archive_test").collect(), before)
        assert {r.id: r.last_seen.day for r in before} == {"a": 9, "b": 2, "c": 9, "d": 1}
    finally:
        spark.sql("DROP VIEW IF EXISTS archive_test")


def test_archive_is_the_same_for_any_split_and_after_a_stopped_run(spark, small_dir, tmp_path, monkeypatch):
    log = msg.accepted_posts(msg.validate_posts(msg.decode_posts(msg.topic_messages(
        read_table(spark, small_dir, "post_messages"))))).persist()
    monkeypatch.setattr(post_archive, "FOLDERS_AT_MOST", 2)
    publish = post_archive._publish
    try:
        for part in (2, 0, 3, 1):
            messages = log.where(F.floor(F.col("offset") / 100) % 4 == part)
            if part == 3:
                def stop(*_):
                    raise RuntimeError("stopped")
                before = spark.table("split_archive_test").collect()
                monkeypatch.setattr(post_archive, "_publish", stop)
                with pytest.raises(RuntimeError):
                    post_archive.archive_old_posts(messages, "split_archive_test", str(tmp_path))
                monkeypatch.setattr(post_archive, "_publish", publish)
                assert_same_rows(spark.table("split_archive_test").collect(), before)
            post_archive.archive_old_posts(messages, "split_archive_test", str(tmp_path))
        assert_matches_sql(spark.table("split_archive_test"), upkeep_sql.ARCHIVE_OLD_POSTS_SQL, small_dir)
        live, old = (read(spark, "split_archive_test").select("id") for read in (post_archive.live_posts, post_archive.archived_posts))
        assert live.count() and old.count() and not live.intersect(old).count()
    finally:
        log.unpersist()
        spark.sql("DROP VIEW IF EXISTS split_archive_test")


def test_search_reads_only_the_folders_of_its_words(spark, tmp_path):
    posts = spark.createDataFrame([("a", "Red fox", "the fox"), ("b", "red", None), ("c", "", ""), ("d", "blue", "sky")],
                                  "id string, title string, text string")
    search.write_search_index(posts, f"{tmp_path}/index")
    searches = spark.createDataFrame([("one", "FOX red"), ("none", "..."), ("unknown", "green")], "search string, text string")
    found = search.search_posts(spark, f"{tmp_path}/index", searches)
    assert [(r.search, r["rank"], r.id) for r in found.orderBy("rank").collect()] == [("one", 1, "a"), ("one", 2, "b")]
    words = 7 / 4
    assert found.where("id = 'b'").first().score == round(
        math.log(1 + 2.5 / 2.5) * 2.2 / (1 + 0.3 + 0.9 / words), 6)
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().toString()


def test_empty_tables_give_no_rows(spark, tmp_path):
    assert post_dashboard(spark.createDataFrame([], TYPED_POST_SCHEMA)).count() == 0
    posts = spark.createDataFrame([], "id string, title string, text string, community string, username string")
    assert recommend_communities(posts).count() == 0
    search.write_search_index(posts, f"{tmp_path}/index")
    searches = spark.createDataFrame([("one", "fox")], "search string, text string")
    assert search.search_posts(spark, f"{tmp_path}/index", searches).count() == 0


def test_dashboard_tells_missing_days_from_subtotals(spark):
    page = "https://forum.example/c/x/comments/{}/t"
    rows = [("p", "t", 3, "", page.format("p"), "ann", "x", 0), ("q", "t", 4, "", page.format("p"), "[deleted]", "X", None),
            ("r", "t", None, "", "https://else.example/", "ann", "x", 10**18)]
    found = post_dashboard(spark.createDataFrame(rows, TYPED_POST_SCHEMA)).collect()
    assert Counter(r.grouped_by for r in found) == {
        "": 1, "community": 1, "day": 2, "kind": 3, "community,day": 2, "community,kind": 3, "day,kind": 3, "community,day,kind": 3}
    total = next(r for r in found if r.grouped_by == "")
    assert (total.posts, total.authors, total.median_score) == (3, 1, 3.5)
    assert {r.day: r.posts for r in found if r.grouped_by == "day"} == {dt.date(1970, 1, 1): 1, None: 2}
