"""Stored tables that live on: publication by name, revisions, repair, erasure, replays, imports."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from forumlens.operators import archive, quarantine, repair
from forumlens.operators import messages as msg
from forumlens.operators.erasure import erase_from_table
from forumlens.operators.revisions import post_revisions, posts_as_of
from forumlens.operators.stories import story_spread
from forumlens.plans import history, history_sql, listings, listings_sql, post_sql, streams, streams_sql, upkeep, upkeep_sql
from forumlens.schemas import MESSAGE_SCHEMA, PAYLOAD_SCHEMA, POST_FIELDS, POST_TOPIC
from forumlens.sources import live_table, message_log, post_table
from forumlens.streaming import ingest, trending
from forumlens.streaming.runner import run_to_end
from tests.conftest import assert_matches_sql, assert_same_rows, data_root
from tests.test_streams import _split_log

CASES = [
    (upkeep.live_typed_table, post_sql.TYPED_POSTS_SQL),
    (upkeep.erase_deleted_authors, upkeep_sql.ERASE_DELETED_AUTHORS_SQL),
    (upkeep.quarantine_replay, upkeep_sql.QUARANTINE_REPLAY_SQL),
    (upkeep.import_api_archive, upkeep_sql.IMPORT_API_ARCHIVE_SQL),
    (history.post_revisions, history_sql.POST_REVISIONS_SQL),
    (streams.trending_posts, streams_sql.TRENDING_POSTS_SQL),
    (listings.story_spread, listings_sql.STORY_SPREAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, job.__name__)


# Made-up messages of the tests below.
def _log(spark, rows):
    """Post messages from (offset, id, changed fields); repeated offsets are repeated reads."""
    def message(offset, post, fields):
        record = {"id": post, "title": "t", "text": "x", "url": "u", "community": "c", "username": "ann",
                  "timeStamp": "1", "score": "1", **fields}
        value = json.dumps({k: v for k, v in record.items() if v is not None})
        return ("", value, POST_TOPIC, 0, offset, dt.datetime(2026, 3, 1, 12))
    return spark.createDataFrame([message(*r) for r in rows], MESSAGE_SCHEMA)


def _accepted(log):
    return msg.accepted_posts(msg.validate_posts(msg.decode_posts(log)))


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_revisions_give_the_table_at_any_position(spark, mid_dir, block):
    log = _log(spark, [(0, "a", {}), (1, "a", {}), (1, "a", {}), (2, "b", {"score": None}), (3, "a", {"score": "2"}),
                       (5, "a", {"title": None}), (6, "a", {"score": "1"}), (7, "a", {"score": "1"})])
    revisions = post_revisions(_accepted(log), block).persist()
    rows = {(r.id, r.revision): (r.score, r.from_offset, r.to_offset) for r in revisions.collect()}
    assert rows == {("a", 1): ("1", 0, 3), ("a", 2): ("2", 3, 6), ("a", 3): ("1", 6, None), ("b", 1): ("null", 2, None)}
    for offset in range(8):
        expected = msg.latest_posts(log.where(F.col("offset") <= offset))
        assert_same_rows(posts_as_of(revisions, offset, 0).collect(), expected.collect(), f"as of {offset}")


def test_live_table_survives_compaction_between_batches(spark, mid_dir, tmp_path):
    folder = _split_log(mid_dir, 3)
    later = [f"part-{i:03d}.parquet" for i in (1, 2)]
    for file in later:
        os.rename(f"{folder}/{file}", f"{tmp_path}/{file}")
    live_table.create_live_table(spark, "live_posts_test", f"{tmp_path}/posts")
    try:
        with pytest.raises(Exception, match="ALREADY_EXISTS"):
            live_table.create_live_table(spark, "live_posts_test", f"{tmp_path}/posts")
        assert spark.table("live_posts_test").count() == 0

        def run():
            stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
            run_to_end(ingest.ingest_live_table(stream, "live_posts_test", f"{tmp_path}/q", f"{tmp_path}/cp",
                                                available_now=True))

        def one_row_per_id():
            ids = spark.table("live_posts_test").select("rowkey")
            return ids.count() == ids.distinct().count() > 0

        run()
        assert one_row_per_id()
        os.rename(f"{tmp_path}/{later[0]}", f"{folder}/{later[0]}")
        run()
        batches = []
        # A batch that lands while the history is copied must reach the new folder as well.
        os.rename(f"{tmp_path}/{later[1]}", f"{folder}/{later[1]}")

        def compact_while_ingesting(versions, _):
            if not os.path.exists(f"{tmp_path}/posts/ran"):
                os.mkdir(f"{tmp_path}/posts/ran")
                run()
            return post_table.current_versions(versions)

        live_table.rewrite(spark, "live_posts_test", f"{tmp_path}/compacted", compact_while_ingesting)
        assert_matches_sql(spark.table("live_posts_test"), post_sql.TYPED_POSTS_SQL, mid_dir, "after compaction")
        live_table.compact(spark, "live_posts_test", f"{tmp_path}/again")
        assert live_table.read_history(spark, "live_posts_test").count() == spark.table("live_posts_test").count()
        assert one_row_per_id()
    finally:
        spark.sql("DROP VIEW live_posts_test")


def test_trending_board_is_the_same_for_any_split(spark, mid_dir, tmp_path):
    folder = _split_log(mid_dir, 4)
    # The first messages arrive last, and one file is read twice.
    os.utime(f"{folder}/part-000.parquet", (1_700_000_100, 1_700_000_100))
    os.link(f"{folder}/part-002.parquet", f"{folder}/part-009.parquet")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    for _ in range(2):
        run_to_end(trending.trending_posts(stream, f"{tmp_path}/board", f"{tmp_path}/cp", available_now=True))
    assert_matches_sql(trending.current_board(spark, f"{tmp_path}/board"), streams_sql.TRENDING_POSTS_SQL, mid_dir, "board")


def test_a_board_that_becomes_empty_is_replaced(spark, tmp_path):
    scores = [("one", 1, "5"), ("two", 2, "9"), ("three", 0, "20")]
    for name, offset, score in scores:
        _log(spark, [(offset, "a", {"score": score})]).coalesce(1).write.parquet(f"{tmp_path}/log/{name}")
        stream = message_log.read_post_stream(spark, f"{tmp_path}/log/*")
        run_to_end(trending.trending_posts(stream, f"{tmp_path}/board", f"{tmp_path}/cp", available_now=True))
        board = trending.current_board(spark, f"{tmp_path}/board").collect()
        assert [r.gain for r in board] == ([4] if name == "two" else [])


def test_repair_writes_what_is_missing_or_outdated(spark, tmp_path):
    log = _log(spark, [(0, "same", {}), (1, "old", {}), (2, "gone", {}), (3, "new", {}), (4, "old", {"score": "2", "title": "T"}),
                       (4, "old", {"score": "2", "title": "T"}), (5, "same", {}), (6, "bad", {"title": None})])
    table = f"{tmp_path}/posts"
    post_table.ensure_post_table(spark, table)
    held = _log(spark, [(0, "same", {}), (1, "old", {}), (9, "new", {"score": "7"})])
    post_table.append_versions(msg.latest_versions(_accepted(held)), table)
    found = repair.repair_posts(spark, log, table, f"{tmp_path}/report").collect()
    assert sorted(map(tuple, found)) == [("gone", "missing", 7, None, 2), ("old", "stale", 2, 1, 4)]
    assert repair.repair_posts(spark, log, table, f"{tmp_path}/report2").count() == 0
    scores = {r.id: (r.title, r.score) for r in post_table.scan_posts(spark, table).collect()}
    assert scores == {"same": ("t", "1"), "old": ("T", "2"), "gone": ("t", "1"), "new": ("t", "7")}


def test_repair_reads_log_and_table_once(spark, tmp_path):
    table = f"{tmp_path}/posts"
    post_table.ensure_post_table(spark, table)
    _log(spark, [(0, "a", {}), (1, "a", {"score": "2"}), (1, "a", {"score": "2"}), (2, None, {}), (3, "", {})]).write.parquet(f"{tmp_path}/log")
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/log")
    # Made up for the test: a message without a position, which can't be compared with others.
    lost = _log(spark, [(4, "b", {})]).withColumn("offset", F.lit(None).cast("long"))
    found = repair.find_outdated(log, post_table.read_versions(spark, table))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert [(r.id, r.score, r.seq, r.problem) for r in found.collect()] == [("a", "2", 1, "missing")]
    assert repair.find_outdated(lost, post_table.read_versions(spark, table)).count() == 0
    assert repair.find_outdated(log.limit(0), post_table.read_versions(spark, table)).count() == 0


def test_stories_match_union_find_with_a_common_title(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [(f"p{i:04d}", " Breaking  News" if i % 2 else f"own {i}", "http://x/", "A" if i % 3 else "b") for i in range(400)]
    link = "https://forum.example/c/A/comments/{}/"
    # A chain of links hangs on the common title, and two posts link to each other.
    rows += [(f"q{i:04d}", "", link.format(f"q{i + 1:04d}" if i < 59 else "p0001"), "c") for i in range(60)]
    rows += [("r1", "R", link.format("r2"), "d"), ("r2", "S", link.format("r1"), "D"), ("alone", "T", link.format("alone"), "e")]
    posts = spark.createDataFrame([(i, t, u, c, day + dt.timedelta(minutes=n % 50)) for n, (i, t, u, c) in enumerate(rows)],
                                  "id string, title string, url string, community string, created timestamp")
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for i, title, url, _ in rows:
        key = " ".join(title.lower().split())
        if key:
            parent[root(i)] = root(first.setdefault(key, i))
        target = url.split("/comments/")[-1].rstrip("/")
        if target in parent:
            parent[root(i)] = root(target)
    sizes = {}
    for i in parent:
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    found = story_spread(posts.unionByName(posts.limit(50))).collect()
    assert sorted(r.posts for r in found) == sorted(n for n in sizes.values() if n > 1) == [2, 260]
    assert {r.posts: r.communities for r in found} == {2: 1, 260: 3}


def test_no_stored_file_keeps_an_erased_name(spark, tmp_path):
    log = _log(spark, [(0, "a", {"username": "eve"}), (1, "a", {"username": "[deleted]"}), (2, "a", {"username": "eve"}),
                       (3, "b", {"username": "eve"}), (3, "b", {"username": "eve"}), (4, "c", {"username": "[deleted] "})])
    live_table.create_live_table(spark, "erased_posts_test", f"{tmp_path}/posts")
    try:
        ingest.ingest_batch(log, "erased_posts_test", f"{tmp_path}/q", 0, append=live_table.append_versions, every_version=True)
        for run in ("erased", "again"):
            erase_from_table(spark, "erased_posts_test", f"{tmp_path}/{run}")
            stored = spark.read.parquet(f"{tmp_path}/{run}").select("seq", "username").collect()
            assert sorted(map(tuple, stored)) == [(0, "[deleted]"), (1, "[deleted]"), (2, "[deleted]"), (3, "eve"), (4, "[deleted] ")]
        assert {r.rowkey: r.username for r in spark.table("erased_posts_test").collect()} == {"a": "[deleted]", "b": "eve", "c": "[deleted] "}
    finally:
        spark.sql("DROP VIEW erased_posts_test")


def test_quarantine_replay_recovers_once(spark, tmp_path):
    renamed = {"timeStamp": None, "timestamp": "5"}
    log = _log(spark, [(0, "a", {}), (1, "a", renamed), (2, "b", {"score": "2"}), (0, "b", renamed), (3, "c", {"title": None})])
    log = log.withColumn("partition", F.when(F.col("value").contains('"id": "b"') & (F.col("offset") == 0), 1).otherwise(0))
    table, q, outcomes = f"{tmp_path}/posts", f"{tmp_path}/q", f"{tmp_path}/outcomes"
    post_table.ensure_post_table(spark, table)
    ingest.ingest_batch(log, table, q, 0)
    assert quarantine.open_quarantine(spark, q, outcomes).count() == 3
    for _ in range(2):
        quarantine.replay_quarantine(spark, q, outcomes, table, {"timeStamp": "timestamp"})
        posts = {r.id: (r.timeStamp, r.score) for r in post_table.scan_posts(spark, table).collect()}
        assert posts == {"a": ("5", "1"), "b": ("1", "2")}
        assert [(r.offset, r.reject_reason) for r in quarantine.open_quarantine(spark, q, outcomes).collect()] == [(3, "missing_field")]
        assert post_table.read_versions(spark, table).where("written_by IS NOT NULL").count() == 2


def test_archive_import_takes_the_latest_fetch_in_any_order(spark, tmp_path):
    def payload(**fields):
        return json.dumps({"id": "a", "title": "t", "selftext": "", "url": "u", "community": "c", "author": "x",
                           "created_utc": 1.5, "score": 3, **fields})
    rows = [(1, payload(score=9)), (3, payload(score=1)), (3, payload(score=2)), (4, payload(title=None)), (5, "{"), (5, payload(id=""))]
    rows = [(dt.datetime(2026, 3, d), "C", p) for d, p in rows]
    for name, order in (("forth", rows), ("back", rows[::-1])):
        table = f"{tmp_path}/{name}"
        post_table.ensure_post_table(spark, table)
        for row in [*order, order[0]]:
            archive.import_payloads(spark.createDataFrame([row], PAYLOAD_SCHEMA), table, f"{table}-q")
        assert [(r.id, r.score, r.timeStamp) for r in post_table.scan_posts(spark, table).collect()] == [("a", "2", "1500")]
        reasons = {r.reject_reason for r in spark.read.parquet(f"{table}-q").collect()}
        assert reasons == {"missing_field", "unparsable", "missing_id"}


def test_one_lag_row_per_batch(spark, mid_dir, tmp_path):
    folder = _split_log(mid_dir, 3)
    os.rename(f"{folder}/part-002.parquet", f"{tmp_path}/part-002.parquet")

    def run():
        stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
        run_to_end(ingest.ingest_post_stream(stream, f"{tmp_path}/posts", f"{tmp_path}/q", f"{tmp_path}/cp",
                                             available_now=True, lag_path=f"{tmp_path}/lags"))
    run()
    os.rename(f"{tmp_path}/part-002.parquet", f"{folder}/part-002.parquet")
    run()
    lags = {r.batch_id: r for r in ingest.batch_lags(spark, f"{tmp_path}/lags").collect()}
    assert sorted(lags) == [0, 1, 2]
    for i, row in lags.items():
        part = spark.read.parquet(f"{folder}/part-{i:03d}.parquet").where(F.col("topic") == POST_TOPIC)
        n, oldest, newest = part.agg(F.count(F.lit(1)), F.min("log_time"), F.max("log_time")).first()
        assert (row.messages, row.oldest_log_time, row.newest_log_time) == (n, oldest, newest)
        assert row.lag_seconds > 0 and row.spread_seconds == (newest - oldest).total_seconds()


def test_ingestion_does_not_shuffle_raw_messages(spark, mid_dir, tmp_path):
    """Only rejected messages, which are few, may be compared with each other as a whole."""
    plans = []
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{mid_dir}/post_messages.parquet")

    def keep_plan(versions, table, name):
        plans.append(versions._jdf.queryExecution().optimizedPlan().toString())
    ingest.ingest_batch(log, "unused", f"{tmp_path}/q", 0, append=keep_plan)
    assert "Aggregate [id" in plans[0] and plans[0].count("Aggregate") == 1


def test_ingestion_keeps_raw_text_of_rejected_messages_only(spark, tmp_path):
    """Accepted messages would be in memory twice, as text and decoded."""
    rest = {f: "x" for f in POST_FIELDS[1:]}

    # Made up for the test: what isn't a post field makes the messages long.  The last one is rejected and read twice.
    values = [json.dumps({"id": str(i), **rest, "more": random.Random(i).randbytes(5_000).hex()}) for i in range(100)]
    rows = [(None, v, POST_TOPIC, 0, i, None) for i, v in enumerate(values)] + [("k", "no json", POST_TOPIC, 0, 100, None)] * 2
    sizes = []

    def measure(versions, table, name):
        assert versions.count() == 100
        sizes.append(sum(kept.memSize() + kept.diskSize() for kept in spark._jsc.sc().getRDDStorageInfo()))
    before = sum(kept.memSize() + kept.diskSize() for kept in spark._jsc.sc().getRDDStorageInfo())
    ingest.ingest_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), "unused", f"{tmp_path}/q", 0, append=measure)
    assert sizes[0] - before < 100_000 < sum(map(len, values))
    assert [(r.key, r.value, r.offset) for r in spark.read.parquet(f"{tmp_path}/q").collect()] == [("k", "no json", 100)]
