"""Streaming jobs: final results against DuckDB, split into batches, restarted and replayed."""

import json
import os
import shutil
import tempfile

import duckdb
import pytest

from forumlens.operators import messages as msg
from forumlens.operators.reports import post_reports
from forumlens.plans import listings_sql, post_sql, streams, streams_sql
from forumlens.sources import message_log, post_table
from forumlens.streaming import feeds, heavy_hitters, ingest
from forumlens.streaming.runner import run_to_end
from tests.conftest import assert_matches_sql, assert_same_rows, duck

CASES = [
    (streams.read_post_stream, streams_sql.READ_POST_STREAM_SQL),
    (streams.read_listing_snapshots, streams_sql.READ_LISTING_SNAPSHOTS_SQL),
    (streams.ingest_post_stream, streams_sql.INGEST_POST_STREAM_SQL),
    (streams.post_reports, streams_sql.LIVE_POST_REPORTS_SQL),
    (streams.live_post_reports, streams_sql.LIVE_POST_REPORTS_SQL),
    (streams.upsert_posts, streams_sql.INGEST_POST_STREAM_SQL),
    (streams.rebuild_post_table, streams_sql.REBUILD_POST_TABLE_SQL),
    (streams.compact_post_table, streams_sql.REBUILD_POST_TABLE_SQL),
    (streams.new_posts_feed, streams_sql.NEW_POSTS_FEED_SQL),
    (streams.score_change_feed, streams_sql.SCORE_CHANGE_FEED_SQL),
    (streams.message_rate_per_hour, streams_sql.MESSAGE_RATE_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), sql, mid_dir, job.__name__)


def _split_log(data_dir: str, parts: int) -> str:
    """Copy the stored log into ``parts`` files by offset range, landed one after another."""
    folder = tempfile.mkdtemp(prefix="log-split-")
    con = duckdb.connect()
    src = f"{data_dir}/post_messages.parquet"
    lo, hi = con.execute(f"SELECT min(\"offset\"), max(\"offset\") FROM '{src}'").fetchone()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        con.execute(f"""COPY (SELECT * FROM '{src}' WHERE "offset" >= {lo + i * step} AND "offset" < {lo + (i + 1) * step})
                        TO '{folder}/part-{i:03d}.parquet' (FORMAT parquet)""")
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_ingest_is_independent_of_batches_and_restarts(spark, mid_dir):
    folder = _split_log(mid_dir, 5)
    work = tempfile.mkdtemp(prefix="ingest-")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        run_to_end(ingest.live_post_reports(stream, f"{work}/posts", f"{work}/q", f"{work}/reports",
                                            f"{work}/cp", available_now=True))
    table = post_table.scan_posts(spark, f"{work}/posts")
    assert_matches_sql(table, post_sql.LATEST_POSTS_SQL, mid_dir, "multi-batch ingest")
    reports = spark.read.parquet(f"{work}/reports")
    assert reports.select("batch_id").distinct().count() == 5
    # every batch's reports equal the reports over the log up to that batch
    for b in range(5):
        got = reports.where(f"batch_id = {b}").drop("batch_id")
        log_upto = spark.read.parquet(*[f"{folder}/part-{i:03d}.parquet" for i in range(b + 1)])
        expected = post_reports(msg.latest_posts(log_upto))
        assert_same_rows(got.collect(), expected.collect(), f"reports after batch {b + 1}")
    # replaying the last batch recomputes the same counts
    before = spark.read.parquet(f"{work}/reports/_counts/batch=4").collect()
    ingest.report_batch(spark.read.parquet(f"{folder}/part-004.parquet"), 4, f"{work}/posts", f"{work}/q",
                        f"{work}/reports", f"{work}/cp")
    again = spark.read.parquet(f"{work}/reports/_counts/batch=4").collect()
    assert_same_rows(again, before, "replayed counts")
    # a replayed batch changes nothing
    ingest.ingest_batch(spark.read.parquet(f"{folder}/part-001.parquet"), f"{work}/posts", f"{work}/q", 1)
    assert_matches_sql(post_table.scan_posts(spark, f"{work}/posts"), post_sql.LATEST_POSTS_SQL, mid_dir, "replay")


def test_messages_read_again_in_a_later_batch_count_once(spark, mid_dir):
    folder = _split_log(mid_dir, 2)
    for k in (2, 3):  # the whole log once more, file by file
        shutil.copy(f"{folder}/part-{k - 2:03d}.parquet", f"{folder}/part-{k:03d}.parquet")
        os.utime(f"{folder}/part-{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    work = tempfile.mkdtemp(prefix="again-")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    run_to_end(ingest.live_post_reports(stream, f"{work}/posts", f"{work}/q", f"{work}/reports", f"{work}/cp",
                                        available_now=True))
    expected = post_reports(msg.latest_posts(spark.read.parquet(folder))).collect()
    reports = spark.read.parquet(f"{work}/reports")
    for b in (1, 2, 3):
        assert_same_rows(reports.where(f"batch_id = {b}").drop("batch_id").collect(), expected, f"batch {b}")


def test_feeds_over_several_batches(spark, mid_dir):
    folder = _split_log(mid_dir, 4)
    work = tempfile.mkdtemp(prefix="feeds-")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    for _ in range(2):
        run_to_end(feeds.new_posts_feed(stream, f"{work}/new", f"{work}/cp1", available_now=True))
        run_to_end(feeds.score_change_feed(stream, f"{work}/chg", f"{work}/cp2", available_now=True))
    assert_matches_sql(spark.read.schema(feeds.NEW_POST_SCHEMA).parquet(f"{work}/new").select(*feeds.NEW_POST_SCHEMA.names),
                       streams_sql.NEW_POSTS_FEED_SQL, mid_dir, "new posts")
    assert_matches_sql(feeds.score_changes(spark, f"{work}/chg"),
                       streams_sql.SCORE_CHANGE_FEED_SQL, mid_dir, "score changes")


def test_feeds_are_right_whatever_arrives_late_or_twice(spark, mid_dir):
    folder = _split_log(mid_dir, 4)
    for at, k in enumerate((2, 0, 3, 1)):  # messages of one post arrive out of order
        os.utime(f"{folder}/part-{k:03d}.parquet", (1_700_000_100 + at, 1_700_000_100 + at))
    shutil.copy(f"{folder}/part-002.parquet", f"{folder}/part-009.parquet")  # and some once more
    work = tempfile.mkdtemp(prefix="late-")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    whole_log = message_log.read_log_stream(spark, folder, max_files_per_trigger=1)
    run_to_end(feeds.score_change_feed(stream, f"{work}/chg", f"{work}/cp1", available_now=True))
    run_to_end(feeds.message_rate_per_hour(whole_log, f"{work}/rate", f"{work}/cp2", available_now=True))
    run_to_end(heavy_hitters.approx_top_authors_stream(stream, f"{work}/s", f"{work}/cp3", available_now=True))
    assert_matches_sql(feeds.score_changes(spark, f"{work}/chg"), streams_sql.SCORE_CHANGE_FEED_SQL, mid_dir, "changes")
    assert_matches_sql(feeds.current_rates(spark, f"{work}/rate"), streams_sql.MESSAGE_RATE_PER_HOUR_SQL, mid_dir, "rates")
    counts = {r.username: r.messages for r in heavy_hitters.heavy_hitters(spark, f"{work}/s").collect()}
    exact = dict(duck(mid_dir).execute(post_sql.with_posts("SELECT username, count(*) FROM acc GROUP BY 1")).fetchall())
    assert counts and all(exact[name] == n for name, n in counts.items())


def test_heavy_hitters_meet_their_bounds(spark, mid_dir):
    folder = _split_log(mid_dir, 3)
    work = tempfile.mkdtemp(prefix="hh-")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    # a tiny summary forces evictions, so the error bound is really exercised
    capacity = 150
    run_to_end(heavy_hitters.approx_top_authors_stream(stream, f"{work}/s", f"{work}/cp", capacity=capacity,
                                                       available_now=True))
    got = {r.username: r.messages for r in heavy_hitters.heavy_hitters(spark, f"{work}/s", capacity=capacity).collect()}
    exact = dict(duck(mid_dir).execute(post_sql.with_posts("SELECT username, count(*) FROM acc GROUP BY 1")).fetchall())
    total = sum(exact.values())
    eps = total / (capacity + 1)
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.01 * total - eps
        assert exact[name] - eps <= est <= exact[name]


def test_heavy_hitters_do_not_start_over_without_their_summary(spark, mid_dir):
    folder = _split_log(mid_dir, 2)
    work = tempfile.mkdtemp(prefix="hh-lost-")
    os.rename(f"{folder}/part-001.parquet", f"{work}/later.parquet")
    stream = message_log.read_post_stream(spark, folder, max_files_per_trigger=1)
    run_to_end(heavy_hitters.approx_top_authors_stream(stream, f"{work}/s", f"{work}/cp", available_now=True))
    os.rename(f"{work}/later.parquet", f"{folder}/part-001.parquet")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_to_end(heavy_hitters.approx_top_authors_stream(stream, f"{work}/elsewhere", f"{work}/cp", available_now=True))


def test_publish_writes_one_message_per_listing_row(spark, mid_dir):
    log = streams.publish_posts(spark, mid_dir)
    rows = log.collect()
    n = duck(mid_dir).execute("SELECT count(*) FROM listings").fetchone()[0]
    assert len(rows) == n
    assert len({(r.partition, r.offset) for r in rows}) == n
    assert all(r.key == "" and r.topic == "forum.posts" for r in rows)
    records = duck(mid_dir).execute(listings_sql.NORMALIZE_SUBMISSIONS_SQL).fetchall()
    fields = ["id", "title", "text", "url", "community", "username", "timeStamp", "score"]
    expected = sorted(json.dumps({f: v for f, v in zip(fields, r[1:]) if v is not None}, sort_keys=True)
                      for r in records)
    assert sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rows) == expected


def test_collector_sends_the_top_pages(spark, mid_dir):
    sent = streams.collect_top_posts(spark, mid_dir).collect()
    top = duck(mid_dir).execute("WITH " + listings_sql._ALLOWED.rstrip().rstrip(",")
                                + " SELECT poll_id, id FROM top").fetchall()
    assert sorted((r.poll_id, r.id) for r in sent) == sorted(top)
    assert all(r.key == "" and json.loads(r.value)["id"] == r.id for r in sent)


ODD_CASES = [
    (streams.ingest_post_stream, streams_sql.INGEST_POST_STREAM_SQL),
    (streams.new_posts_feed, streams_sql.NEW_POSTS_FEED_SQL),
    (streams.score_change_feed, streams_sql.SCORE_CHANGE_FEED_SQL),
    (streams.message_rate_per_hour, streams_sql.MESSAGE_RATE_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_stream_job_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd, job.__name__)
