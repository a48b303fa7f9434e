"""Streams read every message of tables that are folders of several files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forumlens.plans import streams, upkeep
from forumlens.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA, POST_TOPIC, TRACKED_SCHEMA
from tests.conftest import assert_same_rows

NOON = dt.datetime(2026, 3, 1, 12)

# (job, columns, expected rows)
CASES = [
    (streams.approx_top_authors_stream, ["username", "messages"], [("ann", 2), ("bob", 1)]),
    (streams.collect_top_posts, ["poll_id", "id"], [(1, "a"), (1, "b"), (1, "c")]),
    (upkeep.ingest_lag_per_batch, ["messages", "spread_seconds"], [(4, 0.0)]),
    (streams.live_post_reports, ["report", "rank", "label", "post_count"], [
        ("post_count", 1, None, 2), ("top_authors", 1, "ann", 1), ("top_authors", 2, "bob", 1),
        ("top_communities", 1, "tea", 2), ("most_common_scores", 1, "1", 1), ("most_common_scores", 2, "3", 1)]),
    (streams.message_rate_per_hour, ["topic", "window_start", "messages"], [(POST_TOPIC, NOON, 4)]),
    (streams.new_posts_feed, ["id", "first_offset"], [("a", 0), ("b", 1)]),
    (upkeep.quarantine_replay, ["id", "offset", "replayed"], [("a", 2, False), ("b", 1, False), ("c", 3, True)]),
    (streams.score_change_feed, ["id", "offset", "previous_score", "score"], [("a", 2, "1", "3")]),
    (streams.trending_posts, ["community", "rank", "id", "gain", "score"], [("TEA", 1, "a", 2, 3)]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Tables of made-up posts, one file a row."""
    def message(offset, post, author, score, time="timeStamp"):
        record = {"id": post, "title": "t", "text": "x", "url": "u", "community": "tea", "username": author, time: "1", "score": score}
        return ("", json.dumps(record), POST_TOPIC, 0, offset, NOON)
    tables = {
        "post_messages": ([message(0, "a", "ann", "1"), message(1, "b", "bob", "1"), message(2, "a", "ann", "3"),
                           message(3, "c", "cy", "1", "timestamp")], MESSAGE_SCHEMA),
        "listings": ([(1, NOON, post, "t", "x", "u", "tea", "ann", NOON, 1) for post in "abc"], LISTING_SCHEMA),
        "tracked_communities": ([("Tea", 50, NOON)], TRACKED_SCHEMA),
    }
    made = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in tables.items():
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{made}/{name}.parquet")
    return made


@pytest.mark.parametrize("job,columns,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_reads_all_files(spark, folder, job, columns, expected):
    assert_same_rows(job(spark, folder).select(*columns).collect(), expected, job.__name__)
