"""Hand-built rows for the decisions that are easy to get wrong: validation order, arrival
order, JSON corner cases, integer text, cells, ranking ties and empty input.

All rows here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from forumlens.functions import integer_text, normalize_title, tokens, url_host
from forumlens.operators import cells as cell_ops
from forumlens.operators import messages as msg
from forumlens.operators import reports
from forumlens.operators import submissions as sub
from forumlens.schemas import CELL_SCHEMA, LISTING_SCHEMA, MESSAGE_SCHEMA, TRACKED_SCHEMA


def _post(id_, username="ann", community="data", score="1", text="x", **extra):
    rec = {"id": id_, "title": "t", "text": text, "url": "https://example.com/" + str(id_),
           "community": community, "username": username, "timeStamp": "1700000000000", "score": score}
    rec.update(extra)
    return json.dumps({k: v for k, v in rec.items() if v is not None})


def _log(spark, values):
    rows = [("", v, "forum.posts", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_upsert_keeps_last_valid_version_in_arrival_order(spark):
    values = [
        _post("a", score="10"),
        _post("b", score="7", text=""),          # an empty body is valid
        _post("a", score="17"),
        _post("a", score="7", text="y"),          # the score falls, and this row still wins
        _post("c", username="Ann", community="web", score="007"),
        _post("d", username="bo", community="web", score=None),   # stored as the text 'null'
        _post("b", score="99", text=None),        # rejected: seq 1 survives
        _post(None, username="bo", community="web"),
        _post("", username="bo", community="web"),
    ]
    log = _log(spark, values)
    table = {r.id: r for r in msg.latest_posts(log).collect()}
    assert sorted(table) == ["a", "b", "c", "d"]
    assert (table["a"].score, table["a"].text) == ("7", "y")
    assert (table["b"].score, table["b"].text) == ("7", "")
    assert table["d"].score == "null"
    posts = msg.latest_posts(log)
    assert reports.count_posts(posts).first().post_count == 4
    assert [tuple(r) for r in reports.top_authors(posts).collect()] == [("ann", 2), ("Ann", 1), ("bo", 1)]
    assert [tuple(r) for r in reports.top_communities(posts).collect()] == [("data", 2), ("web", 2)]
    assert [tuple(r) for r in reports.most_common_scores(posts).collect()] == [("7", 2), ("007", 1), ("null", 1)]
    typed = {r.rowkey: r.score for r in cell_ops.typed_posts(posts).collect()}
    assert typed == {"a": 7, "b": 7, "c": 7, "d": None}


def test_batches_and_replays_do_not_change_the_table(spark):
    values = [_post("a", score=str(i)) for i in range(6)] + [_post("b", score="1")]
    log = _log(spark, values)
    whole = {tuple(r) for r in msg.latest_posts(log).collect()}
    accepted = msg.accepted_posts(msg.validated_log(log))
    parts = [accepted.where(F.col("offset") >= 4), accepted.where(F.col("offset") < 4), accepted]
    versions = None
    for p in parts:  # applied out of order and with a replay
        v = msg.latest_versions(p)
        versions = v if versions is None else versions.unionByName(v)
    from forumlens.operators.common import latest_by
    merged = latest_by(versions, "id", ["seq", "seq_partition"], ["title", "text", "url", "community",
                                                                  "username", "timeStamp", "score"])
    assert {tuple(r) for r in merged.select("id", "title", "text", "url", "community", "username",
                                            "timeStamp", "score").collect()} == whole


@pytest.mark.parametrize("value,reason", [
    (None, "unparsable"), ("", "unparsable"), ("   ", "unparsable"), ('{"id":"a",', "unparsable"),
    ('[{"id":"a"}]', "unparsable"), ("null", "unparsable"), ('"text"', "unparsable"),
    ('{"id":"a"} junk', "unparsable"), ("{'id':'a'}", "unparsable"),
    ("{}", "missing_id"), ('{"id":""}', "missing_id"), ('{"title":"t"}', "missing_id"),
    ('{"id":"a","title":"t"}', "missing_field"),
    (_post("a", timeStamp=None), "missing_field"), (_post("a", title=None), "missing_field"),
    (_post("a"), None), (_post("a", score=None), None),
])
def test_rejection_reasons(spark, value, reason):
    got = msg.validated_log(_log(spark, [value])).select("accepted", "reject_reason", "score").first()
    assert got.reject_reason == reason
    assert got.accepted == (reason is None)
    assert (got.score is None) == (reason is not None)


def test_decoding_rules(spark):
    values = ['{"id":"a","score":12}', '{"id":"a","z":1}', '{"id":"a","timestamp":"5"}',
              '{"id":"a","id":"b"}', '{"id":"\\u003cb\\u003e \\u0026 \\u0027"}', '{}', '']
    out = msg.decode_posts(_log(spark, values)).orderBy("offset").collect()
    assert out[0].score == "12"
    assert out[1].id == "a" and not out[1].corrupt
    assert out[2].timeStamp is None
    assert out[3].id == "b"
    assert out[4].id == "<b> & '"
    assert out[5].id is None and not out[5].corrupt
    assert out[6].id is None and not out[6].corrupt


def test_integer_text(spark):
    cases = {"12": 12, "-3": -3, "+4": 4, "007": 7, "12.7": 12, "": None, "null": None, "abc": None,
             "1e3": None, "2147483648": None, " 12": None, "12 ": None, "12\n": None, "12.": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", integer_text(F.col("s"), "int").alias("v")).collect()}
    assert got == cases
    big = spark.createDataFrame([("2147483648",)], "s string").select(integer_text(F.col("s"), "bigint")).first()[0]
    assert big == 2147483648


def test_text_functions(spark):
    df = spark.createDataFrame([("HTTPS://Forum.Example:443/c/x?q#f", "  Hello,\tWörld!\n 2x ", "Ünïcode  ÉTÉ 😀 ok")],
                               "u string, t string, w string")
    r = df.select(url_host(F.col("u")).alias("h"), normalize_title(F.col("t")).alias("n"),
                  tokens(F.col("w")).alias("k")).first()
    assert r.h == "forum.example"
    assert r.n == "hello, wörld! 2x"
    assert r.k == ["ünïcode", "été", "ok"]
    none = spark.createDataFrame([("no-scheme",), ("https:///path",), (None,)], "u string")
    assert [x[0] for x in none.select(url_host(F.col("u"))).collect()] == [None, None, None]


def test_cells_newest_version_and_unknown_cells(spark):
    rows = [
        ("k1", "post-info", "title", "old", 1), ("k1", "post-info", "title", "new", 2),
        ("k1", "post-info", "title", "new", 2),                 # exact repeat
        ("k1", "general-info", "score", "5", 3), ("k1", "general-info", "score", "9", 3),  # tie: greater text
        ("k1", "general-info", "time_stamp", "1", 1),            # unknown cell
        ("k2", "general-info", "title", "x", 1),                 # only unknown cells
    ]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    posts = {r.id: r for r in cell_ops.cells_to_posts(cells).collect()}
    assert sorted(posts) == ["k1", "k2"]
    assert posts["k1"].title == "new" and posts["k1"].score == "9" and posts["k1"].timeStamp is None
    assert posts["k2"].title is None
    audit = {r.rowkey: tuple(r)[1:] for r in cell_ops.cell_integrity(cells).collect()}
    assert audit["k1"] == (5, 1, 1)
    assert audit["k2"] == (7, 1, 0)


def test_cells_round_trip(spark):
    log = _log(spark, [_post("a"), _post("b", score=None)])
    posts = msg.latest_posts(log)
    cells = cell_ops.posts_to_cells(posts)
    assert cells.count() == 14
    back = cell_ops.cells_to_posts(cells.withColumn("version", F.lit(1)))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, posts.collect()))


def test_top_page_ranking_allow_list_and_ties(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, f"p{i:02d}", "x", "", "u", "Data", "a", t, 5) for i in range(60)]   # one score, 60 posts
    rows += [(1, t, "z1", "x", "", "u", "data", "a", t, 9), (1, t, "z2", "x", "", "u", "DATA", "a", t, 100)]
    rows += [(1, t, "z2", "x", "", "u", "DATA", "a", t, 100)]                         # exact repeat
    rows += [(1, t, "q1", "x", "", "u", "other", "a", t, 1000)]                       # not allow-listed
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    tracked = spark.createDataFrame([("DATA", 50, t), ("data", 50, t)], TRACKED_SCHEMA)
    top = sub.top_posts_per_listing(listings, tracked).orderBy("rank").collect()
    assert len(top) == 50
    assert [r.id for r in top[:2]] == ["z2", "z1"]
    assert [r.id for r in top[2:]] == [f"p{i:02d}" for i in range(48)]
    assert {r.community for r in top} == {"Data", "data", "DATA"}
    kept = sub.filter_communities(listings, tracked).count()
    assert kept == 63


def test_reports_on_empty_table(spark):
    empty = msg.latest_posts(_log(spark, []).where("false"))
    assert reports.count_posts(empty).first().post_count == 0
    assert reports.top_authors(empty).count() == 0
    assert [r.report for r in reports.post_reports(empty).collect()] == ["post_count"]


def test_twelve_communities_keep_the_first_ten(spark):
    log = _log(spark, [_post(f"p{i}", community=f"c{i:02d}") for i in range(1, 13)])
    got = [r.community for r in reports.top_communities(msg.latest_posts(log)).collect()]
    assert got == [f"c{i:02d}" for i in range(1, 11)]


def test_learning_jobs_survive_an_empty_training_set(spark):
    from forumlens.operators import learn
    # only held-out ids (ending in 0-6), so nothing is left to train on
    log = _log(spark, [_post(f"p{i}", score=str(i)) for i in range(7)] * 3)
    posts = msg.latest_posts(log)
    assert all(r.predicted is None for r in learn.community_classifier(posts).collect())
    accepted = msg.accepted_posts(msg.validated_log(log))
    assert learn.rising_post_prediction(accepted).count() >= 0


def test_author_changes_lists_real_names_in_first_seen_order(spark):
    from forumlens.operators import history
    log = _log(spark, [_post("a", username="ann"), _post("a", username="[deleted]"),
                       _post("a", username="bo"), _post("a", username="ann"),
                       _post("b", username="cy"), _post("b", username="[deleted]")])
    rows = history.author_changes(msg.accepted_posts(msg.validated_log(log))).collect()
    assert [(r.id, r.authors, r.named_versions) for r in rows] == [("a", ["ann", "bo"], 3)]


def test_position_order_is_offset_then_partition(spark):
    rows = [("", _post("a", score="1"), "forum.posts", 0, 5, None),
            ("", _post("a", score="2"), "forum.posts", 1, 5, None),   # same offset, greater partition wins
            ("", _post("b", score="3"), "forum.posts", 1, 4, None),
            ("", _post("b", score="4"), "forum.posts", 0, 6, None),   # greater offset wins
            ("", _post("b", score="4"), "forum.posts", 0, 6, None),   # a repeated read of one position
            ("", _post("c", score="9"), "forum.audit", 0, 99, None)]  # another topic is ignored
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    table = {r.id: r.score for r in msg.latest_posts(log).collect()}
    assert table == {"a": "2", "b": "4"}
    assert msg.validated_log(log).count() == 4


def test_broker_records_become_log_rows(spark):
    from forumlens.sources.message_log import _kafka_columns
    # made-up broker record whose value starts with a byte that is not UTF-8
    records = spark.createDataFrame(
        [(bytearray(b""), bytearray(b"\xff" + _post("a").encode()), "forum.posts", 3, 7, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    row = _kafka_columns(records).first()
    assert (row.key, row.topic, row.partition, row.offset) == ("", "forum.posts", 3, 7)
    assert row.value.endswith(_post("a")) and row.value[0] == "�"
