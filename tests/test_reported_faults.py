"""Inputs that once gave wrong results; all rows are made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from forumlens.functions.json import is_json_object_text
from forumlens.functions.text import url_host
from forumlens.functions.time import epoch_ms_to_date
from forumlens.operators.terms import community_keywords_tfidf
from forumlens.sources.post_store import recreate_typed_table


def test_host_follows_the_first_scheme(spark):
    row = spark.range(1).select(url_host(F.lit("https://web.archive.org/web/2020/http://example.com/x")).alias("h")).first()
    assert row["h"] == "web.archive.org"


def test_far_timestamps_have_no_date(spark):
    row = spark.range(1).select(epoch_ms_to_date(F.lit(999_999_999_999_999_999)).alias("d")).first()
    assert row["d"] is None


def test_communities_without_words_count_as_documents(spark):
    posts = spark.createDataFrame([("a", "x", None), ("b", "y", None), ("c", "!", None)], "community string, title string, text string")
    scores = {r["term"]: r["tfidf"] for r in community_keywords_tfidf(posts).collect()}
    assert round(scores["x"], 4) == 1.0986


def test_typed_table_replaces_a_plain_table(spark):
    cells = os.path.join(tempfile.mkdtemp(), "cells")
    os.makedirs(cells)
    spark.sql("CREATE TABLE IF NOT EXISTS replaced_posts (x INT) USING parquet")
    assert recreate_typed_table(spark, "replaced_posts", cells).count() == 0
    assert recreate_typed_table(spark, "replaced_posts", cells).count() == 0
    spark.sql("DROP VIEW replaced_posts")
    spark.sql("DROP TABLE replaced_posts_cells")


def test_only_one_complete_object_is_json(spark):
    good = ['{"id":"a"}', ' {"id":"a","x":{"y":[1]}} ', "{}"]
    bad = ['{"id":"a"},"x":1', '{"id":"a"},"end":1}junk', '{"id":"a"}]', '{"id":"a"},"x":[1]',
           '{"id":"a"}{"id":"b"}', '{"id":"a"}}', '{"id":NaN}', '{"id":"a"', "[1]", "5", '{"id":"a"} x', '"{}"']
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select("v", is_json_object_text(F.col("v")).alias("ok")).collect()
    assert {r["v"] for r in rows if r["ok"]} == set(good)
