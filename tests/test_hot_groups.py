"""Groups that hold much of the data are spread over tasks and still give every pair; rows are made up."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from forumlens.operators import common, stats, terms


def test_posts_of_one_title_are_paired_in_blocks(spark):
    titles = {f"p{k}": "The same old story again and again" for k in range(40)}
    titles |= {f"q{k}": "The same old story again and again !" for k in range(5)}
    titles |= {f"r{k}": "the same old story again and again and again once" for k in range(7)}
    titles |= {"s1": "something else entirely here", "s2": None, "s3": "?!"}
    posts = spark.createDataFrame(list(titles.items()), "id string, title string")

    def shingles(title):
        words = "".join(c if c.isalnum() else " " for c in (title or "").lower()).split()
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)}

    sets = {i: shingles(t) for i, t in titles.items() if shingles(t)}
    for threshold in (0.5, 0.8):
        expected = {}
        for a, b in combinations(sorted(sets), 2):
            share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if share >= threshold:
                expected[a, b] = share
        for block in (6, 1_000):
            rows = terms.near_duplicate_pairs(posts, threshold, block).collect()
            assert len(rows) == len(expected)
            assert {(r["id_a"], r["id_b"]): r["jaccard"] for r in rows} == expected


def test_author_in_very_many_communities(spark):
    names = [f"c{k:04}" for k in range(450)]
    rows = [("bot", c) for c in names] + [("ann", "c0000"), ("ann", "c0449"), ("bob", "c0001"), (None, "c0002")]
    got = stats.author_community_overlap(spark.createDataFrame(rows, "username string, community string"))
    assert got.count() == 450 * 449 // 2
    assert got.where("community_a >= community_b").isEmpty()
    assert {tuple(r) for r in got.where("shared_authors > 1").collect()} == {("c0000", "c0449", 2)}


def test_only_sides_of_few_rows_and_bytes_are_broadcast(spark):
    def hinted(df, **limits):
        return "broadcast" in common.broadcast_if_small(df, **limits)._jdf.queryExecution().logical().toString().lower()

    rows = spark.range(10).select("id", F.repeat(F.lit("x"), 1_000).alias("odd.name"))
    assert hinted(rows) and hinted(rows.limit(0))
    assert not hinted(rows, limit=9) and not hinted(rows, byte_limit=9_000)
