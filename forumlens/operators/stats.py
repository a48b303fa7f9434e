"""Descriptive reports over stored posts: activity, timing, links, bodies and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import url_host
from forumlens.functions.time import epoch_ms_to_date, epoch_ms_to_hour
from forumlens.operators.common import ranked_within

PLACEHOLDER_BODIES = ["[removed]", "[deleted]"]

#: Communities of one set that a task pairs with the rest of it.
MEMBERS_AT_ONCE = 200


def author_activity_by_community(posts: DataFrame, k: int = 3) -> DataFrame:
    """Per community, the ``k`` authors with the most stored posts (ties by name)."""
    counts = posts.groupBy("community", "username").agg(F.count(F.lit(1)).alias("post_count"))
    top = ranked_within(counts, ["community"], [F.col("post_count").desc(), F.col("username").asc_nulls_last()], k)
    return top.select("community", "rank", "username", "post_count")


def community_daily_posts(typed: DataFrame) -> DataFrame:
    """Stored posts per community and UTC day of creation."""
    return (typed.where(F.col("timestamp").isNotNull())
            .groupBy("community", epoch_ms_to_date(F.col("timestamp")).alias("created_date"))
            .agg(F.count(F.lit(1)).alias("posts")))


def hourly_posting_pattern(typed: DataFrame) -> DataFrame:
    """Stored posts per community and UTC hour of day of creation."""
    return (typed.where(F.col("timestamp").isNotNull())
            .groupBy("community", epoch_ms_to_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts")))


def link_domain_counts(posts: DataFrame) -> DataFrame:
    """Stored posts per linked host; NULL collects urls without a host."""
    return posts.groupBy(url_host(F.col("url")).alias("host")).agg(F.count(F.lit(1)).alias("posts"))


def text_length_stats(posts: DataFrame) -> DataFrame:
    """Per community: posts, empty and placeholder bodies, mean and max body length."""
    chars = F.char_length(F.coalesce(F.col("text"), F.lit("")))
    return posts.groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("text") == "", 1)).alias("empty_text"),
        F.count(F.when(F.col("text").isin(PLACEHOLDER_BODIES), 1)).alias("placeholder_text"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("int").alias("max_chars"))


def score_bucket(score):
    return (F.when(score.isNull(), "null").when(score < 0, "<0").when(score == 0, "0")
            .when(score < 10, "1-9").when(score < 100, "10-99").when(score < 1000, "100-999")
            .otherwise("1000+"))


def score_histogram(typed: DataFrame) -> DataFrame:
    """Per community, stored posts per score range."""
    return (typed.groupBy("community", score_bucket(F.col("score")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("posts")))


def new_authors_per_day(typed: DataFrame) -> DataFrame:
    """Number of authors whose earliest stored post was created on each UTC day."""
    first = (typed.where(F.col("timestamp").isNotNull())
             .groupBy("username").agg(F.min("timestamp").alias("first_ms")))
    return (first.groupBy(epoch_ms_to_date(F.col("first_ms")).alias("first_date"))
            .agg(F.count(F.lit(1)).alias("new_authors")))


def top_posts_by_score(typed: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the ``k`` posts with the highest numeric score (ties by rowkey)."""
    scored = typed.where(F.col("score").isNotNull())
    top = ranked_within(scored, ["community"], [F.col("score").desc(), F.col("rowkey").asc()], k)
    return top.select("community", "rank", F.col("rowkey").alias("id"), "score", "title")


def community_score_summary(typed: DataFrame) -> DataFrame:
    """Per community: posts, posts with a numeric score, and total/mean/min/max score."""
    out = typed.groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("score").alias("scored"),
        F.sum(F.col("score").cast("bigint")).alias("total_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))
    return out.select("community", "posts", "scored", "total_score",
                      (F.col("total_score") / F.col("scored")).alias("avg_score"), "min_score", "max_score")


def author_community_overlap(posts: DataFrame) -> DataFrame:
    """Pairs of communities (a < b) with the number of author names they share.

    Authors with the same set of communities (bots and deleted accounts are often in all
    of them) are counted together first, so each distinct set is expanded into pairs once.
    A set of very many communities is expanded by many tasks, each for some of its members.
    """
    memberships = posts.where(F.col("username").isNotNull() & F.col("community").isNotNull()) \
        .select("username", "community").distinct()
    sets = (memberships.groupBy("username")
            .agg(F.array_sort(F.collect_list("community")).alias("communities"))
            .where(F.size("communities") > 1)
            .groupBy("communities").agg(F.count(F.lit(1)).alias("authors")))
    starts = F.sequence(F.lit(0), F.size("communities") - 1, F.lit(MEMBERS_AT_ONCE))
    parts = sets.select("communities", "authors", F.explode(starts).alias("start")).repartition("communities", "start")
    a = parts.select("communities", "authors", "start",
                     F.posexplode(F.slice("communities", F.col("start") + 1, F.lit(MEMBERS_AT_ONCE))).alias("i", "community_a"))
    pairs = a.select("authors", "community_a",
                     F.explode(F.slice("communities", F.col("start") + F.col("i") + 2, F.size("communities"))).alias("community_b"))
    return pairs.groupBy("community_a", "community_b").agg(F.sum("authors").alias("shared_authors"))
