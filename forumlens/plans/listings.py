"""Jobs over landed listing snapshots, the allow-list and raw API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import links as link_ops
from forumlens.operators import listings as listing_ops
from forumlens.operators import stories as story_ops
from forumlens.operators import submissions as sub
from forumlens.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_communities")


def filter_tracked_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows of allow-listed communities, names matched without regard to case."""
    return sub.filter_communities(_listings(spark, data_dir), _tracked(spark, data_dir))


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row as the eight-string post record."""
    return sub.normalize_submissions(_listings(spark, data_dir))


def encode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row's post record as the JSON message text the collector sends."""
    return sub.encode_posts(sub.normalize_submissions(_listings(spark, data_dir))).select("poll_id", "id", "value")


def top_posts_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and allow-listed community, the top page of posts ranked by score."""
    top = sub.top_posts_per_listing(_listings(spark, data_dir), _tracked(spark, data_dir), columns=["score"])
    return top.select("poll_id", F.col("listing").alias("community"), "rank", "id", "score")


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked community and poll, posts entering, leaving and staying in the top page."""
    top = top_posts_per_community(spark, data_dir)
    return listing_ops.listing_churn(top)


def time_in_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, how long it stayed in its community's top page."""
    return listing_ops.time_in_top(top_posts_per_community(spark, data_dir))


def incomplete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls where a tracked community's listing came back short of a page or missing."""
    return listing_ops.incomplete_polls(_listings(spark, data_dir), _tracked(spark, data_dir))


def repost_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized titles used by more than one post."""
    return listing_ops.repost_titles(_listings(spark, data_dir))


def crosspost_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crossposting post, the original post its links lead to."""
    return link_ops.crosspost_roots(link_ops.post_links(_listings(spark, data_dir)))


def community_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of communities over the crosspost link graph."""
    listings = _listings(spark, data_dir)
    nodes, edges = link_ops.community_link_graph(listings, link_ops.post_links(listings))
    return link_ops.link_rank(nodes, edges)


def story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories carried by several posts, with the original post and how widely each one spread."""
    return story_ops.story_spread(_listings(spark, data_dir))


def decode_raw_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw API payloads mapped to post records, with payloads lacking a member rejected."""
    return sub.decode_raw_submissions(read_table(spark, data_dir, "api_payloads"))
