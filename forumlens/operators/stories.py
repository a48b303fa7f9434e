"""Stories: posts connected by equal titles or by links from one to the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import normalize_title
from forumlens.operators.components import connected_components
from forumlens.operators.links import post_links


def story_links(listings: DataFrame) -> DataFrame:
    """(a, b): posts that carry the same story directly.

    Posts with one title (each id's greatest, normalized, not empty) are all linked to the least id
    among them, so a title posted n times gives n links, not n squared.
    """
    titles = (listings.groupBy("id").agg(F.max("title").alias("title"))
              .select("id", normalize_title(F.col("title")).alias("title")).where(F.col("title") != ""))
    first = titles.groupBy("title").agg(F.min("id").alias("b"))
    reposts = titles.join(first, "title").where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b")
    return reposts.unionByName(post_links(listings).select(F.col("id").alias("a"), F.col("target").alias("b")))


def story_spread(listings: DataFrame) -> DataFrame:
    """Per story of at least two posts: the post created first, and how far the story spread."""
    members = connected_components(story_links(listings)).withColumnRenamed("node", "id")
    created = listings.groupBy("id").agg(F.min("created").alias("created"))
    stories = (members.join(created, "id").groupBy("component")
               .agg(F.min(F.struct("created", "id")).alias("first"), F.count(F.lit(1)).alias("posts")))
    communities = (members.join(listings.select("id", F.upper("community").alias("community")).distinct(), "id")
                   .select("component", "community").distinct()
                   .groupBy("component").agg(F.count(F.lit(1)).alias("communities")))
    return stories.join(communities, "component").select(
        F.col("first.id").alias("original_id"), F.col("first.created").alias("first_created"), "posts", "communities")
