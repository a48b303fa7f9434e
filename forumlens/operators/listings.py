"""Reports over listing snapshots: churn of the top page, time in the top, gaps, reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import normalize_title
from forumlens.operators.submissions import allow_list


def listing_churn(top: DataFrame) -> DataFrame:
    """Per community and poll: ids that entered, left or stayed in the top page since the
    community's previous poll (the greatest smaller poll with rows).

    ``top`` has (community, poll_id, id).  The previous poll comes from the small table of
    (community, poll) pairs; ids are matched by an equi-join on (community, poll, id).
    """
    sizes = top.groupBy("community", "poll_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("community").orderBy("poll_id")
    prev = sizes.select("community", "poll_id", "n",
                        F.lag("poll_id").over(w).alias("prev_poll"), F.lag("n").over(w).alias("prev_n"))
    cur = top.join(prev.select("community", "poll_id", "prev_poll"), ["community", "poll_id"])
    earlier = top.select("community", F.col("poll_id").alias("prev_poll"), "id")
    stayed = (cur.join(earlier, ["community", "prev_poll", "id"])
              .groupBy("community", "poll_id").agg(F.count(F.lit(1)).alias("stayed")))
    out = prev.where(F.col("prev_poll").isNotNull()).join(stayed, ["community", "poll_id"], "left") \
        .withColumn("stayed", F.coalesce("stayed", F.lit(0)).cast("bigint"))
    return out.select("community", "poll_id",
                      (F.col("n") - F.col("stayed")).alias("entered"),
                      (F.col("prev_n") - F.col("stayed")).alias("left"),
                      "stayed")


def time_in_top(top: DataFrame) -> DataFrame:
    """Per community and id: polls in the top page, first and last poll, best rank."""
    return top.groupBy("community", "id").agg(
        F.count(F.lit(1)).alias("polls"), F.min("poll_id").alias("first_poll"),
        F.max("poll_id").alias("last_poll"), F.min("rank").alias("best_rank"))


def incomplete_polls(listings: DataFrame, tracked: DataFrame) -> DataFrame:
    """(poll, tracked community) pairs whose listing held fewer distinct ids than a page.

    Every poll is checked against every allow-listed community, so a community missing
    from a poll appears with ``listed`` 0.  The allow-list is attached to each poll as one
    array, since the result names every community that a poll lacks.
    """
    allowed = allow_list(tracked).select(F.col("community_key").alias("community"), F.col("page_size").cast("int"))
    names = allowed.agg(F.collect_list(F.struct("community", "page_size"))).scalar()
    expected = listings.select("poll_id").distinct().select("poll_id", names.alias("names")).select("poll_id", F.inline("names"))
    listed = (listings.select("poll_id", F.upper("community").alias("community"), "id")
              .join(allowed.select("community"), "community", "left_semi")
              .groupBy("poll_id", "community").agg(F.countDistinct("id").alias("listed")))
    out = expected.join(listed, ["poll_id", "community"], "left") \
        .withColumn("listed", F.coalesce("listed", F.lit(0)).cast("bigint"))
    return out.where(F.col("listed") < F.col("page_size")).select("poll_id", "community", "listed")


def repost_titles(listings: DataFrame) -> DataFrame:
    """Normalized titles shared by at least two distinct posts, with how many communities.

    Each id uses its greatest title; communities are the distinct upper-cased communities
    among the rows of the ids sharing the title.
    """
    per_id = listings.groupBy("id").agg(F.max("title").alias("title"))
    titled = per_id.select("id", normalize_title(F.col("title")).alias("title_norm"))
    comms = listings.select("id", F.upper("community").alias("c")).distinct()
    posts = titled.groupBy("title_norm").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= 2)
    shared = (titled.join(posts.select("title_norm"), "title_norm")
              .join(comms, "id")
              .groupBy("title_norm").agg(F.countDistinct("c").alias("communities")))
    return posts.join(shared, "title_norm").select("title_norm", "posts", "communities")
