"""The table behind charts of posting activity: every subtotal by community, day and kind of post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import crosspost_target
from forumlens.functions.time import epoch_ms_to_date

DIMENSIONS = ["community", "day", "kind"]
COLUMNS = ["grouped_by", *DIMENSIONS, "posts", "authors", "median_score"]

# Epoch milliseconds of the years 1 to 9999, which every reader of dates knows.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def post_dimensions(typed: DataFrame) -> DataFrame:
    """Community in upper case, UTC day of creation and kind of each typed post, with author and score.

    A post is of kind 'self' if its url is its own page on the forum, 'crosspost' if it is the page of
    another post, else 'link'.
    """
    target = crosspost_target(F.col("url"))
    return typed.select(
        F.upper("community").alias("community"),
        F.when(F.col("timestamp").between(FIRST_MS, LAST_MS), epoch_ms_to_date(F.col("timestamp"))).alias("day"),
        F.when(target == F.col("rowkey"), "self").when(target.isNotNull(), "crosspost").otherwise("link").alias("kind"),
        "username", "score")


def post_dashboard(typed: DataFrame) -> DataFrame:
    """Posts, distinct authors ('[deleted]' aside) and median score for each subset of the dimensions.

    ``grouped_by`` names the subset, '' for the grand total; dimensions outside it are NULL.  Posts
    are counted by dimensions, author and score first, so the subtotals start from few rows, and the
    median from one row per score.
    """
    # Read for posts and medians, and for authors.
    counts = (post_dimensions(typed).groupBy(*DIMENSIONS, "username", "score")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("grouped_by")
    scores = (counts.groupBy(*DIMENSIONS, "score").agg(F.sum("n").alias("n")).cube(*DIMENSIONS)
              .agg(names, F.sum("n").alias("posts"), F.percentile("score", F.lit(0.5), F.col("n")).alias("median_score"),
                   F.lit(0).cast("bigint").alias("authors")))
    authors = (counts.where(F.col("username") != "[deleted]").select(*DIMENSIONS, "username").distinct()
               .cube(*DIMENSIONS).agg(names, F.count_distinct("username").alias("authors")))
    both = scores.unionByName(authors, allowMissingColumns=True)
    return (both.groupBy("grouped_by", *DIMENSIONS)
            .agg(F.max("posts").alias("posts"), F.max("authors").alias("authors"), F.max("median_score").alias("median_score"))
            .where(F.col("posts").isNotNull()).select(*COLUMNS))
