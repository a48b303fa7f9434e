"""The report job: number of stored posts and three top-ten frequency reports.

Reports count stored posts (one row per id), never messages.  Grouping is on exact text:
case, white space and leading zeros matter, NULL is a group, and placeholder authors such
as '[deleted]' count like anyone.  Ties are broken by the label, ascending, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.common import top_n

# Report name -> grouping column of the post table.
REPORT_COLUMNS = {
    "top_authors": "username",
    "top_communities": "community",
    "most_common_scores": "score",
}


def count_posts(posts: DataFrame) -> DataFrame:
    """One row holding ``post_count``, the number of stored posts (0 on an empty table)."""
    return posts.agg(F.count(F.lit(1)).alias("post_count"))


def frequency_top(posts: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of ``column`` with their ``post_count``."""
    counts = posts.groupBy(column).agg(F.count(F.lit(1)).alias("post_count"))
    return top_n(counts, "post_count", column, n)


def top_authors(posts: DataFrame, n: int = 10) -> DataFrame:
    return frequency_top(posts, "username", n)


def top_communities(posts: DataFrame, n: int = 10) -> DataFrame:
    return frequency_top(posts, "community", n)


def most_common_scores(posts: DataFrame, n: int = 10) -> DataFrame:
    return frequency_top(posts, "score", n)


def report_counts(posts: DataFrame) -> DataFrame:
    """(report, label, post_count) for every label of the three reports, plus the total.

    One grouping-sets aggregate over one scan counts posts per author, per community, per
    score text and in total (report 'post_count', label NULL).
    """
    slim = posts.select("username", "community", "score")
    grouped = slim.groupingSets(
        [["username"], ["community"], ["score"], []], "username", "community", "score"
    ).agg(F.count(F.lit(1)).alias("post_count"), F.grouping_id().alias("gid"))
    report = (F.when(F.col("gid") == 3, F.lit("top_authors"))
              .when(F.col("gid") == 5, F.lit("top_communities"))
              .when(F.col("gid") == 6, F.lit("most_common_scores"))
              .otherwise(F.lit("post_count")))
    label = (F.when(F.col("gid") == 3, F.col("username"))
             .when(F.col("gid") == 5, F.col("community"))
             .when(F.col("gid") == 6, F.col("score")))
    return grouped.select(report.alias("report"), label.alias("label"), "post_count")


def label_deltas(posts: DataFrame, sign: int) -> DataFrame:
    """(report, label, delta): ``sign`` for each post under each report, and for the total."""
    entries = F.array(
        F.struct(F.lit("post_count").alias("report"), F.lit(None).cast("string").alias("label")),
        *[F.struct(F.lit(report).alias("report"), F.col(column).alias("label"))
          for report, column in REPORT_COLUMNS.items()])
    return posts.select(F.inline(entries), F.lit(sign).cast("bigint").alias("delta"))


def rank_reports(counts: DataFrame, n: int = 10) -> DataFrame:
    """Rows (report, rank, label, post_count) from per-label counts.

    A row-number window per report, trimmed to ``n`` rows per task before its shuffle,
    keeps the top labels.  A zero total is added as a fallback row that only survives when
    there are no posts (a non-empty table's total is larger).
    """
    zero = counts.sparkSession.range(1).select(
        F.lit("post_count").alias("report"), F.lit(None).cast("string").alias("label"),
        F.lit(0).cast("bigint").alias("post_count"))
    w = Window.partitionBy("report").orderBy(F.col("post_count").desc(), F.col("label").asc_nulls_last())
    ranked = (counts.select("report", "label", "post_count").unionByName(zero)
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
    keep = (F.col("report") != "post_count") | (F.col("rank") == 1)
    return ranked.where(keep).select("report", "rank", "label", "post_count")


def post_reports(posts: DataFrame, n: int = 10) -> DataFrame:
    """All four reports as rows (report, rank, label, post_count), from one pass over the table."""
    return rank_reports(report_counts(posts), n)
