"""Jobs reporting on stored posts (the post table and its typed view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import approx, dashboard, recommend, search, stats, terms
from forumlens.operators.cells import typed_posts
from forumlens.plans.posts import post_table
from forumlens.session import run_dir
from forumlens.sources.post_table import publish

DASHBOARD = "forum_post_dashboard"


def _typed(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return typed_posts(post_table(spark, data_dir, ["id", *fields]))


def _posts(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return post_table(spark, data_dir, ["id", *fields])


def author_activity_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the three authors with the most stored posts."""
    return stats.author_activity_by_community(_posts(spark, data_dir, "community", "username"))


def community_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per community and UTC day of creation."""
    return stats.community_daily_posts(_typed(spark, data_dir, "community", "timeStamp"))


def hourly_posting_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per community and UTC hour of day of creation."""
    return stats.hourly_posting_pattern(_typed(spark, data_dir, "community", "timeStamp"))


def link_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per linked host."""
    return stats.link_domain_counts(_posts(spark, data_dir, "url"))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: empty and placeholder bodies and body length statistics."""
    return stats.text_length_stats(_posts(spark, data_dir, "community", "text"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, stored posts per score range."""
    return stats.score_histogram(_typed(spark, data_dir, "community", "score"))


def author_community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of communities sharing author names."""
    return stats.author_community_overlap(_posts(spark, data_dir, "community", "username"))


def new_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors per UTC day of their earliest stored post."""
    return stats.new_authors_per_day(_typed(spark, data_dir, "username", "timeStamp"))


def top_posts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the ten posts with the highest numeric score."""
    return stats.top_posts_by_score(_typed(spark, data_dir, "community", "score", "title"))


def community_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: post counts and numeric score statistics."""
    return stats.community_score_summary(_typed(spark, data_dir, "community", "score"))


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the twenty most frequent title words."""
    return terms.title_term_counts(_posts(spark, data_dir, "community", "title"))


def community_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the ten most characteristic words by tf-idf."""
    return terms.community_keywords_tfidf(_posts(spark, data_dir, "community", "title", "text"))


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored posts whose titles are near copies (shingle Jaccard >= 0.8)."""
    return terms.near_duplicate_pairs(_posts(spark, data_dir, "title"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, an estimate of distinct author names."""
    return approx.approx_distinct_authors(_posts(spark, data_dir, "community", "username"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, approximate median, 90th and 99th percentile scores."""
    return approx.approx_score_quantiles(_typed(spark, data_dir, "community", "score"))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all stored posts, then search them for the three most frequent title words of each community."""
    index = f"{run_dir(spark, 'search_posts')}/index"
    posts = _posts(spark, data_dir, "community", "title", "text").checkpoint()
    search.write_search_index(posts, index)
    searches = (terms.title_term_counts(posts, 3)
                .groupBy(F.col("community").alias("search"))
                .agg(F.concat_ws(" ", F.collect_list("term")).alias("text")))
    return search.search_posts(spark, index, searches)


def post_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subtotals behind the charts and publish them as the table ``forum_post_dashboard``."""
    path = f"{run_dir(spark, 'post_dashboard')}/table"
    typed = _typed(spark, data_dir, "community", "timeStamp", "url", "username", "score")
    dashboard.post_dashboard(typed).write.parquet(path)
    return publish(spark, DASHBOARD, path)


def recommend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three communities for each author in which they haven't posted yet."""
    return recommend.recommend_communities(_posts(spark, data_dir, "community", "username"))
