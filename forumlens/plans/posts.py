"""Jobs over the message log and the post table it defines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import cells as cell_ops
from forumlens.operators import messages as msg
from forumlens.operators import reports
from forumlens.operators.sql_view import sql_over_posts as run_sql
from forumlens.session import run_dir
from forumlens.sources.message_log import replay_log
from forumlens.sources.tables import read_table, table_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages")


def post_table(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """The post table over the stored log: one row per id, its last valid version.

    ``fields`` narrows it to the columns a report reads, so bodies are not shuffled for a
    report on authors.
    """
    return msg.latest_posts(_log(spark, data_dir), fields=fields)


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct position of the post topic with its eight decoded fields and ``corrupt``."""
    decoded = msg.decode_posts(msg.topic_messages(_log(spark, data_dir))).drop("key", "value", "log_time")
    return msg.distinct_positions(decoded).select(
        "partition", "offset", "id", "title", "text", "url", "community", "username",
        "timeStamp", "score", "corrupt")


def validate_posts(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Each distinct position of the post topic, accepted or rejected with a reason.

    Rejected messages are kept whole, with their reason, at ``quarantine_path`` (by default in a
    folder of this run below the shared folder).
    """
    validated = msg.validate_posts(msg.decode_posts(msg.topic_messages(_log(spark, data_dir))))
    (msg.distinct_positions(msg.quarantined(validated))
     .select("topic", "partition", "offset", "key", "value", "log_time", "reject_reason")
     .write.parquet(quarantine_path or f"{run_dir(spark, 'validate_posts')}/quarantine"))
    columns = ["id", "score", "accepted", "reject_reason"]
    return msg.validated_log(_log(spark, data_dir), columns=columns).select("partition", "offset", *columns)


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table: one row per id holding its last valid version in arrival order."""
    return post_table(spark, data_dir)


def count_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored posts."""
    return reports.count_posts(post_table(spark, data_dir, ["id"]))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most stored posts."""
    return reports.top_authors(post_table(spark, data_dir, ["id", "username"]))


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten communities with the most stored posts."""
    return reports.top_communities(post_table(spark, data_dir, ["id", "community"]))


def most_common_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent score texts among stored posts."""
    return reports.most_common_scores(post_table(spark, data_dir, ["id", "score"]))


def typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of the post table."""
    return cell_ops.typed_posts(post_table(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected post messages counted by reason, with their offset range."""
    rejected = msg.quarantined(msg.validated_log(_log(spark, data_dir), columns=["accepted", "reject_reason"]))
    return rejected.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained post message from the start of the topic, each position once."""
    return replay_log(spark, table_path(data_dir, "post_messages")).select(
        "partition", "offset", "key", "value", "log_time")


# The report job's author query, as users run it against the view.
AUTHORS_REPORT_SQL = """
SELECT username, count(*) AS post_count
FROM posts
GROUP BY username
ORDER BY post_count DESC, username ASC NULLS LAST
LIMIT 10
"""


def sql_over_posts(spark: SparkSession, data_dir: str, sql: str = AUTHORS_REPORT_SQL) -> DataFrame:
    """Register the post table as the session view ``posts`` and run ``sql`` over it."""
    return run_sql(post_table(spark, data_dir), sql)
