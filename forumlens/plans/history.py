"""Jobs auditing the message log: versions per post, lateness, repeated reads, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import approx
from forumlens.operators import history as hist
from forumlens.operators import messages as msg
from forumlens.operators import revisions
from forumlens.sources.tables import read_table


_VERSION_COLUMNS = ["id", "score", "username", "community", "log_time", "accepted"]


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "post_messages")
    return msg.accepted_posts(msg.validated_log(log, columns=_VERSION_COLUMNS))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.distinct_positions(msg.topic_messages(read_table(spark, data_dir, "post_messages")))


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: valid versions, their offsets, and how the score moved."""
    return hist.post_version_history(_accepted(spark, data_dir)).select(
        "id", "versions", "first_offset", "last_offset", "min_score", "max_score", "latest_score", "score_fell")


def deleted_after_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts now shown as deleted, with the last real author name."""
    return hist.deleted_after_posting(_accepted(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose current version was produced before another of their versions."""
    return hist.out_of_order_versions(_accepted(spark, data_dir))


def resend_ratio_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: valid messages per distinct post."""
    return hist.resend_ratio_per_community(_accepted(spark, data_dir)).select(
        "community", "messages", "posts", "ratio")


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced over ten minutes before a message that arrived ahead of them."""
    return hist.late_messages(_positions(spark, data_dir))


def duplicate_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows read, distinct messages, repeated and conflicting positions."""
    return hist.duplicate_read_audit(read_table(spark, data_dir, "post_messages"))


def json_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON member names of post messages, how often they occur and as non-strings."""
    return hist.json_field_coverage(msg.topic_messages(read_table(spark, data_dir, "post_messages")))


def approx_distinct_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posts seen in the log per UTC day of production time."""
    return approx.approx_distinct_posts_per_day(_accepted(spark, data_dir))


def author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose versions name more than one real author, names in first-seen order."""
    return hist.author_changes(_accepted(spark, data_dir))


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each post with the stretch of the log in which it was current."""
    log = msg.topic_messages(read_table(spark, data_dir, "post_messages"))
    return revisions.post_revisions(msg.accepted_posts(msg.validate_posts(msg.decode_posts(log))))
