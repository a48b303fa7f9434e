"""Learning jobs over stored posts and their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import learn
from forumlens.operators import messages as msg
from forumlens.plans.posts import post_table
from forumlens.sources.tables import read_table


def community_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted community of every held-out post, learnt from title and body."""
    return learn.community_classifier(post_table(spark, data_dir, ["id", "community", "title", "text"]))


def rising_post_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts flagged from their first versions as likely to keep rising."""
    log = read_table(spark, data_dir, "post_messages")
    accepted = msg.accepted_posts(msg.validated_log(log, columns=["id", "score", "log_time", "title", "accepted"]))
    return learn.rising_post_prediction(accepted)
