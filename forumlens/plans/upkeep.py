"""Jobs that keep stored post tables right: live publication, erasure, replays and imports.

Each job ingests the stored log of a data folder into a table of its own, works on that table, and
returns what it then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import archive, quarantine
from forumlens.operators import messages as msg
from forumlens.operators.erasure import erase_from_table
from forumlens.plans.streams import log_stream, new_table_name
from forumlens.schemas import POST_FIELDS, POST_TOPIC
from forumlens.session import remove_from_run, run_dir
from forumlens.sources import live_table, post_archive, post_table, topic_copy
from forumlens.sources.tables import read_table
from forumlens.streaming import ingest
from forumlens.streaming.runner import run_to_end


def live_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed table before the first message arrives, ingest the log, and read it by name."""
    work, name = run_dir(spark, "live_typed_table"), new_table_name()
    live_table.create_live_table(spark, name, f"{work}/posts")
    run_to_end(ingest.ingest_live_table(log_stream(spark, data_dir), name, f"{work}/quarantine",
                                        f"{work}/checkpoint", available_now=True))
    return spark.table(name)


def erase_deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every accepted message, erase deleted authors' names, and return the whole history."""
    work, name = run_dir(spark, "erase_deleted_authors"), new_table_name()
    live_table.create_live_table(spark, name, f"{work}/posts")
    run_to_end(ingest.ingest_live_table(log_stream(spark, data_dir), name, f"{work}/quarantine",
                                        f"{work}/checkpoint", available_now=True, every_version=True))
    remove_from_run(spark, erase_from_table(spark, name, f"{work}/erased"))
    return live_table.read_history(spark, name).select(
        F.col("seq_partition").alias("partition"), F.col("seq").alias("offset"), *POST_FIELDS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, then recover quarantined messages whose timeStamp is named 'timestamp'."""
    work = run_dir(spark, "quarantine_replay")
    run_to_end(ingest.ingest_post_stream(log_stream(spark, data_dir), f"{work}/posts", f"{work}/quarantine",
                                         f"{work}/checkpoint", available_now=True))
    quarantine.replay_quarantine(spark, f"{work}/quarantine", f"{work}/outcomes", f"{work}/posts",
                                 {"timeStamp": "timestamp"})
    current = post_table.current_versions(post_table.read_versions(spark, f"{work}/posts"))
    return current.select(*POST_FIELDS, F.col("seq_partition").alias("partition"), F.col("seq").alias("offset"),
                          F.col("written_by").eqNullSafe(F.lit(quarantine.REPLAYED)).alias("replayed"))


def import_api_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived API payloads into a new post table and read the table."""
    work = run_dir(spark, "import_api_archive")
    post_table.ensure_post_table(spark, f"{work}/posts")
    archive.import_payloads(read_table(spark, data_dir, "api_payloads"), f"{work}/posts", f"{work}/quarantine")
    return post_table.scan_posts(spark, f"{work}/posts")


def ingest_lag_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and report, for each batch, how far it lagged behind the log."""
    work = run_dir(spark, "ingest_lag_per_batch")
    run_to_end(ingest.ingest_post_stream(log_stream(spark, data_dir), f"{work}/posts", f"{work}/quarantine",
                                         f"{work}/checkpoint", available_now=True, lag_path=f"{work}/lags"))
    return ingest.batch_lags(spark, f"{work}/lags")


def repartition_topic(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """Copy the post topic into a topic of ``partitions`` partitions; every message with both positions."""
    log = f"{run_dir(spark, 'repartition_topic')}/log"
    topic_copy.copy_topic(read_table(spark, data_dir, "post_messages"), log, partitions, f"{POST_TOPIC}.{partitions}")
    return topic_copy.read_copy(spark, log).select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"), "key", "value", "log_time",
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))


def archive_old_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's posts in a live table and an archive of those not seen for a week; both together."""
    work, name = run_dir(spark, "archive_old_posts"), new_table_name()
    log = msg.topic_messages(read_table(spark, data_dir, "post_messages"))
    post_archive.archive_old_posts(msg.accepted_posts(msg.validate_posts(msg.decode_posts(log))), name, work)
    return spark.table(name)
