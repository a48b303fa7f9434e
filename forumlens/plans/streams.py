"""Streaming and table-maintenance jobs run end to end over a data folder.

Each job streams the stored log (or listing snapshots) from the data folder, as the
file transport of the message log, into a fresh run folder under the session's shared
folder, processes everything available, and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import messages as msg
from forumlens.operators import reports
from forumlens.operators import submissions as sub
from forumlens.schemas import POST_TABLE_SCHEMA, POST_TOPIC
from forumlens.session import run_dir
from forumlens.sources import live_table, message_log, post_table
from forumlens.sources.tables import read_table, stream_path, table_path
from forumlens.streaming import collector, feeds, heavy_hitters, ingest, trending
from forumlens.streaming.runner import run_to_end, start

PUBLISHED_POSTS = "forum_posts"


def new_table_name() -> str:
    """A catalog name of its own for each run, since creating a table refuses an existing name."""
    return f"forum_posts_{uuid.uuid4().hex[:12]}"


def log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored message log of ``data_dir`` as a stream of post messages."""
    return message_log.read_post_stream(spark, stream_path(data_dir, "post_messages"), [POST_TOPIC])


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the post topic and deliver every message with its position."""
    work = run_dir(spark, "read_post_stream")
    stream = log_stream(spark, data_dir).select("key", "value", "topic", "partition", "offset")
    run_to_end(start(stream.writeStream.format("parquet").option("path", f"{work}/out"),
                     f"{work}/checkpoint", available_now=True))
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def read_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed listing snapshot files as a stream and deliver every row."""
    work = run_dir(spark, "read_listing_snapshots")
    stream = collector.read_listing_snapshots(spark, stream_path(data_dir, "listings"))
    run_to_end(start(stream.writeStream.format("parquet").option("path", f"{work}/out"),
                     f"{work}/checkpoint", available_now=True))
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def ingest_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post topic into a persistent post table and read the table."""
    work = run_dir(spark, "ingest_post_stream")
    run_to_end(ingest.ingest_post_stream(log_stream(spark, data_dir), f"{work}/posts", f"{work}/quarantine",
                                         f"{work}/checkpoint", available_now=True))
    return post_table.scan_posts(spark, f"{work}/posts")


def post_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post topic, then report on the persisted post table."""
    work = run_dir(spark, "post_reports")
    run_to_end(ingest.ingest_post_stream(log_stream(spark, data_dir), f"{work}/posts", f"{work}/quarantine",
                                         f"{work}/checkpoint", available_now=True))
    return reports.post_reports(post_table.scan_posts(spark, f"{work}/posts"))


def live_post_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post topic while refreshing the reports after every batch; the last batch's reports."""
    work = run_dir(spark, "live_post_reports")
    run_to_end(ingest.live_post_reports(log_stream(spark, data_dir), f"{work}/posts", f"{work}/quarantine",
                                        f"{work}/reports", f"{work}/checkpoint", available_now=True))
    return ingest.latest_reports(spark, f"{work}/reports")


def upsert_posts(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Apply accepted messages in ``batches`` consecutive offset ranges to a new post table.

    The log is decoded and validated once into a staging table of the run; each batch then
    reads its offset range from it and appends the winning version of each of its ids.
    """
    work = run_dir(spark, "upsert_posts")
    table = f"{work}/posts"
    post_table.ensure_post_table(spark, table)
    accepted = msg.accepted_posts(msg.validated_log(read_table(spark, data_dir, "post_messages")))
    accepted.drop("value", "key").write.parquet(f"{work}/accepted")
    staged = spark.read.parquet(f"{work}/accepted")
    lo, hi = staged.agg(F.min("offset"), F.max("offset")).first()
    if lo is not None:
        step = (hi - lo) // batches + 1
        for i in range(batches):
            part = staged.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
            post_table.append_versions(msg.latest_versions(part), table)
    return post_table.scan_posts(spark, table)


def rebuild_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the post table from the whole retained log into a new location and publish it."""
    work = run_dir(spark, "rebuild_post_table")
    log = message_log.read_log(spark, table_path(data_dir, "post_messages"), [POST_TOPIC])
    current = msg.latest_versions(msg.accepted_posts(msg.validate_posts(msg.decode_posts(log))))
    return post_table.rebuild(spark, current, f"{work}/posts", PUBLISHED_POSTS)


def compact_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post topic into a live post table, then compact its history to one version per id."""
    work = run_dir(spark, "compact_post_table")
    name = new_table_name()
    live_table.create_live_table(spark, name, f"{work}/posts")
    run_to_end(ingest.ingest_live_table(
        message_log.read_post_stream(spark, stream_path(data_dir, "post_messages"), [POST_TOPIC], max_files_per_trigger=1),
        name, f"{work}/quarantine", f"{work}/checkpoint", available_now=True))
    live_table.compact(spark, name, f"{work}/compacted")
    return live_table.read_history(spark, name).select(*POST_TABLE_SCHEMA.names)


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every listing row as a JSON post message to a log folder and read the log back."""
    work = run_dir(spark, "publish_posts")
    records = sub.encode_posts(sub.normalize_submissions(read_table(spark, data_dir, "listings")))
    message_log.publish_posts(spark, records.select(F.lit("").alias("key"), "value"), f"{work}/log")
    return message_log.read_log(spark, f"{work}/log").select("topic", "partition", "offset", "key", "value")


def collect_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector over the landed listing snapshots; the messages it sent."""
    work = run_dir(spark, "collect_top_posts")
    snapshots = collector.read_listing_snapshots(spark, stream_path(data_dir, "listings"))
    tracked = read_table(spark, data_dir, "tracked_communities")
    run_to_end(collector.collect_top_posts(snapshots, tracked, f"{work}/log", f"{work}/sent",
                                           f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/sent/messages").select("poll_id", "id", "key", "value")


def new_posts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announce each post once, when its first valid message arrives."""
    work = run_dir(spark, "new_posts_feed")
    run_to_end(feeds.new_posts_feed(log_stream(spark, data_dir), f"{work}/feed", f"{work}/checkpoint",
                                    available_now=True))
    return spark.read.schema(feeds.NEW_POST_SCHEMA).parquet(f"{work}/feed").select(*feeds.NEW_POST_SCHEMA.names)


def score_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message whose score text differs from its post's previous valid version."""
    work = run_dir(spark, "score_change_feed")
    run_to_end(feeds.score_change_feed(log_stream(spark, data_dir), f"{work}/feed", f"{work}/checkpoint",
                                       available_now=True))
    return feeds.score_changes(spark, f"{work}/feed")


def message_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and UTC hour of production time, from a streaming count."""
    work = run_dir(spark, "message_rate_per_hour")
    stream = message_log.read_log_stream(spark, stream_path(data_dir, "post_messages"))
    run_to_end(feeds.message_rate_per_hour(stream, f"{work}/counts", f"{work}/checkpoint", available_now=True))
    return feeds.current_rates(spark, f"{work}/counts")


def trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and day, the ten posts whose score rose most, kept up to date by a stream."""
    work = run_dir(spark, "trending_posts")
    run_to_end(trending.trending_posts(log_stream(spark, data_dir), f"{work}/board", f"{work}/checkpoint",
                                       available_now=True))
    return trending.current_board(spark, f"{work}/board")


def approx_top_authors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors carrying at least 1% of valid post messages, from a bounded streaming summary."""
    work = run_dir(spark, "approx_top_authors_stream")
    run_to_end(heavy_hitters.approx_top_authors_stream(log_stream(spark, data_dir), f"{work}/summary",
                                                       f"{work}/checkpoint", available_now=True))
    return heavy_hitters.heavy_hitters(spark, f"{work}/summary")
