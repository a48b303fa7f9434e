"""Collector job: landed listing snapshots in, JSON post messages out.

Each micro-batch of newly landed snapshot files is restricted to the allow-list; every
listing (poll and community) keeps its first page by score; the kept submissions are
normalized, encoded and appended to the post topic of the message log.  A listing must
land within one batch, so the collector reads whole files (one file per poll or listing).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators import submissions as sub
from forumlens.schemas import LISTING_SCHEMA, POST_TOPIC
from forumlens.sources.message_log import next_offsets, publish_posts
from forumlens.streaming.runner import start


def read_listing_snapshots(spark: SparkSession, location: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed listing snapshot files as a stream, with the listing schema (never inferred).

    Each file is picked up once; the query's checkpoint records the files already read.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def first_offset(spark: SparkSession, log_location: str, sent_location: str, batch_id: int, partition: int) -> int:
    """Where a batch's offsets begin: after the batch before, or after the log for the first one."""
    try:
        before = spark.read.parquet(f"{sent_location}/next_offset/batch={batch_id - 1}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return next_offsets(spark, log_location).get(partition, 0)
    return before.first()["next"]


def collect_batch(snapshots: DataFrame, tracked: DataFrame, log_location: str, sent_location: str,
                  batch_id: int, partition: int = 0) -> None:
    """Publish the top page of every allow-listed listing in ``snapshots``.

    Offsets have no gaps and continue from batch to batch.  The (poll_id, id, position) of every
    message is kept in ``sent_location`` before it is sent; a batch that runs again sends what
    was kept there, and only if the log doesn't hold it yet.
    """
    spark = snapshots.sparkSession
    kept, following = f"{sent_location}/messages/batch={batch_id}", f"{sent_location}/next_offset/batch={batch_id}"
    try:
        end = spark.read.parquet(following).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        end = None
    if end is None:
        first = first_offset(spark, log_location, sent_location, batch_id, partition)
        top = sub.top_posts_per_listing(snapshots, tracked)
        # An id holds the number of the task in its high bits and the row within it in the low 33.
        rows = (sub.encode_posts(sub.normalize_submissions(top)).select("poll_id", "id", "value")
                .withColumn("at", F.monotonically_increasing_id()).checkpoint())
        task = F.shiftright("at", 33)
        sizes = rows.groupBy(task.alias("task")).count()
        starts = sizes.withColumn("start", F.sum("count").over(Window.orderBy("task")) - F.col("count")).select("task", "start")
        (rows.join(starts, task == F.col("task"))
         .select("poll_id", "id", F.lit("").alias("key"), "value", F.lit(POST_TOPIC).alias("topic"), F.lit(partition).alias("partition"),
                 (F.lit(first) + F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                 F.current_timestamp().alias("log_time"))
         .write.mode("overwrite").parquet(kept))
        end = rows.agg(F.lit(first).cast("bigint").alias("first"), (F.lit(first) + F.count("*")).alias("next")).first()
        spark.createDataFrame([end], "first bigint, next bigint").write.mode("overwrite").parquet(following)
    if next_offsets(spark, log_location, end["first"]).get(partition, 0) < end["next"]:
        publish_posts(spark, spark.read.parquet(kept).select("key", "value", "log_time", "offset"), log_location, POST_TOPIC, partition)


def collect_top_posts(snapshots: DataFrame, tracked: DataFrame, log_location: str, sent_location: str,
                      checkpoint: str, trigger: str | None = "5 seconds",
                      available_now: bool = False) -> StreamingQuery:
    """Start the collector over a stream of listing snapshots."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        collect_batch(batch, tracked, log_location, sent_location, batch_id)

    return start(snapshots.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)
