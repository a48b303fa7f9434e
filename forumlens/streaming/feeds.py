"""Streaming feeds over the message log: new posts, score changes, hourly rates.

Per-post feeds keep their state in Spark's state store (checkpointed with the query), as streaming
aggregates inside the JVM.  The feed of new posts expects the messages of one id in log order across
batches, as a topic partition delivers them.  Score changes and hourly rates correct themselves when
messages arrive late, and count a message that is read again once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.time import utc_hour_start
from forumlens.operators import messages as msg
from forumlens.streaming.runner import start
from forumlens.streaming.seen import first_reads

NEW_POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("first_log_time", T.TimestampType()),
    T.StructField("community", T.StringType()),
    T.StructField("title", T.StringType()),
])

SCORE_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("previous_score", T.StringType()),
    T.StructField("score", T.StringType()),
])


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Accepted post messages of a log stream (decoding and validation are stateless)."""
    return msg.accepted_posts(msg.validate_posts(msg.decode_posts(msg.topic_messages(messages))))


def new_posts_feed(messages: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                   available_now: bool = False) -> StreamingQuery:
    """Announce each post once, from its first accepted message, to ``sink_path``.

    A streaming aggregate keeps, per id, its earliest accepted version and the batch times
    at which the id was first and last seen (``current_timestamp()`` is fixed per
    micro-batch and replayed with it).  In update mode every batch emits the ids it touched;
    those first seen in this very batch are announced, under ``<sink_path>/batch=N``.  All
    state handling stays in the JVM.
    """
    first = (accepted_stream(messages)
             .withColumn("seen", F.current_timestamp())
             .groupBy("id")
             .agg(F.min(F.struct("offset", "partition", "log_time", "community", "title")).alias("v"),
                  F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("first_seen") == F.col("last_seen"))
         .select("id", F.col("v.partition").alias("first_partition"), F.col("v.offset").alias("first_offset"),
                 F.col("v.log_time").alias("first_log_time"), F.col("v.community").alias("community"),
                 F.col("v.title").alias("title"))
         .write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}"))

    return start(first.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger,
                 available_now)


def score_change_feed(messages: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                      available_now: bool = False) -> StreamingQuery:
    """Report every accepted message whose score text differs from its post's previous version.

    The state holds position and score of each version of a post, since a late one may fall between any
    two.  Every batch writes all score changes of the posts that it touched to ``<sink_path>/batch=N``;
    :func:`score_changes` reads the newest list of each post.
    """
    version = F.struct("offset", "partition", "score")
    posts = accepted_stream(messages).groupBy("id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    pairs = F.arrays_zip(F.slice("versions", 2, F.size("versions")).alias("now"),
                         F.slice("versions", 1, F.size("versions") - 1).alias("before"))
    changes = F.transform(F.filter(pairs, lambda p: p["now"]["score"] != p["before"]["score"]), lambda p: F.struct(
        p["now"]["partition"].alias("partition"), p["now"]["offset"].alias("offset"),
        p["before"]["score"].alias("previous_score"), p["now"]["score"].alias("score")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.size("versions") > 1).select("id", changes.alias("changes"))
         .write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}"))

    return start(posts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger, available_now)


def score_changes(spark: SparkSession, sink_path: str) -> DataFrame:
    """The score changes that :func:`score_change_feed` has found so far."""
    fields = T.StructType(SCORE_CHANGE_SCHEMA.fields[1:])
    schema = T.StructType([SCORE_CHANGE_SCHEMA["id"], T.StructField("changes", T.ArrayType(fields)), T.StructField("batch", T.LongType())])
    newest = spark.read.schema(schema).parquet(sink_path).groupBy("id").agg(F.max_by("changes", "batch").alias("changes"))
    return newest.select("id", F.inline("changes"))


def message_rate_per_hour(messages: DataFrame, counts_path: str, checkpoint: str,
                          trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Count distinct messages per topic and UTC hour of log time, late messages included.

    Every batch writes its own counts to ``<counts_path>/batch=N``; :func:`current_rates` adds them up.
    ``<counts_path>-seen`` keeps what was read, so that a repeated read counts once.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_reads(batch.select("topic", "partition", "offset", "log_time"), f"{counts_path}-seen", batch_id)
        (fresh.groupBy("topic", utc_hour_start(F.col("log_time")).alias("window_start")).agg(F.count("*").alias("messages"))
         .write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}"))

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def current_rates(spark: SparkSession, counts_path: str) -> DataFrame:
    """Messages of every (topic, hour) that :func:`message_rate_per_hour` has counted so far."""
    counts = spark.read.schema("topic string, window_start timestamp, messages long").parquet(f"{counts_path}/batch=*")
    return counts.groupBy("topic", "window_start").agg(F.sum("messages").alias("messages"))
