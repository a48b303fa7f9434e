"""Copying a topic of the message log into a topic with more partitions.

Ingestion reads the partitions of a topic in parallel, so a topic of one partition limits it to one
reader.  The copy is keyed by post id: all messages of a post lie in one partition, in their old
order, and the current version of every post stays the same.  The partition follows from the id
alone, so that producers can go on writing to the copy by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.common import broadcast_if_small
from forumlens.operators.messages import decode_posts, topic_messages
from forumlens.schemas import MESSAGE_SCHEMA, POST_TOPIC

#: Messages of the copy also name the position they came from; readers of a log pass over these columns.
COPY_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("old_partition", T.IntegerType()),
                            T.StructField("old_offset", T.LongType())])

#: Old offsets that one task numbers at a time.
OFFSETS_AT_ONCE = 1_000_000


def partition_of(key: Column, partitions: int) -> Column:
    """The partition of a key; the same for equal text."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def repartitioned(log: DataFrame, partitions: int, new_topic: str, topic: str = POST_TOPIC,
                  offsets_at_once: int = OFFSETS_AT_ONCE) -> DataFrame:
    """Every message of ``topic`` once, with its place in a topic of ``partitions`` partitions.

    Messages without a post id are spread over all partitions.  New offsets count from 0 without gaps.
    They are numbered in blocks of old offsets, each starting after the messages of all earlier blocks,
    so that no task sorts a whole partition.  Messages are shuffled once; repeated reads of one
    position lie side by side then and are dropped.
    """
    messages = (decode_posts(topic_messages(log, [topic]))
                .select(F.col("id").alias("key"), "value", "log_time", "partition", "offset")
                .withColumn("block", F.floor(F.col("offset") / offsets_at_once))
                .withColumn("new_partition", F.when(F.col("key").isNotNull(), partition_of(F.col("key"), partitions))
                            .otherwise(F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int"))))
    earlier = Window.partitionBy("new_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (messages.select("new_partition", "block", "partition", "offset").distinct()
              .groupBy("new_partition", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("new_partition", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    old_order = Window.partitionBy("new_partition", "block").orderBy("offset", "partition")
    here = F.struct("offset", "partition")
    numbered = (messages.withColumns({"place": F.dense_rank().over(old_order) - 1, "before": F.lag(here).over(old_order)})
                .where(~F.col("before").eqNullSafe(here)))
    return numbered.join(broadcast_if_small(starts), ["new_partition", "block"]).select(
        "key", "value", F.lit(new_topic).alias("topic"), F.col("new_partition").alias("partition"),
        (F.col("start") + F.col("place")).alias("offset"), "log_time",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))


def copy_topic(log: DataFrame, location: str, partitions: int, new_topic: str, topic: str = POST_TOPIC) -> None:
    """Write the copy of ``topic`` to the log folder ``location``, which must not exist yet."""
    repartitioned(log, partitions, new_topic, topic).write.mode("errorifexists").parquet(location)


def read_copy(spark: SparkSession, location: str) -> DataFrame:
    """The copied messages with their new and old positions."""
    return spark.read.schema(COPY_SCHEMA).parquet(location)
