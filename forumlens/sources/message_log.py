"""The message log: a broker topic, or an append-only folder of Parquet files.

Both transports carry one schema: (key, value, topic, partition, offset, log_time).  The
folder transport has no broker to number messages, so writers assign offsets that are
unique within a partition and increase in write order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.messages import distinct_positions, topic_messages
from forumlens.schemas import MESSAGE_SCHEMA, POST_TOPIC


def _kafka_columns(df: DataFrame) -> DataFrame:
    """Broker records as log rows; bytes that are not valid UTF-8 are replaced, not fatal."""
    def text(c: str):
        return F.make_valid_utf8(F.col(c).cast("string")).alias(c)
    return df.select(text("key"), text("value"), "topic", "partition", "offset",
                     F.col("timestamp").alias("log_time"))


def read_log(spark: SparkSession, location: str, topics: list[str] | None = None,
             glob: str | None = None) -> DataFrame:
    """Batch read of a log folder (or one Parquet file of it), restricted to ``topics``."""
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return topic_messages(reader.parquet(location), topics)


def replay_log(spark: SparkSession, location: str, topics: list[str] | None = None,
               glob: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Every retained message of ``topics`` from the earliest offset of every partition.

    Repeated reads of one position are returned once; different positions carrying the
    same value stay separate.  With ``kafka_options`` the topics are read from a broker.
    """
    topics = topics or [POST_TOPIC]
    if kafka_options:
        df = _kafka_columns(spark.read.format("kafka").options(**kafka_options)
                            .option("subscribe", ",".join(topics))
                            .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    else:
        df = read_log(spark, location, topics, glob)
    return distinct_positions(df)


def read_post_stream(spark: SparkSession, location: str, topics: list[str] | None = None,
                     glob: str | None = None, kafka_options: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` as a stream: key and value as text with their position.

    On its first run the stream starts at the earliest retained message; afterwards the
    query's checkpoint holds the read position.  Topic names match exactly.
    """
    topics = topics or [POST_TOPIC]
    if kafka_options:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
        return _kafka_columns(raw)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return topic_messages(reader.parquet(location), topics)


def read_log_stream(spark: SparkSession, location: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Every topic of a log folder as a stream (for monitoring the whole log)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def next_offsets(spark: SparkSession, location: str, since: int = 0) -> dict[int, int]:
    """First free offset of every partition of a log folder that has messages from offset ``since`` on."""
    try:
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(location).where(F.col("offset") >= since)
        rows = df.groupBy("partition").agg(F.max("offset").alias("m")).collect()
    except Exception as err:  # a log folder that does not exist yet has no offsets
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {r["partition"]: r["m"] + 1 for r in rows}


def publish_posts(spark: SparkSession, messages: DataFrame, location: str | None = None,
                  topic: str = POST_TOPIC, partition: int = 0, first_offset: int | None = None,
                  kafka_options: dict | None = None) -> None:
    """Append ``messages`` (columns key, value and log_time if present) to ``topic``.

    With ``kafka_options`` the rows go to a broker, which assigns positions.  Otherwise
    they are appended to the log folder ``location`` in partition ``partition``; an
    ``offset`` column is used as given, otherwise offsets start at ``first_offset``
    (default: the partition's first free offset) and are unique and increasing in write
    order.  A failed write raises, so no send is lost silently.
    """
    if kafka_options:
        (messages.select("key", "value").write.format("kafka").options(**kafka_options)
         .option("topic", topic).save())
        return
    if "offset" in messages.columns:
        offset = F.col("offset")
    else:
        if first_offset is None:
            first_offset = next_offsets(spark, location).get(partition, 0)
        offset = F.lit(first_offset) + F.monotonically_increasing_id()
    log_time = F.col("log_time") if "log_time" in messages.columns else F.current_timestamp()
    rows = messages.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.lit(topic).alias("topic"), F.lit(partition).cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"), log_time.cast("timestamp").alias("log_time"))
    rows.write.mode("append").parquet(location)
