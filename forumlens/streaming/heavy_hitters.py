"""Streaming heavy hitters: authors carrying a large share of valid post messages.

The state is a Misra-Gries summary, split by a hash of the name into ``buckets`` that are
merged independently, each holding at most ``capacity`` counters.  Each batch is first
reduced to one count per name (a distributed aggregate, so a very active author is one
row), then merged into the previous batch's summary.  A counter undercounts by at most
T/(capacity+1), where T is the number of messages seen, so the summary reports every name
above ``support`` * T and none below (``support`` - 1/(capacity+1)) * T.

Summaries are written per batch id (``<summary_path>/batch=N``); batch N reads the summary
of the batch before it, so a replayed batch rewrites the same summary.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators import messages as msg
from forumlens.session import pickle_package_by_value
from forumlens.streaming.runner import start
from forumlens.streaming.seen import first_reads

pickle_package_by_value()

SUMMARY_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("seen", T.LongType()),
])


def _merge(capacity: int):
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        seen = int(pdf["seen"].fillna(0).sum())
        counters = pdf[pdf["username"].notna()].groupby("username", sort=False)["count"].sum()
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters - cut
            counters = counters[counters > 0]
        out = pd.DataFrame({"bucket": bucket, "username": counters.index.astype(object),
                            "count": counters.values.astype("int64"), "seen": None})
        total = pd.DataFrame({"bucket": [bucket], "username": [None], "count": [None], "seen": [seen]})
        return pd.concat([out, total], ignore_index=True)
    return merge


def merge_batch(spark: SparkSession, names: DataFrame, previous: DataFrame | None,
                buckets: int, capacity: int) -> DataFrame:
    """New summary from the previous summary and one batch of names (one row per message)."""
    bucket = F.pmod(F.xxhash64("username"), F.lit(buckets)).cast("int")
    counts = names.groupBy("username").agg(F.count(F.lit(1)).alias("count"))
    fresh = counts.select(bucket.alias("bucket"), "username", "count", F.lit(None).cast("bigint").alias("seen"))
    seen = counts.groupBy(bucket.alias("bucket")).agg(F.sum("count").alias("seen")) \
        .select("bucket", F.lit(None).cast("string").alias("username"), F.lit(None).cast("bigint").alias("count"),
                F.col("seen").cast("bigint"))
    parts = fresh.unionByName(seen)
    if previous is not None:
        parts = parts.unionByName(previous.select(*[f.name for f in SUMMARY_SCHEMA.fields]))
    return parts.groupBy("bucket").applyInPandas(_merge(capacity), SUMMARY_SCHEMA)


def _previous(spark: SparkSession, summary_path: str, batch_id: int) -> DataFrame | None:
    """The summary written by the batch before ``batch_id`` (batch ids that ran are consecutive).

    If it is missing the read fails: counting from zero would lose what earlier batches saw.
    """
    if batch_id == 0:
        return None
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{summary_path}/batch={batch_id - 1}")


def approx_top_authors_stream(messages: DataFrame, summary_path: str, checkpoint: str,
                              buckets: int = 16, capacity: int = 2000,
                              trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Maintain the heavy-hitter summary of accepted post messages per username.

    A message that is read again, in whatever batch, counts once; ``<summary_path>-seen`` keeps what was read.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = msg.accepted_posts(msg.validate_posts(msg.decode_posts(msg.topic_messages(batch))))
        names = first_reads(accepted.select("topic", "partition", "offset", "username"), f"{summary_path}-seen", batch_id)
        summary = merge_batch(spark, names, _previous(spark, summary_path, batch_id), buckets, capacity)
        summary.write.mode("overwrite").parquet(f"{summary_path}/batch={batch_id}")

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def heavy_hitters(spark: SparkSession, summary_path: str, support: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Names whose estimated count reaches (support - 1/(capacity+1)) of all messages seen."""
    summaries = spark.read.parquet(summary_path)
    last = summaries.agg(F.max("batch")).first()[0]
    current = summaries.where(F.col("batch") == last)
    total = current.agg(F.sum("seen")).first()[0] or 0
    cut = (support - 1.0 / (capacity + 1)) * total
    return (current.where(F.col("username").isNotNull() & (F.col("count") >= F.lit(cut)))
            .select("username", F.col("count").alias("messages")))
