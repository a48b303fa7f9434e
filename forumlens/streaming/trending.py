"""Trending board: per community and day, the ten posts whose score rose most.

Of each post's messages of a day only the first and the last score matter, and both can be merged
from parts in any order, any number of times.  Every batch therefore stores the first and last score
of the posts that it holds, by day, and ranks the days it touched anew from all parts.  Late messages,
repeated reads, re-run batches and restarts lead to the same board, and no state is kept for old days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.numbers import integer_text
from forumlens.functions.time import utc_date
from forumlens.operators.common import ranked_within
from forumlens.operators.messages import accepted_posts, decode_posts, topic_messages, validate_posts
from forumlens.streaming.runner import start

BOARD_SIZE = 10
GROUP = ["community", "log_date", "id"]

_SCORE_AT = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("score", T.IntegerType())])
SPAN_SCHEMA = T.StructType([
    T.StructField("community", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("first", _SCORE_AT), T.StructField("last", _SCORE_AT),
    T.StructField("log_date", T.DateType())])
BOARD_SCHEMA = T.StructType([
    T.StructField("community", T.StringType()), T.StructField("log_date", T.DateType()),
    T.StructField("rank", T.IntegerType()), T.StructField("id", T.StringType()),
    T.StructField("gain", T.LongType()), T.StructField("score", T.IntegerType()),
    T.StructField("batch", T.LongType())])


def score_spans(accepted: DataFrame) -> DataFrame:
    """First and last readable score of each post per upper-cased community and UTC day of log time."""
    score = F.struct("offset", "partition", integer_text(F.col("score")).alias("score"))
    return (accepted.select(F.upper("community").alias("community"), "id", score.alias("at"),
                            utc_date(F.col("log_time")).alias("log_date"))
            .where(F.col("at.score").isNotNull())
            .groupBy(*GROUP).agg(F.min("at").alias("first"), F.max("at").alias("last")))


def rank_board(spans: DataFrame) -> DataFrame:
    """The board of spans, which may come in several parts a post."""
    whole = spans.groupBy(*GROUP).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    gains = whole.select(*GROUP, (F.col("last.score").cast("bigint") - F.col("first.score")).alias("gain"),
                         F.col("last.score").alias("score")).where(F.col("gain") > 0)
    return ranked_within(gains, ["community", "log_date"], [F.col("gain").desc(), F.col("id").asc()],
                         BOARD_SIZE).select("community", "log_date", "rank", "id", "gain", "score")


def trending_posts(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "1 minute",
                   available_now: bool = False) -> StreamingQuery:
    """Keep the trending board below ``path`` up to date with a stream of log messages.

    A batch writes its parts to ``<path>/spans/batch=N`` and the boards of the days it touched to
    ``<path>/boards/batch=N``; a re-run replaces its own output only.  :func:`current_board` reads them.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = accepted_posts(validate_posts(decode_posts(topic_messages(batch))))
        mine = f"{path}/spans/batch={batch_id}"
        score_spans(accepted).write.mode("overwrite").partitionBy("log_date").parquet(mine)
        # One date per folder: the days of a batch are few, however many messages it holds.
        days = [r["log_date"] for r in spark.read.schema(SPAN_SCHEMA).parquet(mine).select("log_date").distinct().collect()]
        spans = spark.read.schema(SPAN_SCHEMA).parquet(f"{path}/spans").where(F.col("log_date").isin(days))
        # A row of rank 0 marks each day, so that a board that became empty replaces the earlier one.
        marks = spark.createDataFrame([(None, d, 0, None, None, None, None) for d in days], BOARD_SCHEMA).drop("batch")
        (rank_board(spans).unionByName(marks).write.mode("overwrite").parquet(f"{path}/boards/batch={batch_id}"))

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def current_board(spark: SparkSession, path: str) -> DataFrame:
    """The board after the newest batch: each day as the last batch that touched it left it."""
    boards = spark.read.schema(BOARD_SCHEMA).parquet(f"{path}/boards")
    newest = boards.groupBy("log_date").agg(F.max("batch").alias("batch"))
    return boards.join(newest, ["log_date", "batch"]).where(F.col("rank") > 0).select(*BOARD_SCHEMA.names[:-1])
