"""Replaying quarantined messages after the decoder has learned to read them.

A quarantined message is open until a replay recovers it.  Replays leave the quarantine's files alone
and write outcomes beside them: the position of each replayed message and why it failed again, or no
reason if it entered the post table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.messages import accepted_posts, decode_posts, quarantined, validate_posts
from forumlens.schemas import MESSAGE_SCHEMA
from forumlens.sources import post_table

REPLAYED = "quarantine replay"
POSITION = ["topic", "partition", "offset"]

QUARANTINE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("reject_reason", T.StringType())])
OUTCOME_SCHEMA = T.StructType([
    *[MESSAGE_SCHEMA[c] for c in POSITION], T.StructField("reject_reason", T.StringType()),
    T.StructField("replayed_at", T.TimestampType())])


def open_quarantine(spark: SparkSession, quarantine_path: str, outcomes_path: str) -> DataFrame:
    """Quarantined messages that no replay has recovered, with the newest reason against them."""
    spark.createDataFrame([], OUTCOME_SCHEMA).write.mode("ignore").parquet(outcomes_path)
    kept = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).dropDuplicates(POSITION)
    outcomes = (spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path).groupBy(*POSITION)
                .agg(F.bool_or(F.col("reject_reason").isNull()).alias("recovered"),
                     F.max_by("reject_reason", "replayed_at").alias("again")))
    return (kept.join(outcomes, POSITION, "left").where(~F.coalesce("recovered", F.lit(False)))
            .withColumn("reject_reason", F.coalesce("again", "reject_reason"))
            .select(*QUARANTINE_SCHEMA.names))


def replay_quarantine(spark: SparkSession, quarantine_path: str, outcomes_path: str, table_path: str,
                      other_names: dict[str, str]) -> None:
    """Upsert open quarantined messages that pass when fields also go by ``other_names``.

    They are stored at their own log position, so they replace older versions and add missing posts
    but never displace a newer version.  Outcomes are written last: a run that stops before is repeated
    with the same result, and a finished one leaves nothing more to recover.
    """
    waiting = open_quarantine(spark, quarantine_path, outcomes_path).drop("reject_reason")
    judged = validate_posts(decode_posts(waiting, other_names)).persist()
    try:
        passed = accepted_posts(judged)
        post_table.append_versions(passed.withColumnsRenamed({"partition": "seq_partition", "offset": "seq"}),
                                   table_path, REPLAYED)
        outcomes = passed.unionByName(quarantined(judged)).select(
            *POSITION, "reject_reason", F.current_timestamp().alias("replayed_at"))
        outcomes.write.mode("append").parquet(outcomes_path)
    finally:
        judged.unpersist()
