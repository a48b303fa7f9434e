"""Audits of the message log: versions of a post, lateness, repeated reads, schema drift.

Version order is offset ascending, then partition: the order in which a reader of the
log applies messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.json import is_json_object_text
from forumlens.functions.numbers import integer_text
from forumlens.operators.common import broadcast_if_small

DELETED = "[deleted]"

# Offsets per chunk when a running maximum is computed along a log partition.
LATENESS_CHUNK = 1_000_000


def _pos():
    """Version order: offset, then partition."""
    return F.struct(F.col("offset"), F.col("partition"))


def post_version_history(accepted: DataFrame) -> DataFrame:
    """Per id: versions, first and last offset, score range, latest score, and whether it fell."""
    scored = accepted.withColumn("score_int", integer_text(F.col("score"), "int"))
    out = scored.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(_pos())["offset"].alias("first_offset"),
        F.max(_pos())["offset"].alias("last_offset"),
        F.min("score_int").alias("min_score"),
        F.max("score_int").alias("max_score"),
        F.max_by("score_int", _pos()).alias("latest_score"))
    return out.withColumn("score_fell", F.col("latest_score") < F.col("max_score"))


def deleted_after_posting(accepted: DataFrame) -> DataFrame:
    """Posts whose last version shows a deleted author although an earlier one named a user."""
    named = F.when(F.col("username") != DELETED, _pos())
    out = accepted.groupBy("id").agg(
        F.max_by("username", _pos()).alias("last_username"),
        F.max_by("username", named).alias("previous_username"))
    return (out.where((F.col("last_username") == DELETED) & F.col("previous_username").isNotNull())
            .select("id", "previous_username"))


def out_of_order_versions(accepted: DataFrame) -> DataFrame:
    """Posts whose current (last arrived) version was produced before their newest version."""
    payload = F.struct("offset", "log_time", "score")
    out = accepted.groupBy("id").agg(
        F.max_by(payload, _pos()).alias("cur"),
        F.max_by(payload, F.struct(F.col("log_time"), F.col("offset"), F.col("partition"))).alias("new"))
    return (out.where(F.col("cur.log_time") < F.col("new.log_time"))
            .select("id",
                    F.col("cur.offset").alias("current_offset"), F.col("cur.log_time").alias("current_log_time"),
                    F.col("cur.score").alias("current_score"),
                    F.col("new.offset").alias("newest_offset"), F.col("new.log_time").alias("newest_log_time"),
                    F.col("new.score").alias("newest_score")))


def resend_ratio_per_community(accepted_positions: DataFrame) -> DataFrame:
    """Per community: accepted messages, distinct posts, and messages per post."""
    out = accepted_positions.groupBy("community").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("id").alias("posts"))
    return out.withColumn("ratio", F.col("messages") / F.col("posts"))


def late_messages(positions: DataFrame, threshold_seconds: float = 600.0,
                  chunk: int = LATENESS_CHUNK) -> DataFrame:
    """Messages produced more than ``threshold_seconds`` before a message ahead of them.

    ``ahead`` is the greatest log time among earlier offsets of the same partition.  The
    running maximum is computed in chunks of ``chunk`` offsets: within a chunk by a window,
    across chunks from a small table of chunk maxima, so no task holds a whole partition.
    """
    pos = positions.select("partition", "offset", "log_time").withColumn(
        "chunk", F.floor(F.col("offset") / chunk))
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    pos = pos.withColumn("ahead_in_chunk", F.max("log_time").over(within))
    chunk_max = pos.groupBy("partition", "chunk").agg(F.max("log_time").alias("chunk_max"))
    before = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("partition", "chunk", F.max("chunk_max").over(before).alias("ahead_before"))
    joined = pos.join(broadcast_if_small(prior), ["partition", "chunk"], "left")
    ahead = F.greatest("ahead_in_chunk", "ahead_before")
    lag = (F.unix_micros(ahead) - F.unix_micros(F.col("log_time"))) / 1_000_000.0
    return (joined.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > threshold_seconds)
            .select("partition", "offset", "log_time", "lag_seconds"))


def duplicate_read_audit(log: DataFrame) -> DataFrame:
    """Per topic: rows read, distinct positions, positions read repeatedly, conflicting copies.

    Copies are compared by a fingerprint of (key, value, log_time) -- two independent 64-bit
    hashes and the value's length -- so message bodies never cross the shuffle.  NULL
    fields hash consistently, so NULL equals NULL.
    """
    fields = [F.col("key"), F.col("value"), F.col("log_time")]
    nulls = F.struct(*[c.isNull() for c in fields])
    content = F.struct(F.xxhash64(*fields), F.hash(*fields), F.length("value"), F.length("key"), nulls)
    per_pos = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("reads"),
        F.min(content).alias("lo"), F.max(content).alias("hi"))
    return per_pos.groupBy("topic").agg(
        F.sum("reads").alias("rows_read"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("reads") > 1, 1).otherwise(0)).cast("bigint").alias("repeated"),
        F.sum(F.when(~F.col("lo").eqNullSafe(F.col("hi")), 1).otherwise(0)).cast("bigint").alias("conflicting"))


def json_field_coverage(log: DataFrame) -> DataFrame:
    """Per top-level JSON member name: positions carrying it, and those whose last value is not a string.

    A message read repeatedly counts once: its members fall together by position, so only names are
    shuffled, never messages.
    """
    members = F.map_entries(F.from_json(F.col("value"), "map<string,variant>"))
    objects = log.where(is_json_object_text(F.col("value"))).select(
        "partition", "offset", F.posexplode(members).alias("i", "m"))
    per_pos = objects.groupBy("partition", "offset", F.col("m.key").alias("member")).agg(
        F.max_by(F.schema_of_variant(F.col("m.value")) != "STRING", F.col("i")).alias("non_string"))
    return per_pos.groupBy("member").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("non_string").cast("int")).cast("bigint").alias("non_string"))


def author_changes(accepted: DataFrame) -> DataFrame:
    """Posts whose versions name more than one real author ('[deleted]' aside).

    Per post: the author names in the order they first appear, and how many versions name
    a real author.  Versions are first reduced to one row per (post, name), so a post with
    very many versions costs no more than its number of names.
    """
    named = accepted.where(F.col("username") != DELETED)
    per_name = named.groupBy("id", "username").agg(
        F.min(_pos()).alias("first"), F.count(F.lit(1)).alias("n"))
    per_post = per_name.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("first", "username"))).alias("names"),
        F.sum("n").alias("named_versions"))
    return (per_post.where(F.size("names") > 1)
            .select("id", F.transform("names", lambda x: x["username"]).alias("authors"), "named_versions"))
