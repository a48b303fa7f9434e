"""From the raw message log to the post table: positions, decoding, validation, latest.

The log may repeat a read of one position (topic, partition, offset); such copies are
identical.  A post id has many messages because every poll resends it.  Its current
version is its valid message with the greatest offset, then the greatest partition --
arrival order, whatever the log time or the score says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.json import decode_post_json, json_member
from forumlens.operators.common import latest_by
from forumlens.schemas import POST_FIELDS, POST_TOPIC, REQUIRED_FIELDS

REJECT_UNPARSABLE = "unparsable"
REJECT_MISSING_ID = "missing_id"
REJECT_MISSING_FIELD = "missing_field"


def topic_messages(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages of the given topics (exact names; default the post topic)."""
    return log.where(F.col("topic").isin(topics or [POST_TOPIC]))


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated reads of a position count once."""
    return log.dropDuplicates(["topic", "partition", "offset"])


def decode_posts(messages: DataFrame, other_names: dict[str, str] | None = None) -> DataFrame:
    """Add the eight decoded post fields and ``corrupt`` to each message.

    ``other_names`` maps a field to another member name, read where the usual one is absent or null.
    """
    decoded = (messages
               .withColumn("_post", decode_post_json(F.col("value")))
               .select("*", *[F.col(f"_post.{f}").alias(f) for f in POST_FIELDS + ["corrupt"]])
               .drop("_post"))
    for field, name in (other_names or {}).items():
        decoded = decoded.withColumn(field, F.coalesce(
            field, F.when(~F.col("corrupt"), json_member(F.col("value"), name))))
    return decoded


def validate_posts(decoded: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reject_reason`` to decoded messages; fill a missing score.

    Rules, checked in order: 'unparsable' when the value is NULL, empty or not a JSON
    object; 'missing_id' when the id is absent, null or empty; 'missing_field' when any of
    title, text, url, community, username, timeStamp is absent or null.  Empty strings
    pass.  An accepted message without a score gets the text 'null'; rejected rows carry
    a NULL score.
    """
    unparsable = F.col("value").isNull() | (F.col("value") == "") | F.col("corrupt")
    missing_id = F.col("id").isNull() | (F.col("id") == "")
    missing_field = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing_field = missing_field | F.col(f).isNull()
    reason = (F.when(unparsable, F.lit(REJECT_UNPARSABLE))
              .when(missing_id, F.lit(REJECT_MISSING_ID))
              .when(missing_field, F.lit(REJECT_MISSING_FIELD)))
    return (decoded
            .withColumn("reject_reason", reason)
            .withColumn("accepted", F.col("reject_reason").isNull())
            .withColumn("score", F.when(F.col("accepted"), F.coalesce(F.col("score"), F.lit("null")))))


def accepted_posts(validated: DataFrame) -> DataFrame:
    """Accepted messages only."""
    return validated.where(F.col("accepted"))


def quarantined(validated: DataFrame) -> DataFrame:
    """Rejected messages with their reason, for the quarantine output."""
    return validated.where(~F.col("accepted"))


def latest_versions(accepted: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per id: the accepted message with the greatest (offset, partition).

    Keeps the winning position as ``seq_partition`` and ``seq``.  ``fields`` limits the
    post fields carried through the shuffle to those a caller needs (default: all).
    """
    keep = [f for f in (fields or POST_FIELDS) if f != "id"]
    return (latest_by(accepted, "id", ["offset", "partition"], keep + ["partition", "offset"])
            .withColumnRenamed("partition", "seq_partition")
            .withColumnRenamed("offset", "seq")
            .select("id", *keep, "seq_partition", "seq"))


def validated_log(log: DataFrame, topics: list[str] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Distinct positions of the post topic, decoded and validated.

    With ``columns`` only those (plus the position) are kept, and repeated reads are
    removed after that narrowing: copies of a position are identical, so the dedup shuffle
    carries the few decoded columns a report needs instead of the raw message text.
    """
    validated = validate_posts(decode_posts(topic_messages(log, topics)))
    if columns:
        position = ["topic", "partition", "offset"]
        validated = validated.select(*position, *[c for c in columns if c not in position])
    return distinct_positions(validated)


def latest_posts(log: DataFrame, topics: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """The post table computed in batch from a message log: one row per id.

    Repeated reads need no separate pass: the latest-per-id aggregate is idempotent.
    ``fields`` narrows the result (and the shuffled rows) to the columns a report needs.
    """
    accepted = accepted_posts(validate_posts(decode_posts(topic_messages(log, topics))))
    keep = [f for f in (fields or POST_FIELDS) if f != "id"]
    return latest_versions(accepted, keep).select("id", *keep)
