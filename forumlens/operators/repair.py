"""Finding and mending posts of a stored table that are missing or outdated compared with the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.common import latest_by
from forumlens.operators.messages import accepted_posts, decode_posts, topic_messages, validate_posts
from forumlens.schemas import POST_FIELDS, POST_TABLE_SCHEMA
from forumlens.sources import post_table

_FIELDS = POST_FIELDS[1:]


def _fingerprint() -> Column:
    """SHA-256 of all fields besides the id; equal only for equal text in every field."""
    return F.sha2(F.to_json(F.array(*_FIELDS)), 256).alias("print")


def _accepted(log: DataFrame) -> DataFrame:
    return (accepted_posts(validate_posts(decode_posts(topic_messages(log))))
            .withColumnsRenamed({"partition": "seq_partition", "offset": "seq"}))


def _current(versions: DataFrame) -> DataFrame:
    """The version of each post with the greatest position, and its fingerprint."""
    return latest_by(versions, "id", ["seq", "seq_partition"], ["seq", "seq_partition", *_FIELDS]).withColumn("print", _fingerprint())


def outdated_positions(log: DataFrame, versions: DataFrame) -> DataFrame:
    """The log's current version of each post that a table lacks or holds outdated, and the ``held`` one.

    Log and table are each read once and reduced to one version of a post before they are shuffled.  A
    stored version newer than the log, or equal to its current message in all fields, is right.  A
    message without a position repairs nothing.
    """
    stored = _current(versions).select("id", F.struct("seq", "seq_partition", "print", *_FIELDS).alias("held"))
    newer = F.struct("seq", "seq_partition") > F.struct("held.seq", "held.seq_partition")
    return (_current(_accepted(log)).join(stored, "id", "left")
            .where(F.col("held").isNull() | (newer & (F.col("print") != F.col("held.print"))))
            .where(F.col("seq").isNotNull() & F.col("seq_partition").isNotNull()))


def find_outdated(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Posts to repair: the right version, ``problem`` ('missing' or 'stale') and ``changed_fields``.

    ``stored_offset`` is the position of the version that the table holds, NULL without one.
    """
    changed = sum((F.when(F.col(f).eqNullSafe(F.col(f"held.{f}")), 0).otherwise(1) for f in _FIELDS), F.lit(0))
    missing = F.col("held.seq").isNull()
    return outdated_positions(log, versions).select(
        *POST_TABLE_SCHEMA.names,
        F.when(missing, "missing").otherwise("stale").alias("problem"),
        F.when(missing, len(_FIELDS)).otherwise(changed).cast("int").alias("changed_fields"),
        F.col("held.seq").alias("stored_offset"))


def repair_posts(spark: SparkSession, log: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Write missing and current versions into the post table; one row per repaired post.

    The repairs are stored at ``report_path`` first and appended from there, so a run that stops
    halfway can be repeated.  Posts that are right stay untouched, and a second run finds nothing.
    """
    find_outdated(log, post_table.read_versions(spark, table_path)).write.parquet(report_path)
    repairs = spark.read.parquet(report_path)
    post_table.append_versions(repairs, table_path, "repair")
    return repairs.select("id", "problem", "changed_fields", "stored_offset", F.col("seq").alias("current_offset"))
