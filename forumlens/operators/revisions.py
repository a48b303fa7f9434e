"""Revisions of posts: which version was current over which stretch of the message log.

Every poll resends every listed post, so most messages repeat the version before.  A revision is a
run of consecutive accepted messages of an id whose eight fields are equal; it is current from its
first message to the first message of the next revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.schemas import POST_FIELDS

#: Offsets per block in the first pass; a post resent without end then costs one row per block.
BLOCK_OFFSETS = 100_000


def _changes(versions: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows that differ from the one before them among the rows of equal ``keys``."""
    before = Window.partitionBy(*keys).orderBy("offset", "partition")
    version = F.struct(*POST_FIELDS[1:])
    return (versions.withColumn("_same", version.eqNullSafe(F.lag(version).over(before))
                                & (F.row_number().over(before) > 1))
            .where(~F.col("_same")).drop("_same"))


def post_revisions(accepted: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per revision: id, ``revision`` from 1, the other fields, and its stretch of the log.

    ``accepted`` holds accepted messages; repeated reads are equal versions and change nothing.
    ``from_offset`` and ``from_partition`` name the revision's first message, ``to_offset`` and
    ``to_partition`` that of the next one (NULL for the current revision).

    Repeats are dropped within blocks of the log first, then between blocks: a dropped row equals the
    kept one before it, so the second pass compares the same neighbours.  That way the messages of
    a post that is resent all the time are spread over many tasks.
    """
    versions = accepted.select(*POST_FIELDS, "offset", "partition")
    firsts = _changes(_changes(versions, "id", F.floor(F.col("offset") / block_offsets)), "id")
    of_post = Window.partitionBy("id").orderBy("offset", "partition")
    return firsts.select(
        "id", F.row_number().over(of_post).alias("revision"), *POST_FIELDS[1:],
        F.col("offset").alias("from_offset"), F.col("partition").alias("from_partition"),
        F.lead("offset").over(of_post).alias("to_offset"),
        F.lead("partition").over(of_post).alias("to_partition"))


def posts_as_of(revisions: DataFrame, offset: int, partition: int) -> DataFrame:
    """The post table as it was after all messages up to and including this position."""
    position = F.struct(F.lit(offset).cast("bigint"), F.lit(partition).cast("int"))
    begun = F.struct("from_offset", "from_partition") <= position
    ended = F.col("to_offset").isNotNull() & (F.struct("to_offset", "to_partition") <= position)
    return revisions.where(begun & ~ended).select(*POST_FIELDS)
