"""Erasing the names of deleted authors from the stored history of a post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources import live_table
from forumlens.sources.post_table import VERSION_ORDER, VERSION_SCHEMA

DELETED = "[deleted]"


def erase_deleted_authors(versions: DataFrame, history: DataFrame) -> DataFrame:
    """``versions`` with the username '[deleted]' on every post that any version in ``history`` shows deleted.

    A later version that names the account again, such as a late retry, is erased too.  Other posts
    keep the same name, all other fields stay, and a version stored several times is kept once.
    """
    affected = history.where(F.col("username") == DELETED).select("id", F.lit(True).alias("_erase")).distinct()
    return (versions.dropDuplicates(["id", *VERSION_ORDER]).join(affected, "id", "left")
            .withColumn("username", F.when(F.col("_erase"), F.lit(DELETED)).otherwise(F.col("username")))
            .select(*VERSION_SCHEMA.names))


def erase_from_table(spark: SparkSession, name: str, new_path: str) -> str:
    """Move the live table ``name`` to an erased history at ``new_path``; the old folder's path.

    The old files still hold the names: remove the folder once no query reads it.  Names that come in
    again later are erased by the next run.
    """
    return live_table.rewrite(spark, name, new_path, erase_deleted_authors)
