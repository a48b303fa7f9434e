"""Importing archived raw API responses into a post table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.common import latest_by
from forumlens.operators.messages import REJECT_MISSING_ID
from forumlens.operators.submissions import read_raw_submissions
from forumlens.schemas import POST_FIELDS
from forumlens.sources import post_table


def import_payloads(payloads: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Upsert the posts of raw API payloads; keep rejected payloads with their reason.

    The version fetched last is current; between payloads fetched at one time, the greater text is.
    Both are stored with each version (``seq`` holds the time in microseconds, ``seq_text`` the payload),
    so archives can be imported in any order and more than once.  A payload with an empty id is
    rejected.  A table holds posts either from an archive or from a message log, whose positions
    don't compare with times.
    """
    read = read_raw_submissions(payloads).withColumn(
        "reject_reason", F.when(F.col("id") == "", F.lit(REJECT_MISSING_ID)).otherwise(F.col("reject_reason")))
    (read.where(F.col("reject_reason").isNotNull()).select(*payloads.columns, "reject_reason").distinct()
     .write.mode("append").parquet(quarantine_path))
    order = ["fetched_at", "payload"]
    latest = latest_by(read.where(F.col("reject_reason").isNull()), "id", order, [*POST_FIELDS[1:], *order])
    post_table.append_versions(
        latest.select("*", F.lit(0).alias("seq_partition"), F.unix_micros("fetched_at").alias("seq"),
                      F.col("payload").alias("seq_text")), table_path, "archive import")
