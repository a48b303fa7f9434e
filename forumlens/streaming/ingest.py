"""Ingest job: consume the post topic, quarantine bad messages, upsert the post table.

Each micro-batch is decoded and validated as a whole; rejected messages go to the
quarantine folder with their reason, and for every id the batch's accepted message with
the greatest position is appended to the post table.  The query checkpoints its read
position, so a restart resumes where the last committed batch ended; a batch replayed
after a failure appends versions that are already stored, which readers collapse.

The live variant also refreshes the four post reports after every batch.  It keeps the
per-label counts of the previous batch and applies only the changes of the ids this batch
touched: the previous current version of each touched id (looked up with the batch's ids
as the broadcast side of a join) loses a count, the new winner gains one.  The table is
never shuffled as a whole after the first batch of a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators import messages as msg
from forumlens.operators.common import broadcast_if_small, latest_by
from forumlens.operators.reports import label_deltas, rank_reports, report_counts
from forumlens.sources import live_table, post_table
from forumlens.streaming.runner import start

#: Writes post versions to a table: (versions, table, name of the batch or None).
Append = Callable[[DataFrame, str, "str | None"], None]

LAG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("messages", T.LongType()),
    T.StructField("oldest_log_time", T.TimestampType()),
    T.StructField("newest_log_time", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])


def lag_metrics() -> list[Column]:
    """Measured while a batch is read for ingestion, so no second pass is needed."""
    return [F.count(F.lit(1)).alias("messages"), F.min("log_time").alias("oldest_log_time"),
            F.max("log_time").alias("newest_log_time"), F.max(F.current_timestamp()).alias("processed_at")]


def ingest_batch(batch: DataFrame, table: str, quarantine_path: str, batch_id: int | None = None,
                 written_by: str | None = None, append: Append = post_table.append_versions,
                 every_version: bool = False) -> DataFrame | None:
    """Apply one batch of log messages: quarantine rejected ones, upsert accepted ones.

    ``append`` writes versions to ``table``, by default the folder of a post table.  With
    ``written_by`` the versions appended (the batch's winner per id) carry this name and are
    returned persisted, for callers that read them again.  A batch with a ``batch_id`` has a
    quarantine folder of its own, which a re-run replaces.  With ``every_version`` all accepted
    messages are stored, not just each id's last.

    Repeated reads of a message aren't removed beforehand, which would shuffle every message:
    the latest version of an id is the same with them, and the few rejected ones are compared alone.
    """
    validated = msg.validate_posts(msg.decode_posts(msg.topic_messages(batch)))
    # Only the quarantine needs the raw message, so accepted ones aren't kept in memory twice.
    validated = validated.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in ("key", "value")}).persist()
    try:
        (msg.distinct_positions(msg.quarantined(validated))
         .select("topic", "partition", "offset", "key", "value", "log_time", "reject_reason",
                 F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append" if batch_id is None else "overwrite")
         .parquet(quarantine_path if batch_id is None else f"{quarantine_path}/batch={batch_id}"))
        accepted = msg.accepted_posts(validated)
        winners = (accepted.withColumnsRenamed({"partition": "seq_partition", "offset": "seq"}) if every_version
                   else msg.latest_versions(accepted))
        if written_by is not None:
            winners = winners.persist()
        append(winners, table, written_by)
    finally:
        validated.unpersist()
    return winners if written_by is not None else None


def _previous_counts(spark: SparkSession, counts_path: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{counts_path}/batch={batch_id - 1}")
    except Exception as err:  # the run's first batch: no counts yet
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def update_counts(spark: SparkSession, winners: DataFrame, table_path: str, counts_path: str,
                  batch_id: int, written_by: str) -> DataFrame:
    """Per-label counts of the post table after ``winners`` were appended, written for ``batch_id``.

    The previous current version of each touched id is the latest one that this batch didn't
    write itself, so a replayed batch computes the same counts.  A message that an earlier
    batch has read already finds its own version there and changes nothing.
    """
    previous = _previous_counts(spark, counts_path, batch_id)
    if previous is None:
        counts = report_counts(post_table.scan_posts(spark, table_path))
    else:
        stored = post_table.read_versions(spark, table_path).where(~F.col("written_by").eqNullSafe(F.lit(written_by)))
        older = stored.join(broadcast_if_small(winners.select("id")), "id")
        before = latest_by(older, "id", ["seq", "seq_partition"],
                           ["username", "community", "score", "seq_partition", "seq"])
        before = before.select("id", *[F.col(c).alias(f"p_{c}") for c in before.columns if c != "id"])
        joined = winners.join(before, "id", "left")
        newer = F.struct("seq", "seq_partition") > F.struct("p_seq", "p_seq_partition")
        is_new = F.col("p_seq").isNull()
        gained = joined.where(is_new | newer).select("username", "community", "score")
        lost = joined.where(~is_new & newer).select(
            F.col("p_username").alias("username"), F.col("p_community").alias("community"),
            F.col("p_score").alias("score"))
        deltas = label_deltas(gained, 1).unionByName(label_deltas(lost, -1))
        merged = previous.select("report", "label", F.col("post_count").alias("delta")).unionByName(deltas)
        counts = (merged.groupBy("report", "label").agg(F.sum("delta").alias("post_count"))
                  .where((F.col("post_count") > 0) | (F.col("report") == "post_count")))
    counts.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
    return spark.read.parquet(f"{counts_path}/batch={batch_id}")


def ingest_post_stream(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                       trigger: str | None = "5 seconds", available_now: bool = False,
                       lag_path: str | None = None) -> StreamingQuery:
    """Start ingesting a stream of log messages into the post table at ``table_path``.

    With ``lag_path`` every batch also writes one row there that says how far it lagged behind the
    log (see :func:`batch_lags`).
    """
    spark = messages.sparkSession
    post_table.ensure_post_table(spark, table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if lag_path is None:
            ingest_batch(batch, table_path, quarantine_path, batch_id)
            return
        seen = Observation()
        ingest_batch(batch.observe(seen, *lag_metrics()), table_path, quarantine_path, batch_id)
        (spark.createDataFrame([(batch_id, *[seen.get[f.name] for f in LAG_SCHEMA.fields[1:]])], LAG_SCHEMA)
         .write.mode("overwrite").parquet(f"{lag_path}/batch={batch_id}"))

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def batch_lags(spark: SparkSession, lag_path: str) -> DataFrame:
    """One row per ingested batch: how old its messages were when it was processed.

    ``lag_seconds`` (processing time less newest log time) sizes the trigger: it grows when ingestion
    can't keep up.  ``spread_seconds`` (newest less oldest log time) sizes the allowance for late
    messages.  Both are NULL for a batch without post messages.
    """
    def seconds(later: str, earlier: str) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
    return spark.read.schema(LAG_SCHEMA).parquet(f"{lag_path}/batch=*").select(
        "*", seconds("processed_at", "newest_log_time").alias("lag_seconds"),
        seconds("newest_log_time", "oldest_log_time").alias("spread_seconds"))


def ingest_live_table(messages: DataFrame, name: str, quarantine_path: str, checkpoint: str,
                      trigger: str | None = "5 seconds", available_now: bool = False,
                      every_version: bool = False) -> StreamingQuery:
    """Start ingesting into the live table ``name`` (see :mod:`forumlens.sources.live_table`)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, name, quarantine_path, batch_id, append=live_table.append_versions,
                     every_version=every_version)

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def report_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str, reports_path: str,
                 checkpoint: str) -> None:
    """Ingest one batch of :func:`live_post_reports` and write the reports after it."""
    name = f"{checkpoint} {batch_id}"
    winners = ingest_batch(batch, table_path, quarantine_path, batch_id, name)
    try:
        counts = update_counts(batch.sparkSession, winners, table_path, f"{reports_path}/_counts", batch_id, name)
        rank_reports(counts).write.mode("overwrite").parquet(f"{reports_path}/batch_id={batch_id}")
    finally:
        winners.unpersist()


def live_post_reports(messages: DataFrame, table_path: str, quarantine_path: str, reports_path: str,
                      checkpoint: str, trigger: str | None = "5 seconds",
                      available_now: bool = False) -> StreamingQuery:
    """Ingest like :func:`ingest_post_stream`, then refresh the reports after every batch.

    Each batch's reports are written under ``<reports_path>/batch_id=N`` and its per-label
    counts under ``<reports_path>/_counts/batch=N``; re-running a batch overwrites its own
    output only.  ``checkpoint`` names the batches in the table: a run that starts afresh
    takes a new folder.
    """
    post_table.ensure_post_table(messages.sparkSession, table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        report_batch(batch, batch_id, table_path, quarantine_path, reports_path, checkpoint)

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def latest_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    """The reports written by the newest batch."""
    all_reports = spark.read.parquet(reports_path)
    last = all_reports.agg(F.max("batch_id")).first()[0]
    return all_reports.where(F.col("batch_id") == last).drop("batch_id")
