"""The collector over many batches, and over a batch that runs twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlens.sources.message_log import read_log
from forumlens.sources.tables import read_table
from forumlens.streaming.collector import collect_batch
from forumlens.streaming.ingest import ingest_batch


def test_offsets_continue_and_repeated_batches_send_once(spark, mid_dir, tmp_path):
    listings = read_table(spark, mid_dir, "listings").where("poll_id <= 2")
    tracked = read_table(spark, mid_dir, "tracked_communities")
    log, sent, total = str(tmp_path / "log"), str(tmp_path / "sent"), 0
    for batch_id in (8191, 8192, 8192, 100_000):
        collect_batch(listings, tracked, log, sent, batch_id)
        found = read_log(spark, log).agg(F.count("*").alias("n"), F.countDistinct("offset").alias("offsets"), F.max("offset").alias("last")).first()
        total = total or found["n"]
        runs = {8191: 1, 8192: 2, 100_000: 3}[batch_id]
        assert (found["n"], found["offsets"], found["last"]) == (runs * total, runs * total, runs * total - 1)


def test_repeated_batches_quarantine_once(spark, tmp_path):
    batch = spark.createDataFrame([("", "no json", "forum.posts", 0, 1)], "key string, value string, topic string, partition int, offset long")
    batch = batch.withColumn("log_time", F.current_timestamp())
    for _ in range(2):
        ingest_batch(batch, str(tmp_path / "posts"), str(tmp_path / "quarantine"), 3)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
