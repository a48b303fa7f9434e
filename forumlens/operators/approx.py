"""Approximate reports that stay cheap on very large tables (mergeable sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.time import utc_date


def distinct_estimate(column: str, lg_k: int):
    """HyperLogLog estimate of distinct values with 2^lg_k buckets (relative error ~1.04/2^(lg_k/2)).

    The sketch is exact for small counts and mergeable, so it is built per map task and
    combined after the shuffle; its size does not grow with the data.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_distinct_authors(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per community, an estimate of distinct author names (about 0.8% relative error)."""
    return posts.groupBy("community").agg(distinct_estimate("username", lg_k).alias("authors"))


def approx_score_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per community: exact count of scores and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    out = typed.where(F.col("score").isNotNull()).groupBy("community").agg(
        F.count(F.lit(1)).alias("scored"), q.alias("q"))
    return out.select("community", "scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_posts_per_day(accepted: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per UTC day of log time, an estimate of distinct post ids (about 0.4% relative error)."""
    return (accepted.groupBy(utc_date(F.col("log_time")).alias("log_date"))
            .agg(distinct_estimate("id", lg_k).alias("posts")))
