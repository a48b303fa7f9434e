"""Recommending communities to authors by where authors of their communities also post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.common import broadcast_if_small, ranked_within
from forumlens.operators.stats import author_community_overlap


def recommend_communities(posts: DataFrame, k: int = 3) -> DataFrame:
    """Per author, up to ``k`` communities without a post of theirs, with their scores.

    Two communities are as similar as the number of authors they share, over the square root of the
    product of their numbers of authors.  A community scores the sum of its similarities to those of
    the author.  Names of communities are compared in upper case; '[deleted]' is no author.

    Authors of the same communities get the same advice, so it is worked out once for each set.
    """
    members = (posts.where(F.col("username") != "[deleted]")
               .select("username", F.upper("community").alias("community")).distinct().checkpoint())
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("authors"))
    shared = author_community_overlap(members)
    for side in ("a", "b"):
        size = sizes.select(F.col("community").alias(f"community_{side}"), F.col("authors").alias(f"authors_{side}"))
        shared = shared.join(broadcast_if_small(size), f"community_{side}")
    similarity = F.col("shared_authors") / F.sqrt(F.col("authors_a").cast("double") * F.col("authors_b"))
    pair = F.array(F.struct(F.col("community_a").alias("community"), F.col("community_b").alias("other")),
                   F.struct(F.col("community_b").alias("community"), F.col("community_a").alias("other")))
    similar = shared.select(F.inline(pair), similarity.alias("similarity"))

    of_author = members.groupBy("username").agg(F.array_sort(F.collect_list("community")).alias("communities"))
    authors = of_author.select("username", F.sha2(F.to_json("communities"), 256).alias("set"), "communities")
    sets = (authors.groupBy("set").agg(F.first("communities").alias("communities"))
            .select("set", F.explode("communities").alias("community")))
    # A set's own communities are marked in the same sum that scores the others.
    scored = (sets.join(similar, "community").select("set", F.col("other").alias("community"), "similarity", F.lit(False).alias("own"))
              .unionByName(sets.select("set", "community", F.lit(0.0).alias("similarity"), F.lit(True).alias("own")))
              .groupBy("set", "community")
              .agg(F.round(F.sum("similarity"), 9).alias("score"), F.bool_or("own").alias("own"))
              .where(~F.col("own") & (F.col("score") > 0)))
    best = ranked_within(scored, ["set"], [F.col("score").desc(), F.col("community").asc()], k)
    return authors.select("username", "set").join(best, "set").select("username", "rank", "community", "score")
