"""Full-text search over posts: a stored index of words, and many searches answered at once.

The index holds one row per word and post.  It lies in folders by word hash, sorted by word, so a
search reads the folders of its words instead of all posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.text import tokens
from forumlens.operators.common import broadcast_if_small, ranked_within

#: Folders of an index.
BUCKETS = 64

POSTING_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("occurrences", T.LongType()), T.StructField("post_words", T.IntegerType()),
    T.StructField("bucket", T.IntegerType())])
TOTALS_SCHEMA = T.StructType([T.StructField("posts", T.LongType()), T.StructField("mean_words", T.DoubleType())])

# Weighting of BM25: how soon repetitions stop counting, and how much long posts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def _bucket(term):
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def write_search_index(posts: DataFrame, path: str) -> None:
    """Index the words of titles and texts of ``posts`` (id, title, text; one row per id) at ``path``.

    Rows are dealt by word and id, so that a word found in most posts is written by many tasks.
    """
    words = posts.select("id", F.concat(F.coalesce(tokens(F.col("title")), F.array()),
                                        F.coalesce(tokens(F.col("text")), F.array())).alias("words"))
    words.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("words")).alias("mean_words")).write.parquet(f"{path}/totals")
    postings = (words.select("id", F.size("words").alias("post_words"), F.explode("words").alias("term"))
                .groupBy("id", "post_words", "term").agg(F.count(F.lit(1)).alias("occurrences"))
                .withColumn("bucket", _bucket(F.col("term"))))
    place = ["bucket", "term", "id"]
    (postings.repartitionByRange(*place).sortWithinPartitions(*place)
     .write.partitionBy("bucket").parquet(f"{path}/postings"))


def search_posts(spark: SparkSession, path: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best posts of the index at ``path`` for each of ``searches`` (search, text).

    A post matches if it holds any word of the text.  Rare words weigh more, and so do words repeated
    within a short post (BM25).  Ranked by the score rounded to 6 decimals, then by id.  Searches
    without words give no rows.
    """
    # Read for folders, words and scores.
    wanted = searches.select("search", F.explode(tokens(F.col("text"))).alias("term")).distinct().checkpoint()
    # At most one number per folder of the index.
    buckets = [r[0] for r in wanted.select(_bucket(F.col("term"))).distinct().collect()]
    postings = (spark.read.schema(POSTING_SCHEMA).parquet(f"{path}/postings").where(F.col("bucket").isin(buckets))
                .join(broadcast_if_small(wanted.select("term").distinct()), "term", "left_semi"))
    posts, mean_words = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals").first()
    holding = F.col("holding")
    rarity = (postings.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
              .select("term", F.log(1 + (F.lit(posts) - holding + 0.5) / (holding + 0.5)).alias("rarity")).checkpoint())
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("post_words") / F.lit(mean_words)
    weight = (F.col("rarity") * (SATURATION + 1) * F.col("occurrences")
              / (F.col("occurrences") + SATURATION * length))
    scores = (postings.join(broadcast_if_small(wanted.join(rarity, "term")), "term")
              .groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score")))
    return ranked_within(scores, ["search"], [F.col("score").desc(), F.col("id").asc()], k).select(
        "search", "rank", "id", "score")
