"""Word statistics over stored posts: frequent terms, tf-idf keywords, near-copy titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import tokens
from forumlens.operators.common import broadcast_if_small, ranked_within


def title_term_counts(posts: DataFrame, k: int = 20) -> DataFrame:
    """Per community, the ``k`` most frequent title words (ties by word)."""
    words = posts.select("community", F.explode(tokens(F.col("title"))).alias("term"))
    counts = words.groupBy("community", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = ranked_within(counts, ["community"], [F.col("occurrences").desc(), F.col("term").asc()], k)
    return top.select("community", "rank", "term", "occurrences")


def community_keywords_tfidf(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the ``k`` words with the highest tf-idf.

    Each community is one document made of the titles and bodies of its posts:
    tf = term count / document length, idf = ln(N / documents holding the term).
    """
    words = posts.select(
        "community",
        F.explode(F.concat(tokens(F.col("title")), F.coalesce(tokens(F.col("text")), F.array()))).alias("term"))
    # Read three times below (lengths, document frequencies, scores): materialize once.
    counts = words.groupBy("community", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    lengths = counts.groupBy("community").agg(F.sum("n").alias("doc_len"))
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = posts.select("community").distinct().count()
    scored = (counts.join(broadcast_if_small(lengths), "community")
              .join(doc_freq, "term")
              .withColumn("tfidf", (F.col("n") / F.col("doc_len")) * F.log(F.lit(float(n_docs)) / F.col("df"))))
    top = ranked_within(scored, ["community"], [F.col("tfidf").desc(), F.col("term").asc()], k)
    return top.select("community", "rank", "term", "tfidf")


def title_shingles(posts: DataFrame, size: int = 3) -> DataFrame:
    """(id, shingles): distinct runs of ``size`` consecutive title words, or the word set
    as a single shingle when the title has fewer words.  Titles without words are dropped."""
    t = posts.select("id", tokens(F.col("title")).alias("w")).where(F.size("w") > 0)
    n = F.size("w")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))),
        lambda i: F.array_join(F.slice("w", i + 1, size), " "))
    short = F.array(F.array_join(F.array_sort(F.array_distinct("w")), " "))
    return t.select("id", F.array_distinct(F.when(n >= size, grams).otherwise(short)).alias("shingles"))


#: Posts with equal titles that are paired with others as one block.
BLOCK_POSTS = 1_000


def member_pairs(group_pairs: DataFrame, members: DataFrame, block: int = BLOCK_POSTS) -> DataFrame:
    """(x, y, jaccard): all pairs of posts of the groups that ``group_pairs`` (ga, gb, jaccard) names.

    ``members`` has (gid, id).  A group paired with itself gives each pair of its posts once.  Large
    groups are cut into blocks of about ``block`` posts, and every two blocks are paired on their own,
    so one title posted very often is spread over many tasks.
    """
    sizes = members.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    large = broadcast_if_small(sizes.where(F.col("blocks") > 1))
    placed = members.join(large, "gid", "left").select(
        "gid", "id", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).alias("block"))
    blocks = placed.groupBy("gid", "block").agg(F.collect_list("id").alias("ids"))
    a, b = (blocks.toDF(f"g{k}", f"block_{k}", f"ids_{k}") for k in "ab")
    paired = (group_pairs.join(a, "ga").join(b, "gb")
              .where((F.col("ga") != F.col("gb")) | (F.col("block_a") <= F.col("block_b")))
              .repartition("ga", "block_a", "gb", "block_b"))
    same = (F.col("ga") == F.col("gb")) & (F.col("block_a") == F.col("block_b"))
    return (paired.select(same.alias("same"), "jaccard", "ids_b", F.explode("ids_a").alias("x"))
            .select("same", "jaccard", "x", F.explode("ids_b").alias("y"))
            .where(~F.col("same") | (F.col("x") < F.col("y"))).select("x", "y", "jaccard"))


def near_duplicate_pairs(posts: DataFrame, threshold: float = 0.8, block: int = BLOCK_POSTS) -> DataFrame:
    """Pairs of posts (id_a < id_b) whose title shingle sets have Jaccard >= ``threshold``.

    Exact, by prefix filtering: shingles are ordered from rarest to most common, and two
    sets reaching the threshold share one of the first |s| - ceil(t*|s|) + 1 shingles of
    each.  Candidates are formed between distinct shingle sets only; posts with identical
    sets are paired with each other directly (Jaccard 1).
    """
    sh = title_shingles(posts).withColumn("shingles", F.array_sort("shingles"))
    keyed = sh.withColumn(
        "gid", F.struct(F.xxhash64("shingles").alias("h1"), F.hash("shingles").alias("h2"))).checkpoint()
    sets = keyed.select("gid", "shingles").dropDuplicates(["gid"])
    exploded = sets.select("gid", F.explode("shingles").alias("s"))
    freq = exploded.groupBy("s").agg(F.count(F.lit(1)).alias("f"))
    ordered = (exploded.join(freq, "s")
               .groupBy("gid").agg(F.array_sort(F.collect_list(F.struct("f", "s"))).alias("o")))
    size = F.size("o")
    # A hair below the product, so rounding can only lengthen prefixes, never lose a pair.
    prefix_len = size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)).cast("int") + 1
    prefixes = (ordered.select("gid", size.alias("n"), F.explode(F.slice("o", F.lit(1), prefix_len)).alias("p"))
                .select("gid", "n", F.col("p.s").alias("s")))
    left, right = prefixes.alias("l"), prefixes.alias("r")
    cand = (left.join(right, (F.col("l.s") == F.col("r.s")) & (F.col("l.gid") < F.col("r.gid"))
                      & (F.col("l.n") >= F.lit(threshold) * F.col("r.n") - F.lit(1e-9))
                      & (F.col("r.n") >= F.lit(threshold) * F.col("l.n") - F.lit(1e-9)))
            .select(F.col("l.gid").alias("ga"), F.col("r.gid").alias("gb")).distinct())
    sa = sets.select(F.col("gid").alias("ga"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("gid").alias("gb"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    set_pairs = (cand.join(sa, "ga").join(sb, "gb")
                 .withColumn("jaccard", (inter / (F.size("sa") + F.size("sb") - inter)).cast("double"))
                 .where(F.col("jaccard") >= threshold)
                 .select("ga", "gb", "jaccard"))
    repeated = keyed.groupBy("gid").count().where(F.col("count") > 1)
    within = repeated.select(F.col("gid").alias("ga"), F.col("gid").alias("gb"), F.lit(1.0).alias("jaccard"))
    pairs = member_pairs(set_pairs.unionByName(within), keyed.select("gid", "id"), block)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")
