"""Find benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  Containment of a whole window
needs every one of its words, so a prefix of one word is enough to find all candidates: the
word of the window that is rarest in the corpus.  Only the places where that word stands are
candidates; length and position bounds discard those whose window would stick out of the
document, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import free_name
from forumlens.llm.words import word_array

#: Windows that one pass over the documents looks for; the table of a pass is broadcast.
WINDOWS_PER_PASS = 100_000


def item_windows(items: DataFrame, window: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The distinct windows of ``items`` as (window, item_ids).

    An item with fewer words than ``window`` is one shorter window; one without words has none.
    """
    words = items.select(F.col(id_column).cast("string").alias("item_id"), word_array(F.col(text_column)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (words.where(F.size("w") > 0)
            .select("item_id", "w", F.explode(starts).alias("start"))
            .select("item_id", F.slice("w", F.col("start"), window).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def anchored_windows(docs: DataFrame, windows: DataFrame, text_column: str = "text") -> DataFrame:
    """Each window with its rarest word: (anchor, offset, window, item_ids).

    Rarity is the number of occurrences in all of ``docs``.  Windows with a word that no
    document has are left out, as they can't occur.
    """
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("offset", "word"))
    vocabulary = placed.select("word").distinct()
    counts = (docs.select(F.explode(word_array(F.col(text_column))).alias("word"))
              .join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    rarest = F.min_by(F.struct("word", "offset"), F.struct(F.coalesce("n", F.lit(0)), "word", "offset"))
    return (placed.join(counts, "word", "left").groupBy("window")
            .agg(rarest.alias("a"), F.first("item_ids").alias("item_ids"), F.min(F.coalesce("n", F.lit(0))).alias("n"))
            .where("n > 0")
            .select(F.col("a.word").alias("anchor"), F.col("a.offset").alias("offset"), "window", "item_ids"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Every place of ``docs`` where a window of ``items`` occurs, one row per document.

    Returns (``id_column``, text_key, n_words, n_hit, item_ids, spans): ``n_hit`` counts the
    words inside any occurrence, ``spans`` lists the occurrences as [start, end) in words and
    ``item_ids`` the items, sorted as text.  ``text_key`` is the MD5 of the text.

    NULL and empty texts have no words and no hits.  Repeated rows and repeated or NULL ids
    give one row each.  Without items, or without documents, nothing is hit.  NULL item ids
    still mark words, but aren't listed.  Other columns of either table are ignored.
    """
    windows = item_windows(items, window, text_column="text").checkpoint()
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    texts = docs.select(F.col(id_column).alias("id"), F.md5(F.coalesce(text_column, F.lit(""))).alias("text_key"),
                        word_array(F.col(text_column)).alias("words"))
    # The empty word closes every document: its row in the anchor table lets one row of each
    # document through, whose position is the number of words.
    tokens = texts.select("id", "text_key", "words", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word"))
    found = None
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        anchors = anchored_windows(docs, part, text_column)
        if k == 0:
            end = anchors.sparkSession.range(1).select(
                F.lit("").alias("anchor"), F.lit(0).alias("offset"), F.lit(None).cast("array<string>").alias("window"),
                F.lit(None).cast("array<string>").alias("item_ids"))
            anchors = anchors.unionByName(end)
        start, length = F.col("at") - F.col("offset"), F.size("window")
        fits = (start >= 0) & (start + length <= F.size("words"))
        same = F.when(fits, F.slice("words", start + 1, length) == F.col("window")).otherwise(False)
        hits = (tokens.join(F.broadcast(anchors), F.col("word") == F.col("anchor"))
                .where(F.col("window").isNull() | same)
                .select("id", "text_key", "at", "item_ids",
                        F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end")))
                        .alias("span")))
        found = hits if found is None else found.unionByName(hits)
    closing = F.col("span").isNull()
    rows = found.groupBy("id", "text_key").agg(
        F.sum(F.when(closing, 1).otherwise(0)).alias("copies"), F.max(F.when(closing, F.col("at"))).alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("item_ids").alias("sets"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"),
                              F.greatest(s["end"], x["end"]).alias("end")), lambda s: s["n"])
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_column), "text_key", F.col("n_words").cast("long"),
                    covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("sets"))).alias("item_ids"), "spans"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a window of ``items``; all columns stay.

    NULL and empty texts stay, and repeated rows stay or go together.
    """
    key = free_name(docs, "text_key")
    bad = find_passages(docs.select(F.lit(0).alias("doc_id"), text_column), items, window, text_column=text_column)
    bad = bad.where("n_hit > 0").select(F.col("text_key").alias(key)).distinct()
    return docs.join(bad, F.md5(F.coalesce(docs[text_column], F.lit(""))) == F.col(key), "left_anti")
