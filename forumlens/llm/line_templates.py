"""Drop boilerplate lines by a tree of log templates.

A line is parsed at a fixed depth: by its number of words (what stands between blanks) and its first
words.  Words that hold a digit are variable fields, if enough other words remain to tell the line
by.  In a leaf, the words that few of its lines have in a place, compared with most words of a line, are
variable fields as well.  Lines that differ only in a date, a number or a name thus share a template.
A template that recurs in unrelated documents is boilerplate, and its lines are dropped.  Where only the
template recurs, or little of it is fixed, it must do so in twice as many: sentences begin and end alike by chance.

Copies of a document share most of their lines.  These aren't boilerplate, and dropping them
would lose the text, so the texts that hold a template are counted by family.  A text with enough
lines of its own is a family by itself, however many lines it shares with others.  Edited copies
have few, and are known by a line that about as many texts hold as there are copies.  Lines are
compared by how they begin and end here, as edits may add or remove words between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.spans import once
from forumlens.llm.storage import free_name, stored
from forumlens.operators.common import broadcast_if_small

LEADING_WORDS = 3
LEAST_DOCS = 3
#: Share of the words that all lines of a template have in common, where names or the like vary.
FIXED_SHARE = 0.7
#: Fixed words by which a line with numbers is known; with fewer the numbers must agree as well.
LEAST_FIXED = 2
#: Fixed words that don't come together by chance.
TELLING_WORDS = 5
#: A text of which more than this share stands in no other text isn't a copy.
OWN_SHARE = 0.4
#: Words at either end by which a line is known in an edited copy.
END_WORDS = 4
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
FIELD = "<*>"


def masked(line: Column) -> Column:
    """``line`` with a field for each word that holds a digit."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, VARIABLE, FIELD)).otherwise(line)


def split_lines(texts: DataFrame) -> DataFrame:
    """(key, at, raw, line, leaf): the lines of ``texts`` (text) that aren't blank, as they stand and masked."""
    line = F.col("line")
    n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (texts.select(F.xxhash64("text").alias("key"), F.posexplode(F.split("text", "\n")).alias("at", "raw"))
            .where(F.trim("raw") != "").withColumn("line", masked(F.col("raw")))
            .withColumn("leaf", F.xxhash64(n_words, F.substring_index(line, " ", LEADING_WORDS))))


def parsed_lines(texts: DataFrame) -> DataFrame:
    """(key, at, leaf, template, weak, size, ends): each line's place in the tree, without its text.

    ``weak`` templates are known by few fixed words, ``size`` is the length of the line, and ``ends`` are hashes
    of its first and last words.
    """
    line, has_field = F.col("line"), F.contains("line", F.lit(FIELD))
    words = F.split(line, " ")
    fixed = F.when(has_field, F.size(F.filter(words, lambda w: (w != FIELD) & (w != ""))))
    telling = (fixed >= LEAST_FIXED) & (2 * fixed >= F.size(words))
    return split_lines(texts).select(
        "key", "at", "leaf", F.xxhash64("leaf", F.when(has_field & ~telling, F.col("raw")).otherwise(line)).alias("template"),
        F.when(has_field, telling & (fixed < TELLING_WORDS)).otherwise(False).alias("weak"), F.length(line).cast("long").alias("size"),
        F.array(F.xxhash64(F.lit(0), F.substring_index(line, " ", END_WORDS)),
                F.xxhash64(F.lit(1), F.substring_index(line, " ", -END_WORDS))).alias("ends"))


def merged_templates(texts: DataFrame, parsed: DataFrame, least_docs: int) -> DataFrame:
    """(template, merged): the common template of lines that differ in a few places.

    A word of a line is fixed if as many lines of its leaf have it in that place as have most of the
    line's words.  One count of words by leaf and place thus finds the fields of all templates of a leaf.
    """
    several = stored(parsed.groupBy("leaf").agg(F.count("*").alias("n"), F.min("template").alias("low"), F.max("template").alias("high"))
                     .where((F.col("n") >= least_docs) & (F.col("low") < F.col("high"))).select("leaf"))
    lines = stored(split_lines(texts).join(broadcast_if_small(several), "leaf", "left_semi")
                   .select("leaf", F.xxhash64("leaf", "line").alias("template"),
                           F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words")).dropDuplicates(["template"]))
    placed = lines.select("leaf", "template", F.posexplode("words").alias("at", "word"))
    common = placed.groupBy("leaf", "at", "word").agg(F.count("*").alias("n"))
    counted = (placed.join(common, ["leaf", "at", "word"]).groupBy("leaf", "template")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word", "n"))).alias("words")))
    counts = F.reverse(F.array_sort(F.transform("words", lambda w: w["n"])))
    most = F.get(counts, F.ceil(FIXED_SHARE * F.size("words")).cast("int") - 1)
    # The hash of each fixed word in its place, 0 for a field.
    known = once(most, lambda m: F.when(m >= least_docs, F.transform(
        "words", lambda w: F.when((w["n"] >= m) & (w["word"] != F.xxhash64(F.lit(FIELD))), w["word"]).otherwise(0))))
    found = counted.select("leaf", "template", known.alias("known"), F.size("words").alias("n")).where("known IS NOT NULL")
    fixed = F.size(F.array_remove("known", F.lit(0).cast("long")))
    return (found.withColumn("fixed", fixed).where((F.col("fixed") < F.col("n")) & (F.col("fixed") >= TELLING_WORDS))
            .select("template", F.xxhash64("leaf", "known").alias("merged")))


def text_families(ends: DataFrame) -> DataFrame:
    """(key, family) of the texts that are copies of others; every other text is its own family.

    ``ends``: (key, end, size), one row for each line end of a text, with the length of its line.
    """
    common = ends.groupBy("end").agg(F.count("*").alias("n")).where("n > 1")
    total = ends.groupBy("key").agg(F.sum("size").alias("total"))
    shared = (ends.join(common, "end").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "end", "size"))).alias("shared"))
              .join(total, "key"))
    # The ends in order of their spread, the text's own first: how many texts hold the one at OWN_SHARE of the text?
    own = F.col("total") - F.aggregate("shared", F.lit(0).cast("long"), lambda size, x: size + x["size"])
    start = F.struct(own.alias("size"), F.when(own > OWN_SHARE * F.col("total"), F.lit(1).cast("long")).alias("n"))
    spread = F.aggregate("shared", start, lambda seen, x: F.struct(
        (seen["size"] + x["size"]).alias("size"),
        F.coalesce(seen["n"], F.when(seen["size"] + x["size"] > OWN_SHARE * F.col("total"), x["n"])).alias("n")))["n"]
    # Other lines of the copies stand in about as many texts; some copies lack one or the other.
    mark = once(F.struct(spread.alias("n"), F.col("shared")), lambda text: F.when(text["n"] > 1, F.array_min(F.transform(
        F.filter(text["shared"], lambda x: (x["n"] >= text["n"]) & (x["n"] * (1 - OWN_SHARE) <= text["n"])), lambda x: x["end"]))))
    marks = stored(shared.select("key", mark.alias("mark"), F.col("shared.end").alias("ends")).where("mark IS NOT NULL"))
    # Copies that lack the line by which the others are known have another one, which the others hold too.
    same = (marks.select("mark", F.explode("ends").alias("end")).groupBy("end", "mark").agg(F.count("*").alias("n"))
            .join(marks.select(F.col("mark").alias("end")).distinct(), "end", "left_semi")
            .groupBy(F.col("end").alias("mark")).agg(F.max(F.struct("n", "mark"))["mark"].alias("family")))
    return marks.select("key", "mark").join(same, "mark").select("key", "family")


def drop_recurring_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, text_column: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, and the column ``n_dropped`` (replaced if present).

    A line that isn't blank goes if it stands in texts of ``least_docs`` families or more, but for
    numbers in it, or if its template does in twice as many.  All rows and other columns stay; a text
    may become empty.  NULL texts stay NULL; equal texts count once and get equal results.
    """
    key = F.xxhash64(F.col(text_column))
    texts = docs.select(F.col(text_column).alias("text"))
    parsed = stored(parsed_lines(texts))
    places = parsed.select("key", "at", "template", "weak")
    merged = merged_templates(texts, parsed, 2 * least_docs)
    places = stored(places.unionByName(places.join(merged, "template").select(
        "key", "at", F.col("merged").alias("template"), F.lit(True).alias("weak"))))
    ends = stored(parsed.select("key", F.explode("ends").alias("end"), "size").groupBy("key", "end").agg(F.max("size").alias("size")))
    recurring = (places.select("key", "template", "weak").distinct().join(text_families(ends), "key", "left")
                 .select("template", "weak", F.coalesce("family", "key").alias("family")).distinct()
                 .groupBy("template", "weak").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= F.when(F.col("weak"), 2 * least_docs).otherwise(least_docs)))
    text_key, lines = free_name(docs, "text_key"), free_name(docs, "cut_lines")
    cut = places.join(recurring, ["template", "weak"]).groupBy(F.col("key").alias(text_key)).agg(F.collect_set("at").alias(lines))
    marked = docs.withColumn(text_key, key).join(cut, text_key, "left")
    kept = F.filter(F.split(F.col(text_column), "\n"), lambda line, at: ~F.array_contains(lines, at))
    text = F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    return marked.select(*[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "n_dropped"],
                         F.when(F.col(lines).isNull(), 0).otherwise(F.size(lines)).alias("n_dropped"))
