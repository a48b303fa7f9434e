"""Scan texts for credentials through a trigram index.

From every rule's regular expression follows which trigrams a text must hold to match it: a
Boolean query, here a choice of sets.  One pass over the texts gives the postings of the queried
trigrams.  Each set is joined with the postings of one of its trigrams, and the texts that hold the
others too are searched with the expression itself.  A rule without a necessary trigram searches all
texts where they are read, so only texts that hold a whole set are shuffled; of others, just the spans.
"""

from __future__ import annotations

import re
import re._constants as ops
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.spans import find_spans, no_spans, without_overlap
from forumlens.llm.words import lower_ascii


@dataclass(frozen=True)
class SecretRule:
    """A pattern and the least length of its match, or of its group ``group``."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    # Whole runs only: a search from inside a run can't find more than one from its start.
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]+", 16),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
)


def necessary_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches ``pattern`` holds all of at least one set."""

    def both(a: list[frozenset[str]], b: list[frozenset[str]]) -> list[frozenset[str]]:
        return list(dict.fromkeys(x | y for x in a for y in b))

    def query(items) -> list[frozenset[str]]:
        found, run = [frozenset()], ""
        for op, value in [*items, (None, None)]:
            if op is ops.LITERAL:
                run += chr(value).lower()
                continue
            found = both(found, [frozenset(run[i:i + 3] for i in range(len(run) - 2))])
            run = ""
            if op is ops.SUBPATTERN:
                found = both(found, query(value[3]))
            elif op is ops.BRANCH:
                found = both(found, [q for branch in value[1] for q in query(branch)])
            elif op is ops.MAX_REPEAT and value[0] > 0:
                found = both(found, query(value[2]))
        return found

    return query(parser.parse(pattern))


def trigram_postings(texts: DataFrame, trigrams: set[str]) -> DataFrame:
    """(key, text, grams, gram): a row for each of ``trigrams`` in each text of ``texts`` (key, text), in any case.

    ``grams`` has all that stand in the text.  A lookahead finds them at every character, overlapping
    ones too; it branches by first letter.
    """
    by_letter: dict[str, list[str]] = {}
    for gram in sorted(trigrams):
        by_letter.setdefault(gram[0], []).append(re.escape(gram[1:]))
    pattern = "(?=(" + "|".join(f"{re.escape(a)}(?:{'|'.join(rest)})" for a, rest in by_letter.items()) + "))"
    found = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(pattern), F.lit(1))
    # From explode() of a plain column Spark derives a filter that would search every text twice.
    return texts.select("key", "text", found.alias("grams")).select("*", F.explode(F.array_distinct("grams")).alias("gram"))


def candidates(texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(key, text, a flag for each rule): which rules each text may match by its trigrams; texts that match none are left out.

    With flags rather than a set of rules Spark groups by sorting, which has one text in memory at a time.
    """
    sets = [(kind, min(grams), sorted(grams)) for kind, query in queries.items() for grams in query]
    wanted = texts.sparkSession.createDataFrame(sets, "kind string, gram string, needed array<string>")
    # The table of queries is as small as the list of rules.
    return (trigram_postings(texts, {gram for _, _, grams in sets for gram in grams}).join(F.broadcast(wanted), "gram")
            .where(F.size(F.array_except("needed", "grams")) == 0)
            .groupBy("key").agg(F.first("text").alias("text"), *[F.max(F.col("kind") == kind).alias(kind) for kind in queries]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, base, more).

    ``base`` holds the spans of BASE_RULES by start, ``more`` those of MORE_RULES that don't
    overlap them.  NULL and empty texts have none; repeated rows and NULL ids keep their rows.
    """
    rules = (*BASE_RULES, *MORE_RULES)
    queries = {rule.kind: necessary_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if all(query)}
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("key", F.md5("text"))

    def spans(rule: SecretRule) -> Column:
        def long_enough(value: Column) -> Column:
            part = F.regexp_extract(value, rule.pattern, rule.group) if rule.group else value
            return F.char_length(part) >= rule.least

        test = F.rlike(text, F.lit(rule.pattern if rule.group else f"{rule.pattern}(?<=.{{{rule.least}}})"))
        if rule.kind in indexed:
            test = F.col(rule.kind) & test
        return find_spans(text, rule.kind, rule.pattern, test, long_enough).alias(rule.kind)

    def by_start(rules: tuple[SecretRule, ...]) -> Column:
        rank = {rule.kind: k for k, rule in enumerate(rules)}
        place = F.create_map(*[x for kind, k in rank.items() for x in (F.lit(kind), F.lit(k))])
        parts = [F.coalesce(rule.kind, no_spans()) for rule in rules]
        keyed = F.transform(F.concat(*parts), lambda s: F.struct(s["start"], place[s["kind"]].alias("rank"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda s: s["span"])

    found = candidates(rows.select("key", "text"), indexed).select("key", *[spans(r) for r in rules if r.kind in indexed])
    rows = rows.select("id", "key", *[spans(r) for r in rules if r.kind not in indexed]).join(found, "key", "left")
    rows = rows.select("id", by_start(BASE_RULES).alias("base"), by_start(MORE_RULES).alias("more"))
    more = F.when(F.size("more") > 0, without_overlap(F.col("more"), F.col("base"))).otherwise(no_spans())
    return rows.select(F.col("id").alias(id_column), "base", more.alias("more"))
