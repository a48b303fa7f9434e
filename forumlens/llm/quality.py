"""Reject junk texts by a cascade of rules, the rule that rejects most per second first.

Every rule is a limit on a measure of the text, and a text is kept if it breaks none.  The
verdict doesn't depend on the order, but the work does: a rejected text skips all later rules.
Cost and rejections are therefore measured on a sample first.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import pickle_package_by_value

SYMBOLS = b"#*$%&|<>"
#: Documents on which the order of the rules is chosen.
SAMPLE_DOCS = 500
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMeasures:
    """Measures of one text, each computed when a rule first asks for it.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, b" \t\n\r\x0b\x0c")))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines that hold a word."""
        return sum(bool(line.split()) for line in self.raw.split(b"\n"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that hold a word and equal an earlier line."""
        lines = [line for line in self.raw.split(b"\n") if line.split()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur more than once, the first occurrence included."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:], strict=False))
        if len(set(windows)) == len(windows):
            return 0
        counts, total, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                total += i + 3 - max(end, i)
                end = i + 3
        return total


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextMeasures], bool]


#: Texts that are too short or repeat themselves.
BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: m.n_symbols > 0.2 * m.n_words),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 0.5 * m.n_lines),
    Rule("exclamations", lambda m: m.raw.count(b"!") > 0.5 * m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("capitals", lambda m: len(re.findall(rb"[A-Z]", m.raw)) > 0.4 * m.word_chars),
)


def cascade_order(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on ``texts``, the highest first."""
    gain = {}
    for rule in rules:
        measures = [TextMeasures(t) for t in texts]
        start = time.perf_counter()
        rejected = sum(rule.rejects(m) for m in measures)
        gain[rule.name] = rejected / max(time.perf_counter() - start, 1e-9)
    return tuple(sorted(rules, key=lambda r: (-gain[r.name], r.name)))


def first_broken(measures: TextMeasures, cascade: tuple[Rule, ...]) -> str | None:
    """The name of the first rule of ``cascade`` that rejects the text."""
    return next((rule.name for rule in cascade if rule.rejects(measures)), None)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS, measures: bool = False,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, kept, failed_rule).

    ``failed_rule`` is a rule that the text breaks, NULL if it is kept.  With ``measures`` the
    columns of MEASURES follow, computed for every text.  The order of the rules is chosen on
    ``sample_docs`` documents.  NULL and empty texts have no words and fail; repeated rows and
    NULL ids keep their rows.
    """
    pickle_package_by_value()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    cascade = cascade_order([r["text"] for r in texts.select("text").limit(sample_docs).collect()], rules)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [TextMeasures(t if isinstance(t, str) else "") for t in frame["text"]]
            rows = []
            for m in own:
                failed = first_broken(m, cascade)
                rows.append((failed is None, failed, *[getattr(m, k) for k in MEASURES if measures]))
                m.__dict__.clear()
            out = pd.DataFrame(rows, columns=["kept", "failed_rule", *[k for k in MEASURES if measures]])
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    schema = "id long, kept boolean, failed_rule string" + "".join(f", {k} long" for k in MEASURES if measures)
    return texts.mapInPandas(judge, schema).withColumnRenamed("id", id_column)
