"""Find licence notices by a positional index of the rarest licence words.

Each notice template is indexed by its words that are rarest in the corpus, with their positions.
A text is looked up by all of these that it holds.  Where enough of them agree, within a few words, on
where the template would start, the words there are aligned with the whole template, so that a
notice is found with words inserted, changed or left out.  It counts only if its key phrase stands
there word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.words import word_list
from forumlens.session import pickle_package_by_value

#: Phrases that name a licence by themselves, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Template:
    """A notice, its label, and the phrase of it that must be there."""

    label: str
    notice: str
    key: str


TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation", "gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
             "creative commons attribution sharealike"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution 4 0"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to "
             "this work", "waived all copyright and related or neighboring rights"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
             "general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
             "general public license as published by the free software foundation", "gnu affero general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies",
             "distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("boost", "distributed under the boost software license version 1 0", "boost software license"),
    Template("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
             "eclipse public license"),
    Template("ofl", "this font software is licensed under the sil open font license version 1 1", "sil open font license"),
)
#: Share of a template's words that must stand there in order.
COVERAGE = 0.7
#: Words that may be inserted into a notice, or be missing from it.
SLACK = 6
MATCH_SCHEMA = ("id long, n_words long, matches array<struct<label:string,is_phrase:boolean,start:long,"
                "n_words:int,score:double>>")


def licence_word_weights(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text_column: str = "text") -> dict[bytes, float]:
    """The inverse document frequency of every template word, over all of ``docs``."""
    pickle_package_by_value()
    vocabulary = frozenset(w for t in templates for w in word_list(t.notice))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(vocabulary.intersection(word_list(text if isinstance(text, str) else "")))
                seen[b""] += 1
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    rows = (docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    counts = {bytes(r["word"]): r["n"] for r in rows}
    return {w: math.log((counts.get(b"", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


class LicenceIndex:
    """Postings of the template words, and the search in one text."""

    def __init__(self, weights: dict[bytes, float], templates: tuple[Template, ...] = TEMPLATES):
        self.templates = [(t.label, word_list(t.notice), b" " + b" ".join(word_list(t.key)) + b" ") for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.anchors = []
        for k, (_, words, _) in enumerate(self.templates):
            rare = sorted(set(words), key=lambda w: (-weights[w], w))[:4]
            self.anchors.append(len(rare))
            for at, w in enumerate(words):
                if w in rare:
                    self.postings[w].append((k, at))
        self.phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
        # A text with none of these words has neither a notice nor a phrase.
        self.rare = frozenset(self.postings).union(p.split()[-1] for p, _ in self.phrases)

    def search(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """(label, is phrase, first word, words, score) of every phrase and notice in ``words``."""
        if self.rare.isdisjoint(words):
            return []
        found = []
        joined = b" " + b" ".join(words) + b" "
        for phrase, label in self.phrases:
            at, first, counted = joined.find(phrase), 0, 0
            while at >= 0:
                first += joined.count(b" ", counted, at)
                counted = at
                found.append((label, True, first, phrase.count(b" ") - 1, 1.0))
                at = joined.find(phrase, at + 1)
        votes: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for i, w in enumerate(words):
            for k, at in self.postings.get(w, ()):
                votes[k].append((i - at, w))
        for k, starts in votes.items():
            found += self.notices(k, sorted(starts), words)
        return sorted(found, key=lambda m: (m[2], m[0], not m[1], m[3]))

    def notices(self, k: int, starts: list[tuple[int, bytes]], words: list[bytes]) -> Iterator[tuple[str, bool, int, int, float]]:
        """Where template ``k`` stands, given the sorted starts that its anchor words speak for."""
        label, notice, key = self.templates[k]
        near: Counter = Counter()
        first, last = 0, 0
        while first < len(starts):
            start = starts[first][0]
            while last < len(starts) and starts[last][0] <= start + SLACK:
                near[starts[last][1]] += 1
                last += 1
            match = self.aligned(notice, key, max(0, start), words[max(0, start):start + len(notice) + SLACK]) if 2 * len(near) >= self.anchors[k] else None
            if match:
                yield label, False, *match
                near.clear()
                first = last
            else:
                near[starts[first][1]] -= 1
                near += Counter()
                first += 1

    @staticmethod
    def aligned(notice: list[bytes], key: bytes, low: int, here: list[bytes]) -> tuple[int, int, float] | None:
        """(first word, words, share of ``notice`` found in order) if ``here``, which begins at ``low``, holds the notice."""
        if key not in b" " + b" ".join(here) + b" ":
            return None
        blocks = [b for b in SequenceMatcher(None, here, notice, autojunk=False).get_matching_blocks() if b.size]
        score = sum(b.size for b in blocks) / len(notice)
        if score < COVERAGE:
            return None
        return low + blocks[0].a, blocks[-1].a + blocks[-1].size - blocks[0].a, score


def find_licences(docs: DataFrame, weights: dict[bytes, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, n_words, matches).

    ``matches`` lists every phrase and notice with its label, first word, length and score,
    the share of the notice's words found in order.  NULL and empty texts have no words and no
    matches; repeated rows and NULL ids keep their rows.
    """
    pickle_package_by_value()

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenceIndex(weights)
        names = ("label", "is_phrase", "start", "n_words", "score")
        for frame in frames:
            sizes, matches = [], []
            for text in frame["text"]:
                words = word_list(text if isinstance(text, str) else "")
                sizes.append(len(words))
                matches.append([dict(zip(names, m, strict=True)) for m in index.search(words)])
            yield pd.DataFrame({"id": frame["id"], "n_words": sizes, "matches": matches})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(search, MATCH_SCHEMA).withColumnRenamed("id", id_column)
