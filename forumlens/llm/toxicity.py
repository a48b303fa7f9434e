"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Each line of a text is a chain of words with two states, toxic and other.  A word's evidence
is the sum of the weights of its features (the word, its first letters); the chain adds
weights for moving between the states.  Forward-backward gives every word's probability of
being toxic; a document's score is a logistic function of these probabilities.

Labels exist for documents only, so words get theirs from them: a word of a toxic document is
toxic if it is far more frequent in toxic than in clean documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.llm.words import word_list
from forumlens.session import pickle_package_by_value

#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_DOCS = 2_000
#: Lines of these documents that the chain is fitted on, at most, and words in one.
TRAINING_CHAINS = 40_000
CHAIN_WORDS = 200
PREFIX_LETTERS = (4, 6)
#: Texts that are tagged together.
TEXTS_AT_ONCE = 200
#: Lines of labelled texts that a task holds before it sends them on (those of one text more, at most).
LINES_AT_ONCE = 2_000
#: Matrix cells of one forward-backward pass.
CELLS = 250_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCORE_SCHEMA = "id long, score double, spans array<struct<start:int,end:int,probability:double>>"


@dataclass
class ToxicityModel:
    """Feature weights, the bias of the toxic state, 2x2 transition weights, document weights."""

    weights: dict[bytes, float]
    bias: float
    moves: np.ndarray
    document: np.ndarray


def word_features(word: bytes) -> list[bytes]:
    """The word itself and its first letters, told apart by a leading byte."""
    letters = word.decode("utf-8", "replace")
    return [b"=" + word] + [b"^" + letters[:n].encode() for n in PREFIX_LETTERS if len(letters) > n]


class WordScores(dict):
    """The evidence of each word seen, computed once; forgets all when it has grown large."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 100_000:
            self.clear()
        score = self[word] = float(sum(self.weights.get(f, 0.0) for f in word_features(word)))
        return score


def batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of chains of like length, padded to at most CELLS cells (or one chain)."""
    order = np.argsort(lengths, kind="stable")[::-1]
    start = 0
    while start < len(order):
        n = max(1, CELLS // max(1, int(lengths[order[start]])))
        yield order[start:start + n]
        start += n


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected number of moves between states.

    ``evidence`` holds a chain in each row, padded on the right.  With two states it is enough
    to carry the ratio of the toxic to the other state along the chains.
    """
    rows, steps = evidence.shape
    (stay, enter), (leave, remain) = np.exp(moves)
    emit = np.exp(np.clip(evidence.T, -30, 30))
    ahead, back = np.empty((steps, rows)), np.ones((steps, rows))
    ahead[0] = emit[0]
    for t in range(1, steps):
        ahead[t] = emit[t] * (enter + ahead[t - 1] * remain) / (stay + ahead[t - 1] * leave)
    inside = np.arange(1, steps + 1)[:, None] < lengths
    for t in range(steps - 2, -1, -1):
        later = emit[t + 1] * back[t + 1]
        back[t] = np.where(inside[t], (leave + remain * later) / (stay + enter * later), 1.0)
    odds = ahead * back
    toxic = np.where(np.arange(steps)[:, None] < lengths, odds / (1 + odds), 0.0)
    now, later = ahead[:-1], (emit * back)[1:]
    pairs = np.stack([np.full_like(now, stay), enter * later, now * leave, now * remain * later])
    pairs *= inside[:-1] / pairs.sum(0)
    return toxic.T, pairs.sum((1, 2)).reshape(2, 2)


@dataclass
class Chain:
    """A line to learn from: its number of words, its known features by place, and its toxic places."""

    n: int
    at: np.ndarray
    feature: np.ndarray
    toxic: np.ndarray


def fit_chain(chains: list[Chain], n_features: int, rounds: int = 40) -> tuple[np.ndarray, float, np.ndarray]:
    """Feature weights, bias and moves that make the labels likeliest (adaptive gradient steps)."""
    lengths = np.array([c.n for c in chains])
    weights, bias, moves = np.zeros(n_features), -2.0, np.zeros((2, 2))
    groups = []
    for own in batches(lengths):
        mine = [chains[i] for i in own]
        row = np.repeat(np.arange(len(own)), [len(c.at) for c in mine])
        at, feature = np.concatenate([c.at for c in mine]), np.concatenate([c.feature for c in mine])
        y = np.zeros((len(own), int(lengths[own].max())))
        seen = np.zeros((2, 2))
        for r, c in enumerate(mine):
            y[r, c.toxic] = 1
            labels = y[r, :c.n].astype(int)
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
        groups.append((row, at, feature, y, seen, lengths[own]))
    squares = [np.full(n_features, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        slopes = [-0.1 * weights, 0.0, -0.1 * moves]
        for row, at, feature, y, seen, n in groups:
            evidence = np.full(y.shape, bias)
            np.add.at(evidence, (row, at), weights[feature])
            toxic, expected = forward_backward(evidence, n, moves)
            gap = y - toxic
            slopes[0] += np.bincount(feature, gap[row, at], n_features)
            slopes[1] += gap.sum()
            slopes[2] += seen - expected
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        weights, bias, moves = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weights, bias, moves), slopes, squares, strict=True))
    return weights, float(bias), moves


def tag(texts: list[str | None], model: ToxicityModel) -> Iterator[tuple[np.ndarray, int]]:
    """For each text, its words' probabilities of being toxic as (word number, probability) rows,
    and its number of words.

    A line none of whose words has a known feature holds no evidence and gives no rows.
    """
    scores = WordScores(model.weights)
    for k in range(0, len(texts), TEXTS_AT_ONCE):
        yield from tag_some(texts[k:k + TEXTS_AT_ONCE], model, scores)


def tag_some(texts: list[str | None], model: ToxicityModel, scores: WordScores) -> Iterator[tuple[np.ndarray, int]]:
    """:func:`tag` for few texts, whose chains are in memory together."""
    lines, owners, sizes = [], [], []
    for i, text in enumerate(texts):
        n = 0
        for line in (text or "").split("\n"):
            words = word_list(line)
            evidence = list(map(scores.__getitem__, words))
            if any(evidence):
                lines.append(np.array(evidence) + model.bias)
                owners.append((i, n))
            n += len(words)
        sizes.append(n)
    found: dict[int, list[np.ndarray]] = {}
    lengths = np.array([len(x) for x in lines], dtype=np.int64)
    for own in batches(lengths):
        padded = np.zeros((len(own), int(lengths[own].max())))
        for r, k in enumerate(own):
            padded[r, :lengths[k]] = lines[k]
        toxic, _ = forward_backward(padded, lengths[own], model.moves)
        for r, k in enumerate(own):
            i, first = owners[k]
            found.setdefault(i, []).append(np.column_stack([first + np.arange(lengths[k]), toxic[r, :lengths[k]]]))
    for i, n in enumerate(sizes):
        yield (np.concatenate(found[i]) if i in found else np.empty((0, 2))), n


def document_features(marginals: np.ndarray, n_words: int) -> list[float]:
    """What the document score sees: the highest probability, and the expected toxic words."""
    p = marginals[:, 1]
    total = float(p.sum())
    return [1.0, float(p.max(initial=0.0)), math.log1p(total), min(1.0, 10 * total / max(1, n_words))]


def document_score(marginals: np.ndarray, n_words: int, model: ToxicityModel) -> float:
    """The probability that a text with these words is toxic."""
    z = float(np.dot(document_features(marginals, n_words), model.document))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a small ridge."""
    b = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ b
        b = b + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return b


def telling_features(texts: DataFrame, n: tuple[int, int]) -> dict[bytes, float]:
    """Features that stand in at least 0.5 % of the toxic ``texts`` (text, toxic), far more often than in
    clean ones, with the logarithm of that ratio.  ``n``: clean and toxic texts."""
    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                found = {f for w in set(word_list(text)) for f in word_features(w)}
                yield pd.DataFrame({"feature": list(found), "toxic": toxic})

    def share(count: Column, total: int) -> Column:
        return F.log((count + 0.5) / F.lit(total + 1.0))

    counts = (texts.select("text", "toxic").mapInPandas(features, "feature binary, toxic int").groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where(F.col("bad") >= max(3, 0.005 * n[1])))
    odds = counts.select("feature", (share(F.col("bad"), n[1]) - share(F.col("good"), n[0])).alias("odds")).where("odds > 1.0")
    return {bytes(r["feature"]): r["odds"] for r in odds.collect()}


def training_chains(texts: DataFrame, odds: dict[bytes, float], known: dict[bytes, int]) -> list[Chain]:
    """Lines of ``texts`` with a known feature, at most TRAINING_CHAINS, chosen by a hash.

    Longer lines are cut after every CHAIN_WORDS words.  The driver receives feature numbers only.
    """
    columns = ["line", "n", "at", "feature", "toxic"]

    def lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[bytes, tuple[list[int], bool]] = {}
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                if len(rows) >= LINES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                for line in (text or "").split("\n"):
                    words = word_list(line)
                    for start in range(0, len(words), CHAIN_WORDS):
                        part = words[start:start + CHAIN_WORDS]
                        for w in part:
                            if w not in numbers:
                                own = word_features(w)
                                numbers[w] = [known[f] for f in own if f in known], any(odds.get(f, 0.0) > 2.5 for f in own)
                        at = [(t, f) for t, w in enumerate(part) for f in numbers[w][0]]
                        if at:
                            bad = [t for t, w in enumerate(part) if toxic and numbers[w][1]]
                            rows.append((b" ".join(part), len(part), [t for t, _ in at], [f for _, f in at], bad))
            yield pd.DataFrame(rows, columns=columns)

    found = texts.select("text", "toxic").mapInPandas(lines, "line binary, n int, at array<int>, feature array<int>, toxic array<int>")
    chosen = found.select(F.xxhash64("line", "toxic").alias("chance"), "n", "at", "feature", "toxic").orderBy("chance").limit(TRAINING_CHAINS)
    return [Chain(r.n, np.array(r.at, np.int64), np.array(r.feature, np.int64), np.array(r.toxic, np.int64))
            for r in chosen.drop("chance").toPandas().itertuples(index=False)]


def document_rows(texts: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """What the document score sees of each text, with its label."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = [document_features(*found) for found in tag(list(frame["text"]), model)]
            yield pd.DataFrame({"toxic": frame["toxic"], "seen": seen})
    return texts.select("text", "toxic").mapInPandas(rows, "toxic int, seen array<double>").toPandas()


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model on documents (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) cover.

    At most ``training_docs`` documents of each class are used, chosen by a hash of the id;
    the class shares count over all labels.  NULL ids and labels are skipped, and an id that is
    labelled both ways counts as toxic.  Without toxic labels every document scores low.
    Texts stay in the tasks: the driver sees counts, feature numbers and four figures a document.
    """
    pickle_package_by_value()
    labels = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
              for y in (0, 1)]
    one_each = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    texts = stored(one_each.groupBy("doc_id", "toxic").agg(F.coalesce(F.min("text"), F.lit("")).alias("text")))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    odds = telling_features(texts, (sizes.get(0, 0), sizes.get(1, 0)))
    if not odds:
        ratio = (shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 1.5)
        return ToxicityModel({}, 0.0, np.zeros((2, 2)), np.array([math.log(ratio), 0.0, 0.0, 0.0]))
    known = {f: k for k, f in enumerate(sorted(odds))}
    weights, bias, moves = fit_chain(training_chains(texts, odds, known), len(known))
    model = ToxicityModel({f: float(weights[k]) for f, k in known.items()}, bias, moves, np.zeros(4))
    rows = document_rows(texts, model)
    toxic = rows["toxic"].to_numpy(dtype=int)
    weight = np.array([shares.get(y, 0) / max(1, sizes.get(y, 0)) for y in (0, 1)])[toxic]
    model.document = fit_logistic(np.stack(rows["seen"].to_numpy()), toxic.astype(float), weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, score, spans).

    ``spans`` lists runs of words that are toxic with a probability of at least 0.5, as
    [start, end) in characters with the highest probability.  NULL and empty texts get the
    score of a text without evidence; repeated rows and NULL ids keep their rows.
    """
    pickle_package_by_value()

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t if isinstance(t, str) else "" for t in frame["text"]]
            tagged = list(tag(texts, model))
            spans = [toxic_spans(text, marginals) for text, (marginals, _) in zip(texts, tagged, strict=True)]
            yield pd.DataFrame({"id": frame["id"], "score": [document_score(*t, model) for t in tagged], "spans": spans})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(score, SCORE_SCHEMA).withColumnRenamed("id", id_column)


def toxic_spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Runs of neighbouring toxic words of ``text`` with their character offsets."""
    hits = {int(k): float(p) for k, p in marginals if p >= 0.5}
    spans: list[dict] = []
    if hits:
        last = max(hits)
        for k, m in enumerate(WORD.finditer(text)):
            if k in hits:
                if k - 1 in hits:
                    spans[-1]["end"] = m.end()
                    spans[-1]["probability"] = max(spans[-1]["probability"], hits[k])
                else:
                    spans.append({"start": m.start(), "end": m.end(), "probability": hits[k]})
            if k == last:
                break
    return spans


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the rows whose text scores ``threshold`` or more; all columns stay."""
    model = fit_toxicity(docs, labels)
    pickle_package_by_value()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = tag([t if isinstance(t, str) else "" for t in texts], model)
        return pd.Series([document_score(*t, model) for t in found], dtype=float)

    return docs.where(score("text") < threshold)
