"""Group near-duplicate texts by consistent weighted sampling of their TF-IDF shingles.

A text is the set of its five-word shingles, each weighted by its count in the text and its
rarity in the corpus.  Improved consistent weighted sampling draws shingles so that two texts
draw the same one with a probability equal to their weighted Jaccard similarity.  Texts that
agree on a band of draws share a bucket; pairs from a bucket are compared on their whole
shingle sets, and texts connected by similar pairs form a group.

A bucket may hold very many texts, so its members are first compared with one pivot, not all
with all.  Where this leaves members in different groups, shingles that two or three texts share
name pairs to compare, and counts of their other shingles bound how similar any two texts can
be.  Most edited copies that aren't linked by then turn out to have no partner.  The
rest are compared with more pivots each time, until every pair of a bucket is in one group, out
of reach, or compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import free_name, stored
from forumlens.llm.words import WORD_TABLE
from forumlens.session import pickle_package_by_value

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 9, 3
#: Shingles of at least this share of the documents are looked up; all rarer ones weigh alike.
FREQUENT_SHARE = 0.01
#: Text bytes that are hashed at once.
CHUNK_BYTES = 500_000
#: Rows that a Python function gets at once.
FRAME_ROWS = 1_000
#: Counts that a Python function hands on at once.
COUNT_ROWS = 1 << 16
#: Low 48 bits of a shingle's hash identify it; the high 16 hold the text's number in a chunk.
KEY_BITS = np.uint64(48)
KEY_MASK = np.uint64((1 << 48) - 1)
SLOTS = 1 << 16
#: Classes by hash in which the shingles of two texts are counted to bound what they share.
CLASSES = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


#: Results of :func:`powers`. A decorator's cache would tie the function to an installed package.
KNOWN_POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if (base, n) not in KNOWN_POWERS:
        if len(KNOWN_POWERS) >= 4:
            KNOWN_POWERS.clear()
        out = np.full(n, base, dtype=np.uint64)
        out[:1] = 1
        KNOWN_POWERS[base, n] = np.multiply.accumulate(out)
    return KNOWN_POWERS[base, n]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While this is open, Spark hands at most FRAME_ROWS rows to a Python function at once.

    By default it gathers 10,000 rows, which executor and Python worker hold both.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    rows = int(before or 0)  # 0 and less stand for no limit
    spark.conf.set(name, min(FRAME_ROWS, rows) if rows > 0 else FRAME_ROWS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def map_frames(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``rows.mapInPandas``, but with frames of at most FRAME_ROWS rows.

    Spark hands over up to 64 MB at once; as a single frame, long texts would be in memory twice.
    The result may hold no structs.
    """
    pickle_package_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.slice(k, FRAME_ROWS).to_pandas() for batch in batches for k in range(0, batch.num_rows, FRAME_ROWS))
        for out in function(frames):
            yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    return rows.mapInArrow(run, schema)


def chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about CHUNK_BYTES as (number of the first, UTF-8 with blanks between words)."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace").translate(WORD_TABLE)
        if run and (size + len(raw) > CHUNK_BYTES or len(run) >= SLOTS - 1):
            yield first, run
            first, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield first, run


def shingle_keys(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted (text number << 48 | shingle), and their counts.

    A text of fewer than SHINGLE_WORDS words is one shingle; one without words has none.
    """
    data = np.frombuffer(b" " + b" ".join(run) + b" ", dtype=np.uint8)
    room = max(2 * CHUNK_BYTES, 1 << (len(data) - 1).bit_length())
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8)))
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.cumsum(data * powers(BASE, room)[:len(data)], dtype=np.uint64)
    words = mix((sums[ends - 1] - sums[starts - 1]) * powers(INVERSE, room)[starts] + (ends - starts).astype(np.uint64))
    first_byte = np.cumsum([1] + [len(r) + 1 for r in run])
    owner = np.searchsorted(first_byte, starts, side="right") - 1
    n_words = np.bincount(owner, minlength=len(run))
    place = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    left = n_words[owner] - place
    shingles, padded = np.zeros(len(words), np.uint64), np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        part = padded[k:k + len(words)] * np.uint64(2 * k + 3)
        shingles = mix(shingles + np.where(left > k, part, np.uint64(k)))
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    keys = np.sort((owner[whole].astype(np.uint64) << KEY_BITS) | (shingles[whole] & KEY_MASK))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.diff(np.append(new, len(keys)))


BUCKET_BITS = 20


@dataclass
class ShingleWeights:
    """Rarity of shingles: from 1 for one in every document to 2 for one in few."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))

    def of(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The TF-IDF weight of each shingle that a text holds ``counts`` times."""
        out = np.full(len(shingles), 2.0)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
            out = np.where(self.keys[at] == shingles, self.weights[at], out)
        return out * counts


def frequent_shingles(docs: DataFrame, share: float = FREQUENT_SHARE) -> ShingleWeights:
    """Weights of all shingles that at least ``share`` of the documents hold, by exact counts.

    The first pass counts shingles by 2^20 buckets of their hash, the second each shingle of the buckets
    that reach the share.  At most as many buckets and shingles do as the mean number of shingles of a
    document divided by ``share``, so what the driver receives doesn't grow with the documents.
    """
    def by_bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, keys in gathered(frames):
            total += np.bincount(bucket_of(keys), minlength=len(total))
        found = np.flatnonzero(total)
        for k in range(0, len(found), COUNT_ROWS):
            part = found[k:k + COUNT_ROWS]
            yield pd.DataFrame({"bucket": part, "n": total[part]})

    texts = docs.select("text")
    n_docs = docs.count()

    def reaching(counts: DataFrame, key: str) -> pd.DataFrame:
        sums = counts.groupBy(key).agg(F.sum("n").alias("n"))
        return sums.where(F.col("n") >= share * n_docs).orderBy(key).toPandas()

    full = np.zeros(1 << BUCKET_BITS, bool)
    full[reaching(map_frames(texts, by_bucket, "bucket long, n long"), "bucket")["bucket"].to_numpy(np.int64)] = True

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, keys in gathered(frames):
            found, n = np.unique(keys[full[bucket_of(keys)]], return_counts=True)
            yield pd.DataFrame({"shingle": found.view(np.int64), "n": n})

    if not full.any():
        return ShingleWeights()
    rows = reaching(map_frames(texts, count, "shingle long, n long"), "shingle")
    keys, n = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float)
    return ShingleWeights(keys, 1.0 + np.log(n_docs / n) / np.log(1 / share))


def bucket_of(keys: np.ndarray) -> np.ndarray:
    """The bucket by which :func:`frequent_shingles` counts each shingle first."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def gathered(frames: Iterator[pd.DataFrame], least_docs: int = 4_000) -> Iterator[tuple[int, np.ndarray]]:
    """The shingles of at least ``least_docs`` documents at once, one for each document that has it."""
    n, parts = 0, []
    for frame in frames:
        for _, run in chunks([t if isinstance(t, str) else "" for t in frame["text"]]):
            parts.append(shingle_keys(run)[0] & KEY_MASK)
            n += len(run)
            if n >= least_docs:
                yield n, np.concatenate(parts)
                n, parts = 0, []
    if n:
        yield n, np.concatenate(parts)


class WeightedSampler:
    """Improved consistent weighted sampling.

    The random numbers of a shingle come from tables of SLOTS entries by its hash.  For the
    usual weight, 2, the order of the slots is worked out once, together with the level drawn.
    """

    def __init__(self, draws: int = BANDS * BAND_DRAWS):
        random = np.random.default_rng(8)
        self.r = random.gamma(2, 1, (draws, SLOTS))
        self.log_c = np.log(random.gamma(2, 1, (draws, SLOTS)))
        self.beta = random.random((draws, SLOTS))
        self.odd = random.integers(1, 1 << 62, (draws, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.usual = [np.bitwise_or(*self.order(k, np.arange(SLOTS), np.full(SLOTS, 2.0))) for k in range(draws)]

    def order(self, k: int, slot: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What draw ``k`` minimises, in the high 32 bits of an integer, and the level drawn."""
        r = self.r[k][slot]
        level = np.floor(np.log(weight) / r + self.beta[k][slot])
        a = self.log_c[k][slot] - r * (level - self.beta[k][slot]) - r
        high = ((np.clip(a, -64, 63.9) + 64) * (1 << 25)).astype(np.uint64) << np.uint64(32)
        return high, level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)

    def draw(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text (its shingles begin at ``starts``), the shingle and level of every draw."""
        other = np.flatnonzero(weights != 2.0)
        out = np.empty((len(starts), len(self.odd)), np.uint64)
        for k, (slot_odd, name_odd) in enumerate(self.odd):
            slot = ((shingles * slot_odd) >> KEY_BITS).astype(np.int64)
            name = (shingles * name_odd) >> np.uint64(32)
            value = self.usual[k][slot] ^ name
            if len(other):
                high, level = self.order(k, slot[other], weights[other])
                value[other] = high | (name[other] ^ level)
            out[:, k] = np.minimum.reduceat(value, starts) & np.uint64(0xFFFFFFFF)
        return out


def band_rows(docs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """(text_key, bands): the buckets of every distinct text that has words."""
    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for frame in frames:
            for first, run in chunks(list(frame["text"])):
                keys, counts = shingle_keys(run)
                if not len(keys):
                    continue
                owner = (keys >> KEY_BITS).astype(np.int64)
                starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                shingles = keys & KEY_MASK
                drawn = sampler.draw(shingles, weights.of(shingles, counts), starts)
                bands = np.zeros((len(starts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_DRAWS):
                    bands = mix(bands * np.uint64(31) + drawn[:, k::BAND_DRAWS])
                yield pd.DataFrame({"text_key": frame["text_key"].to_numpy()[first + owner[starts]],
                                    "bands": list(bands.view(np.int64))})

    return map_frames(docs, sample, "text_key long, bands array<long>").dropDuplicates(["text_key"])


def shingle_sets(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """(text_key, shingles, weights): each text's sorted shingles and their weights, as binary."""
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, run in chunks(list(frame["text"])):
                keys, counts = shingle_keys(run)
                cuts = np.searchsorted(keys, np.arange(1, len(run), dtype=np.uint64) << KEY_BITS)
                shingles = keys & KEY_MASK
                parts = zip(np.split(shingles, cuts), np.split(weights.of(shingles, counts).astype(np.float32), cuts), strict=True)
                rows = [(x.tobytes(), w.tobytes()) for x, w in parts]
                out = pd.DataFrame(rows, columns=["shingles", "weights"])
                out.insert(0, "text_key", frame["text_key"].to_numpy()[first:first + len(run)])
                yield out

    return map_frames(texts.select("text_key", "text"), sets, "text_key long, shingles binary, weights binary")


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Weighted Jaccard similarity of two shingle sets, or plain Jaccard if that is higher.

    Shingles that a large group of copies shares become frequent and lose weight; the plain
    figure keeps such a group together.
    """
    x, y = np.frombuffer(a[0], np.uint64), np.frombuffer(b[0], np.uint64)
    u, v = np.frombuffer(a[1], np.float32), np.frombuffer(b[1], np.float32)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    both, n = float(np.minimum(u[same], v[at[same]]).sum()), int(same.sum())
    return max(both / (float(u.sum() + v.sum()) - both), n / (len(x) + len(y) - n))


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The groups (x, y) of those pairs of text keys (a, b, x, y) whose texts are similar enough."""
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left, right = (zip(frame[f"shingles_{k}"], frame[f"weights_{k}"], strict=True) for k in "ab")
            yield frame.loc[[similarity(a, b) >= threshold for a, b in zip(left, right, strict=True)], ["x", "y"]]

    for k in "ab":
        pairs = pairs.join(sets.toDF(k, f"shingles_{k}", f"weights_{k}"), k)
    return map_frames(pairs.drop("a", "b"), verify, "x long, y long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (x, y): the smallest node it is connected with.

    Every node points to its smallest neighbour, pointers are followed to their end, and edges
    are redrawn between the ends, until none is left between different ends.
    """
    roots = None
    while True:
        both = edges.select("x", "y").union(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        up = both.groupBy(F.col("x").alias("node")).agg(F.min("y").alias("y")).select("node", F.least("node", "y").alias("root"))
        while True:
            ends = up.select(F.col("node").alias("root"), F.col("root").alias("end"))
            up = stored(up.join(ends, "root").select("node", F.col("end").alias("root"), (F.col("end") != F.col("root")).alias("moved")))
            if up.where("moved").isEmpty():
                break
        ends = up.select(F.col("node").alias("root"), F.col("root").alias("end"))
        roots = ends.withColumnsRenamed({"root": "node", "end": "root"}) if roots is None else (
            roots.join(ends, "root", "left").select("node", F.coalesce("end", "root").alias("root")))
        edges = stored(edges.join(ends.toDF("x", "to_x"), "x").join(ends.toDF("y", "to_y"), "y").where("to_x != to_y")
                       .select(F.col("to_x").alias("x"), F.col("to_y").alias("y")).distinct())
        if edges.isEmpty():
            return roots


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, holders): the texts that hold each shingle of at most three texts."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, shingles in zip(frame["text_key"], frame["shingles"], strict=True):
                yield pd.DataFrame({"text_key": key, "shingle": np.frombuffer(shingles, np.int64)})

    few = (map_frames(sets.select("text_key", "shingles"), rows, "text_key long, shingle long").groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.bit_xor("text_key").alias("all"))
           .where("n <= 3"))
    third = F.col("all").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("b"))
    return few.select("shingle", F.when(F.col("n") == 3, F.array("a", "b", third)).otherwise(F.array_distinct(F.array("a", "b"))).alias("holders"))


def partner_bounds(sets: DataFrame, rare: DataFrame, threshold: float) -> DataFrame:
    """(text_key, plain, heavy): bounds on what each text of ``sets`` can share, by number and by weight.

    Two texts of sizes m and n are similar only if they share t / (1 + t) * (m + n).  Unless that
    takes one of the ``rare`` shingles, it comes from the others, ``common`` by class.  No text
    larger than ``reach`` can be similar.
    """
    pickle_package_by_value()
    factor = (1 + threshold) / threshold

    def bound(shingles: np.ndarray, weights: np.ndarray, common: np.ndarray) -> dict:
        size = float(weights.sum())
        parts = np.bincount(shingles[common] % np.uint64(CLASSES), weights[common], CLASSES)
        return {"size": size, "reach": factor * float(parts.sum()) - size + 1e-3, "common": parts}

    def bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, shingles, weights, own in zip(frame["text_key"], frame["shingles"], frame["weights"], frame["rare"], strict=True):
                x = np.frombuffer(shingles, np.uint64)
                common = np.ones(len(x), bool) if own is None else ~np.isin(x, np.asarray(own, np.int64).view(np.uint64))
                w = np.frombuffer(weights, np.float32).astype(float)
                rows.append((key, bound(x, np.ones(len(x)), common), bound(x, w, common)))
            yield pd.DataFrame(rows, columns=["text_key", "plain", "heavy"])

    own = rare.select(F.explode("holders").alias("text_key"), "shingle").groupBy("text_key").agg(F.collect_list("shingle").alias("rare"))
    kind = "struct<size:double,reach:double,common:array<double>>"
    return (sets.join(own, "text_key", "left").select("text_key", "shingles", "weights", "rare")
            .mapInPandas(bounds, f"text_key long, plain {kind}, heavy {kind}"))


def within_reach(a: Column, b: Column) -> Column:
    """Whether texts with these bounds can be similar, by their sizes."""
    return (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])


def may_be_similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether texts with these bounds can be similar, by what they hold in each class."""
    shared = F.aggregate(F.zip_with(a["common"], b["common"], lambda x, y: F.least(x, y)), F.lit(0.0), lambda x, y: x + y)
    return within_reach(a, b) & ((1 + threshold) / threshold * shared + 1e-3 >= a["size"] + b["size"])


def out_of_reach_dropped(members: DataFrame) -> DataFrame:
    """``members`` without those that no text of their bucket can be similar to."""
    best = [F.struct(F.min(f"{k}.size").alias("size"), F.max(f"{k}.reach").alias("reach")).alias(f"best_{k}") for k in ("plain", "heavy")]
    return (members.join(members.groupBy("band", "bucket").agg(*best), ["band", "bucket"])
            .where(within_reach(F.col("plain"), F.col("best_plain")) | within_reach(F.col("heavy"), F.col("best_heavy")))
            .drop("best_plain", "best_heavy"))


def unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups."""
    several = members.groupBy("band", "bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return stored(members.join(several.select("band", "bucket"), ["band", "bucket"]))


def merged(links: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """``tables`` with the column ``root`` after joining the groups that ``links`` (x, y) connect."""
    if links.isEmpty():
        return list(tables)
    to = connected(links).toDF("root", "to")
    return [stored(t.join(to, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")) for t in tables]


def group_texts(docs: DataFrame, weights: ShingleWeights, threshold: float = SIMILARITY) -> DataFrame:
    """(text_key, root) of the text keys that share a bucket; those of a group have one root."""
    buckets = stored(band_rows(docs, weights))
    members = buckets.select("text_key", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, ["band", "bucket"]))
    # A text that shares many buckets is likely to be the one that others were made from.
    keys = stored(members.groupBy("text_key").agg(F.sum("n").alias("rank")))
    texts = docs.groupBy("text_key").agg(F.any_value("text").alias("text")).join(keys, "text_key", "left_semi")
    sets = stored(shingle_sets(texts, weights))
    roots, pivots = keys.select("text_key", F.col("text_key").alias("root")), 1
    members = stored(members.drop("n").join(keys, "text_key").join(buckets, "text_key").withColumn("root", F.col("text_key")))
    bounds: tuple[str, ...] = ()
    while not members.isEmpty():
        order = Window.partitionBy("band", "bucket").orderBy(F.desc("rank"), "text_key")
        chosen = stored(members.withColumn("at", F.row_number().over(order)).where(F.col("at") <= pivots)
                        .select("band", "bucket", F.col("text_key").alias("a"), F.col("root").alias("x"),
                                F.col("bands").alias("bands_a"), *[F.col(k).alias(f"{k}_a") for k in bounds]))
        # Texts that share several buckets are compared in the first of them only.
        agree = F.array_position(F.zip_with("bands", "bands_a", lambda p, q: p == q), F.lit(True))
        fits = [may_be_similar(F.col(k), F.col(f"{k}_a"), threshold) for k in bounds] or [F.lit(True)]
        pairs = (members.join(chosen, ["band", "bucket"])
                 .where((F.col("root") != F.col("x")) & (agree == F.col("band") + 1) & reduce(Column.__or__, fits))
                 .select(F.least("a", "text_key").alias("a"), F.greatest("a", "text_key").alias("b"),
                         F.least("x", "root").alias("x"), F.greatest("x", "root").alias("y")).dropDuplicates(["a", "b"]))
        links = stored(similar_pairs(pairs, sets, threshold))
        # Pivots are done; a bucket stays while its other members are in several groups.
        members = members.join(chosen.select("band", "bucket", F.col("a").alias("text_key")), ["band", "bucket", "text_key"], "left_anti")
        roots, members = merged(links, roots, members)
        members = unsettled(members)
        if pivots == 1:
            # Most buckets are settled; only the others are worth a count of their shingles. From
            # here on texts outside the large groups go first, as they are fewer.
            own = stored(members.select("text_key", "root").distinct())
            rest = sets.join(own, "text_key", "left_semi")
            rare = stored(rare_shingles(rest))
            held = [F.get("holders", F.lit(k)) for k in range(3)]
            pairs = (rare.select(F.explode(F.array(*[F.struct(held[i].alias("a"), held[j].alias("b")) for i, j in ((0, 1), (0, 2), (1, 2))])).alias("p"))
                     .select("p.*").where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                     .join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").where("x != y"))
            bounds = ("plain", "heavy")
            members = members.join(stored(partner_bounds(rest, rare, threshold)), "text_key").withColumn("rank", -F.col("rank"))
            roots, members = merged(stored(similar_pairs(pairs, sets, threshold)), roots, members)
            members = unsettled(out_of_reach_dropped(members))
        pivots *= 16
    return roots


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, text_key, group_id).

    ``group_id`` is the smallest id in the document's group; a document without duplicates is
    its own group.  Equal texts are always one group, so NULL and empty texts, which count as
    equal, form one.  Texts without words are compared only for equality.  Rows with repeated
    ids keep their rows; a group without any id has a NULL ``group_id``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    with small_batches(docs.sparkSession):
        roots = group_texts(keyed.select("text_key", "text"), frequent_shingles(texts.select("text")), threshold)
    rows = keyed.select("id", "text_key")
    keys = (rows.groupBy("text_key").agg(F.min("id").alias("id")).join(roots, "text_key", "left")
            .withColumn("root", F.coalesce("root", "text_key")))
    groups = keys.groupBy("root").agg(F.min("id").alias("group_id"))
    named = keys.select("text_key", "root").join(groups, "root").select("text_key", "group_id")
    return rows.join(named, "text_key").select(F.col("id").alias(id_column), "text_key", "group_id")


def keep_one_of_each_group(docs: DataFrame, threshold: float = SIMILARITY, text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    It is a row of the group's text with the smallest hash.  Of rows with that text the one that
    sorts first by all columns stays.  NULL and empty texts are one group, an empty table stays empty.
    """
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    with small_batches(docs.sparkSession):
        roots = group_texts(texts, frequent_shingles(texts), threshold)
    # Roots are the smallest keys of their groups, so every other key of a group goes.
    rest = stored(roots.where("text_key != root").select("text_key"))
    key = free_name(docs, "text_key")
    kept = docs.withColumn(key, F.xxhash64(F.coalesce(text_column, F.lit("")))).join(rest.withColumnRenamed("text_key", key), key, "left_anti")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    if "map<" not in docs.schema.simpleString():
        return kept.groupBy(key).agg(F.min(row).alias("row")).select("row.*")
    # Maps have no order of their own; their JSON text has.
    order = F.struct(*[F.to_json(F.struct(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in docs.schema])
    return kept.groupBy(key).agg(F.min_by(row, order).alias("row")).select("row.*")
