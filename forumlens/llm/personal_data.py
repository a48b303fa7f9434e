"""Find personal data in texts: exact patterns, and numbers that weak labelers agree on.

E-mail addresses, IP addresses, payment cards and telephone numbers with a country code follow
strict patterns.  Other numbers may be personal too.  Four labelers vote on each such number:
its shape, a gazetteer of known prefixes, the words before it, and its length.  No labelled
spans exist, so expectation-maximisation estimates from the votes alone how reliable each
labeler is, and a logistic classifier is trained on the resulting probabilities.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.spans import find_spans, without_overlap
from forumlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Where a run can't match from its start, it can't from later characters either, so a search
# begins only at the start of a run or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![\w.+@(-])[+(]?[0-9][\x20().0-9-]{5,30}[0-9](?![\w@]|\.[0-9])"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Country calling codes, area codes in brackets, and first digits of card issuers.
KNOWN_PREFIX = r"^(?:\+?(?:1|33|34|39|44|49)[ (-]|\([0-9]{3}\)|3[47][0-9]{13}$|4[0-9]{15}$|5[1-5][0-9]{14}$)"
#: Groupings of national telephone, social security and card numbers.
KNOWN_SHAPE = r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){3})$"
CONTEXT = r"(?i)\b(?:phone|telephone|tel|call|fax|mobile|cell|card|account|iban|ssn|passport|contact)\b[^\n]{0,15}$"
VOTES = ("shape", "prefix", "context", "length")
FEATURES = (*VOTES, "grouped", "long")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether up to 19 digits fulfil the Luhn checksum; zeros in front don't change it."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.lit(0)
    for k in range(1, 21):
        total = total + F.substring(doubled if k % 2 else padded, k, 1).cast("int")
    return total % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """The spans of each of KINDS."""
    def card(value: Column) -> Column:
        return F.when(F.char_length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(False)

    return {
        "email": find_spans(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        "ip": find_spans(text, "ip", IP, F.rlike(text, F.lit(r"[0-9]\.[0-9]+\.[0-9]")),
                         lambda v: F.rlike(v, F.lit(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))),
        "card": find_spans(text, "card", CARD, F.rlike(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){12}")), card),
        "phone": find_spans(text, "phone", PHONE, F.rlike(text, F.lit(r"\+[0-9]")),
                            lambda v: F.char_length(digits(v)).between(9, 15)),
    }


def number_features(span: Column) -> Column:
    """FEATURES of a number as a string of 0 and 1."""
    value, n = span["value"], F.char_length(digits(span["value"]))
    tests = [F.rlike(value, F.lit(KNOWN_SHAPE)), F.rlike(value, F.lit(KNOWN_PREFIX)), F.rlike(span["before"], F.lit(CONTEXT)),
             n.between(9, 16), F.rlike(value, F.lit("[^0-9]")), n > 12]
    return F.concat(*[F.when(t, "1").otherwise("0") for t in tests])


def vote_probabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability of being personal for each pattern of votes, by expectation-maximisation.

    A labeler is described by how often it votes for personal and for other numbers.  The start
    takes every labeler for right more often than not.
    """
    share, rates = 0.3, [[0.2, 0.7] for _ in VOTES]
    for _ in range(rounds):
        belief = {}
        for votes in counts:
            weight = [1 - share, share]
            for vote, rate in zip(votes, rates, strict=True):
                weight = [w * (r if vote == "1" else 1 - r) for w, r in zip(weight, rate, strict=True)]
            belief[votes] = weight[1] / sum(weight)
        total = sum(counts.values())
        yes = sum(n * belief[v] for v, n in counts.items())
        share = min(0.95, (yes + 1) / (total + 4))
        for k in range(len(VOTES)):
            for true, mass in ((0, total - yes), (1, yes)):
                hits = sum(n * (belief[v] if true else 1 - belief[v]) for v, n in counts.items() if v[k] == "1")
                rates[k][true] = (hits + (0.7 if true else 0.2) * 4) / (mass + 4)
    return belief


def train_classifier(counts: dict[str, int], steps: int = 300) -> list[float]:
    """Logistic weights (bias first) over FEATURES, fitted to the votes' probabilities."""
    votes: dict[str, int] = {}
    for features, n in counts.items():
        votes[features[:len(VOTES)]] = votes.get(features[:len(VOTES)], 0) + n
    belief = vote_probabilities(votes)
    total, weights = sum(counts.values()), [0.0] * (1 + len(FEATURES))
    for _ in range(steps):
        slope = [-0.001 * w for w in weights]
        for features, n in counts.items():
            x = [1, *map(int, features)]
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True))))
            for k, v in enumerate(x):
                slope[k] += n / total * (belief[features[:len(VOTES)]] - p) * v
        weights = [w + 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (``id_column``, email, ip, card, phone, number).

    Each column holds spans in order; ``number`` those that the classifier finds personal and that
    overlap none of the others.  The classifier is trained on the numbers of all ``docs``; only
    counts of the 64 feature patterns reach the driver.  NULL and empty texts have no spans;
    repeated rows and NULL ids keep their rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = rows.select("id", *[spans.alias(kind) for kind, spans in base_spans(F.col("text")).items()],
                        find_spans(F.col("text"), "number", NUMBER, F.rlike("text", F.lit("[0-9][0-9 ().-]{5}"))).alias("other"))
    other = F.when(F.size("other") > 0, without_overlap(F.col("other"), F.concat(*KINDS))).otherwise(F.col("other"))
    found = stored(found.withColumn("other", other).withColumn("features", F.transform("other", number_features)))
    counts = {r["f"]: r["count"] for r in found.select(F.explode("features").alias("f")).groupBy("f").count().collect()}
    weights = train_classifier(counts) if counts else [-1.0] + [0.0] * len(FEATURES)
    personal = [f for f in sorted(counts) if weights[0] + sum(w * int(v) for w, v in zip(weights[1:], f, strict=True)) > 0]
    pairs = F.zip_with("other", "features", lambda s, f: F.struct(s.alias("span"), f.alias("features")))
    kept = F.transform(F.filter(pairs, lambda p: p["features"].isin(personal)), lambda p: p["span"])
    return found.select(F.col("id").alias(id_column), *KINDS, kept.alias("number"))
