"""The corpus queries' own columns against plain versions of what they state, over whole tables."""

from __future__ import annotations

import re
import string
from hashlib import sha256

import pytest

from forumlens.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def rows_by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_overlap(spark, small_dir, texts):
    windows: dict[tuple, set[str]] = {}
    for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        own = words(r["text"])
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    got = rows_by_id(queries.benchmark_overlap(spark, small_dir))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(own[k:k + n])]
        assert tuple(got[i])[1:6] == (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_page_rules(spark, small_dir):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    got = rows_by_id(queries.page_verdicts(spark, small_dir), "page_id")
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url").collect()
    assert len(got) == len(pages)
    for page_id, url in pages:
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        row = got[page_id]
        assert (row["host"], row["path"], row["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert row["verdict"] == max(fits)[2] if fits else row["verdict"] in ("allow", "block")


def test_licence_phrases(spark, small_dir, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = rows_by_id(queries.document_licences(spark, small_dir))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own = words(text)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(own)) if own[k:k + len(phrase.split())] == phrase.split()]
        starts, row = [k for k, _ in places], got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_quality_measures(spark, small_dir, texts):
    got = rows_by_id(queries.document_quality(spark, small_dir))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places: dict[tuple, list[int]] = {}
        for k in range(len(own) - 2):
            places.setdefault(tuple(own[k:k + 3]), []).append(k)
        repeated = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(3)}
        row, failed = got[i], len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def n_digits(value: str) -> int:
    return len(re.sub(r"[^0-9]", "", value))


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= n_digits(m[0]) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m[0]) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.mark.parametrize(("job", "kinds", "by_start"), [(queries.personal_data, PERSONAL, False), (queries.document_secrets, SECRETS, True)])
def test_spans(spark, small_dir, texts, job, kinds, by_start):
    got = rows_by_id(job(spark, small_dir))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(k, m.start(), m.end()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "") if valid(m)]
        if by_start:
            spans.sort(key=lambda s: s[1])
        names = [":".join(map(str, s)) for s in spans]
        row = got[i]
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert row["base_sha256"] == digest(",".join(names))
        assert set(names) <= set(row["spans"].split(",") if row["spans"] else [])
