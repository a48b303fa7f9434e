"""Merkle proofs, web archives and whitening against plain versions; small rows made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import queries, web_archive
from forumlens.llm.merkle import append_leaves, dataset_manifest, fold_witness
from forumlens.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and every leaf's siblings, level by level."""
    siblings, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for k, at in enumerate(places):
            if at ^ 1 < len(level):
                siblings[k].append(level[at ^ 1])
            places[k] = at // 2
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 64, 77])
def test_appended_trees_equal_plain_ones(n):
    leaves = [sha(str(k)) for k in range(n)]
    root, witness = append_leaves(leaves, whole=True)
    assert (root, [[s[1:] for s in w if s != "."] for w in witness]) == plain_tree(leaves)


DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, at int, block int"


def manifest_rows():
    rows = [(k, "a" if k % 2 else None, ["en", "fr", None, "Zé"][min(k % 7, 3)], k if k % 5 else None, f"té {k}" if k % 6 else None) for k in range(60)]
    rows += [(None, None, None, None, None), (None, None, None, None, None), (3, "x", "only", 1, ""), (4, "x", "en", 4, "long " * 50_000)]
    return [(*r, "t", 1, 2) for r in rows]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_proves_every_row(spark, levels):
    rows = manifest_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    found = dataset_manifest(docs, fields, levels=levels).withColumn("folded", fold_witness(F.col("leaf"), F.col("witness"))).collect()

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    expected = sorted((x[2], trees[g][0], root, *trees[g][1][k], *above[names.index(g)]) for g in names for k, x in enumerate(sorted(groups[g])))
    assert sorted((r.leaf, r.subroot, r.root, *[s[1:] for s in r.witness if s != "."]) for r in found) == expected
    assert {r.folded for r in found} == {root}
    assert dataset_manifest(docs.limit(0), fields).count() == 0


def test_tampered_documents_fail_their_proof(spark, tmp_path):
    spark.createDataFrame(manifest_rows()[:60], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.document_proofs(spark, str(tmp_path)).collect():
        tampered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.doc_id % 5 != 0
        assert r.verified == (r.folded_root == r.root) == (not tampered)


def test_pages_come_back_from_the_archive(spark, tmp_path):
    same = "<p>" + "shared é " * 20 + "</p>"
    pages = [(k, f"http://{'www.' * (k % 2)}Example.com/p{k % 9}?q={k % 3}#top", same if k % 4 == 0 else f"<p>{k}</p>") for k in range(3, 90)]
    pages += [(200, None, None), (201, "no scheme", ""), (202, 'http://x.org/a"b\r\nc', same + "\r\n\r\n" + same), (203, "http://x.org", "WARC/1.1\r\n\r\n" * 9)]
    pages += [(204, "http://x.org", "y" * 99), (205, "http://x.org", "y" * 99), (206, "http://big.org/", "z" * 3_000_000), (206, "http://big.org/", "z" * 3_000_000)]
    spark.createDataFrame([(*p, "f", 1) for p in pages], "page_id long, url string, html string, file string, offset int").repartition(3) \
        .write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    payloads = [(page, (html or "").encode()) for page, _, html in pages]
    expected = []
    for page, payload in payloads:
        first = min(p for p, other in payloads if other == payload)
        revisit = len(payload) >= 100 and first != page
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)

    table = spark.read.parquet(f"{tmp_path}/pages.parquet")
    archive, folder = web_archive.write_archive(table, block_lines=4)
    wanted = spark.createDataFrame([("https://EXAMPLE.com/p4?q=1",), ("http://nowhere.org/",), (None,)], "url string")
    hits = web_archive.read_records(folder, web_archive.find_captures(archive, folder, wanted)).collect()
    keys = {web_archive.url_key(r.url) for r in wanted.collect()}
    assert sorted(r.page_id for r in hits) == sorted(p for p, url, _ in pages if web_archive.url_key(url) in keys)
    assert {(r.page_id, r.url) for r in hits} <= {(p, url) for p, url, _ in pages}
    archive, folder = web_archive.write_archive(table.limit(0))
    assert web_archive.read_records(folder, web_archive.find_captures(archive, folder, wanted)).count() == 0


def test_leading_eigenpairs_match_a_full_solver():
    random = np.random.default_rng(3)
    basis = np.linalg.qr(random.normal(size=(40, 40)))[0]
    for values in (np.arange(1.0, 41), np.r_[np.full(5, 9.0), np.full(35, 1.0)], np.r_[1e6, 1e6 - 1e-3, np.linspace(1, 2, 38)],
                   np.r_[5.0, 3.0, np.zeros(38)], np.zeros(40)):
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_eigenpairs(matrix, 8)
        expected = np.sort(values)[::-1][:8]
        expected = expected[expected > 0]
        assert np.allclose(found, expected, rtol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(1, values.max()))
        for shift in (0.5, 2.5, 20.2):
            assert count_above(*tridiagonal(matrix), shift) == (values > shift).sum()


def test_whitened_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).astype("float32").tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(None, vectors[0]), (0, vectors[0])]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("-inf")] * 12), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<float>, x int, at int").repartition(4)
    found = whiten(table).collect()
    x = np.floor(1024 * np.array([v for _, v in rows])).astype("int64") + 100_000
    n, sums = len(x), x.sum(0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.abs((x - x.mean(0)) @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    expected = sorted((str(i), c + 1, int(((n * x[k] - sums) ** 2).sum()), round(white[k, c], 6), round(values[-1 - c] / values.sum(), 9))
                      for k, (i, _) in enumerate(rows) for c in range(8))
    got = sorted((str(r.vec_id), r.component, r.deviation, round(abs(r.whitened), 6), round(r.explained, 9)) for r in found)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3:] for g in got], [e[3:] for e in expected], atol=2e-6)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert whiten(table.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")).count() == 0
