"""Listing jobs against their DuckDB statements, plus brute-force checks where SQL can't say it."""

import json
import os

import numpy as np
import pytest

from forumlens.plans import listings, listings_sql
from tests.conftest import assert_matches_sql, data_root, duck

CASES = [
    (listings.filter_tracked_communities, listings_sql.FILTER_TRACKED_COMMUNITIES_SQL),
    (listings.normalize_submissions, listings_sql.NORMALIZE_SUBMISSIONS_SQL),
    (listings.top_posts_per_community, listings_sql.TOP_POSTS_PER_COMMUNITY_SQL),
    (listings.time_in_top, listings_sql.TIME_IN_TOP_SQL),
    (listings.listing_churn, listings_sql.LISTING_CHURN_SQL),
    (listings.incomplete_polls, listings_sql.INCOMPLETE_POLLS_SQL),
    (listings.repost_titles, listings_sql.REPOST_TITLES_SQL),
    (listings.crosspost_roots, listings_sql.CROSSPOST_ROOTS_SQL),
    (listings.decode_raw_submissions, listings_sql.DECODE_RAW_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_encoded_messages_decode_to_the_record(spark, mid_dir):
    got = {(r.poll_id, r.id, r.value) for r in listings.encode_post_messages(spark, mid_dir).collect()}
    records = duck(mid_dir).execute(listings_sql.NORMALIZE_SUBMISSIONS_SQL).fetchall()
    assert len(got) <= len(records)
    fields = ["id", "title", "text", "url", "community", "username", "timeStamp", "score"]
    expected = {}
    for r in records:
        rec = dict(zip(["poll_id"] + fields, r))
        expected.setdefault((rec["poll_id"], rec["id"]), set()).add(
            json.dumps({f: rec[f] for f in fields if rec[f] is not None}, sort_keys=True))
    for poll_id, pid, value in got:
        assert json.dumps(json.loads(value), sort_keys=True) in expected[(poll_id, pid)]


def _pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, 0, r).sum()
        r = (1 - d) / n + d * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + spread / n)
    return {k: r[i] for k, i in idx.items()}


def test_link_rank_matches_power_iteration(spark, mid_dir):
    con = duck(mid_dir)
    rows = con.execute("""
      WITH u AS (SELECT id, max(url) AS url, max(upper(community)) AS c FROM listings GROUP BY id),
      ln AS (SELECT u.id, u.c, regexp_extract(u.url, '^https://forum\\.example/c/[^/]+/comments/([^/]+)/', 1) AS t FROM u)
      SELECT ln.c, v.c, count(DISTINCT ln.id) FROM ln JOIN u v ON v.id = ln.t
      WHERE ln.t <> '' AND ln.t <> ln.id AND ln.c <> v.c GROUP BY ALL""").fetchall()
    nodes = [r[0] for r in con.execute("SELECT DISTINCT upper(community) FROM listings").fetchall()]
    expected = _pagerank(nodes, {(a, b): w for a, b, w in rows})
    got = {r.community: r.rank for r in listings.community_link_rank(spark, mid_dir).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
