"""Approximate and learnt results checked against exact brute-force counts and held-out labels."""

import math
import os
import re

import pytest

from forumlens.plans import history, learn, stats
from forumlens.plans.post_sql import with_posts
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_within_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = dict(duck(d).execute(with_posts("SELECT community, count(DISTINCT username) FROM posts GROUP BY 1")).fetchall())
    got = {r.community: r.authors for r in stats.approx_distinct_authors(spark, d).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_posts_per_day_within_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = dict(duck(d).execute(with_posts(
        "SELECT DATE '1970-01-01' + CAST(floor(epoch_us(log_time) / 86400000000) AS INTEGER), count(DISTINCT id) "
        "FROM acc GROUP BY 1")).fetchall())
    got = {r.log_date: r.posts for r in history.approx_distinct_posts_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (3 if n < 150 else 0.02 * n)


def test_score_quantiles_within_rank_bounds(spark, mid_dir):
    rows = duck(mid_dir).execute(with_posts(
        "SELECT community, list(score ORDER BY score) FROM typed WHERE score IS NOT NULL GROUP BY 1")).fetchall()
    exact = dict(rows)
    got = stats.approx_score_quantiles(spark, mid_dir).collect()
    assert {r.community for r in got} == set(exact)
    for r in got:
        scores = exact[r.community]
        n = len(scores)
        assert r.scored == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            lo = scores.index(v) + 1
            hi = n - scores[::-1].index(v)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


def _shingles(title):
    words = [w for w in re.split(r"[^\w]|_", title.lower()) if w]
    if not words:
        return None
    if len(words) < 3:
        return {" ".join(sorted(set(words)))}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_match_brute_force(spark, mid_dir):
    posts = duck(mid_dir).execute(with_posts("SELECT id, title FROM posts")).fetchall()
    sh = [(i, _shingles(t)) for i, t in posts if t is not None and _shingles(t)]
    truth = {}
    for a in range(len(sh)):
        for b in range(a + 1, len(sh)):
            x, y = sh[a][1], sh[b][1]
            j = len(x & y) / len(x | y)
            if j >= 0.8:
                truth[tuple(sorted((sh[a][0], sh[b][0])))] = j
    got = {(r.id_a, r.id_b): r.jaccard for r in stats.near_duplicate_posts(spark, mid_dir).collect()}
    assert set(got) == set(truth)
    for k, j in truth.items():
        assert abs(got[k] - j) < 1e-12


def test_classifier_beats_the_bar_on_held_out_posts(spark, mid_dir):
    truth = dict(duck(mid_dir).execute(with_posts("SELECT id, upper(community) FROM posts")).fetchall())
    held = {i for i in truth if i and i[-1] in "0123456"}
    got = {r.id: r.predicted for r in learn.community_classifier(spark, mid_dir).collect()}
    assert set(got) == held
    train_labels = {truth[i] for i in truth if i not in held}
    assert all(p in train_labels for p in got.values())
    assert sum(got[i] == truth[i] for i in held) / len(held) >= 0.6


def test_rising_prediction_beats_the_base_rate(spark, mid_dir):
    rows = learn.rising_post_prediction(spark, mid_dir).collect()
    new = [r for r in rows if r.rose is None]
    assert new and all(r.versions == 2 and r.predicted_rising is not None for r in new)
    rows = [r for r in rows if r.rose is not None]
    held = [r for r in rows if r.id[-1] in "0123456"]
    assert held
    accuracy = sum(r.predicted_rising == r.rose for r in held) / len(held)
    base = max(sum(r.rose for r in held), sum(not r.rose for r in held)) / len(held)
    assert accuracy >= base
