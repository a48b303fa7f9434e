"""Post-table jobs against their DuckDB statements, on two scales and the odd-rows copy."""

import os

import pytest

from forumlens.plans import history, history_sql, post_sql, posts, stats, stats_sql
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (posts.decode_post_messages, post_sql.DECODE_POST_MESSAGES_SQL),
    (posts.validate_posts, post_sql.VALIDATE_POSTS_SQL),
    (posts.latest_posts, post_sql.LATEST_POSTS_SQL),
    (posts.count_posts, post_sql.COUNT_POSTS_SQL),
    (posts.top_authors, post_sql.TOP_AUTHORS_SQL),
    (posts.top_communities, post_sql.TOP_COMMUNITIES_SQL),
    (posts.most_common_scores, post_sql.MOST_COMMON_SCORES_SQL),
    (posts.typed_posts, post_sql.TYPED_POSTS_SQL),
    (posts.quarantine_summary, history_sql.QUARANTINE_SUMMARY_SQL),
    (posts.replay_topic, history_sql.REPLAY_TOPIC_SQL),
    (history.post_version_history, history_sql.POST_VERSION_HISTORY_SQL),
    (history.deleted_after_posting, history_sql.DELETED_AFTER_POSTING_SQL),
    (history.author_changes, history_sql.AUTHOR_CHANGES_SQL),
    (history.out_of_order_versions, history_sql.OUT_OF_ORDER_VERSIONS_SQL),
    (history.resend_ratio_per_community, history_sql.RESEND_RATIO_PER_COMMUNITY_SQL),
    (history.late_messages, history_sql.LATE_MESSAGES_SQL),
    (history.duplicate_read_audit, history_sql.DUPLICATE_READ_AUDIT_SQL),
    (history.json_field_coverage, history_sql.JSON_FIELD_COVERAGE_SQL),
    (stats.author_activity_by_community, stats_sql.AUTHOR_ACTIVITY_BY_COMMUNITY_SQL),
    (stats.community_daily_posts, stats_sql.COMMUNITY_DAILY_POSTS_SQL),
    (stats.hourly_posting_pattern, stats_sql.HOURLY_POSTING_PATTERN_SQL),
    (stats.link_domain_counts, stats_sql.LINK_DOMAIN_COUNTS_SQL),
    (stats.text_length_stats, stats_sql.TEXT_LENGTH_STATS_SQL),
    (stats.score_histogram, stats_sql.SCORE_HISTOGRAM_SQL),
    (stats.author_community_overlap, stats_sql.AUTHOR_COMMUNITY_OVERLAP_SQL),
    (stats.new_authors_per_day, stats_sql.NEW_AUTHORS_PER_DAY_SQL),
    (stats.top_posts_by_score, stats_sql.TOP_POSTS_BY_SCORE_SQL),
    (stats.community_score_summary, stats_sql.COMMUNITY_SCORE_SUMMARY_SQL),
    (stats.title_term_counts, stats_sql.TITLE_TERM_COUNTS_SQL),
    (stats.community_keywords_tfidf, stats_sql.COMMUNITY_KEYWORDS_TFIDF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_rejected_messages_are_kept_with_their_reason(spark, mid_dir, tmp_path):
    rows = posts.validate_posts(spark, mid_dir, str(tmp_path / "quarantine"))
    kept = spark.read.parquet(str(tmp_path / "quarantine"))
    place = ["partition", "offset", "reject_reason"]
    expected = sorted(map(tuple, rows.where("NOT accepted").select(*place).collect()))
    assert expected and sorted(map(tuple, kept.select(*place).collect())) == expected
    assert kept.where("value IS NOT NULL").count() > 0
