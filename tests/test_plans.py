"""Physical plans keep the work in the JVM, prune columns, push filters and bound top-k."""

import pytest

from forumlens.plans import history, listings, posts, stats

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [posts.validate_posts, posts.latest_posts, posts.top_authors, posts.typed_posts,
              history.post_version_history, history.late_messages, history.json_field_coverage,
              stats.author_activity_by_community, stats.title_term_counts, stats.near_duplicate_posts,
              listings.top_posts_per_community, listings.repost_titles]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan(posts.top_authors(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,forum.posts)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "log_time" not in scan and "key:" not in scan
    assert "TakeOrderedAndProject" in text


def test_author_report_does_not_shuffle_bodies(spark, small_dir):
    text = plan(posts.top_authors(spark, small_dir))
    assert "max_by(struct(username, username#" in text
    assert "text#" not in text and "title#" not in text


def test_grouped_top_k_is_trimmed_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(stats.author_activity_by_community(spark, small_dir))
    assert "WindowGroupLimit" in plan(listings.top_posts_per_community(spark, small_dir))


def test_reports_read_the_table_once_and_trim_groups(spark, small_dir):
    from forumlens.operators.reports import post_reports
    text = plan(post_reports(posts.post_table(spark, small_dir, ["id", "username", "community", "score"])))
    assert text.count("FileScan") + text.count("Scan parquet") <= 2
    assert "WindowGroupLimit" in text
