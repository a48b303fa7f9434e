"""Running user SQL over the post table, registered as a session view."""

from __future__ import annotations

from pyspark.sql import DataFrame

POSTS_VIEW = "posts"


def sql_over_posts(posts: DataFrame, sql: str, view: str = POSTS_VIEW) -> DataFrame:
    """Register ``posts`` as the temporary view ``view`` and run ``sql`` over it."""
    posts.createOrReplaceTempView(view)
    return posts.sparkSession.sql(sql)
