"""A post table that is read by name while ingestion keeps writing it.

The name is a persistent view over the history files of the table.  Every query lists the files
anew, so it sees each batch once that is written, and takes the current version of each id, so it
never sees a post twice.  The view's property ``posts.location`` names the folder that writers
append to.

:func:`rewrite` replaces the history, for compaction or erasure, while writers go on:

1. The history is copied, rewritten, to a new folder.
2. Writers are pointed at the new folder.  A writer looks at the property again after each append
   and repeats the append if the folder has changed meanwhile; repeated versions don't matter.
3. Files that reached the old folder since the copy began are copied too.
4. Readers are pointed at the new folder.

So no version is lost, and readers never see a table with only part of its posts.  One rewrite of
a table runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumlens.sources import post_table
from forumlens.sources.post_store import integer_sql, sql_text

LOCATION = "posts.location"


def typed_history_sql(path: str) -> str:
    """Spark SQL of the typed current posts over the history files at ``path``.

    Each column has its own aggregate, so a query shuffles only the columns that it reads.
    """
    order = f"struct({', '.join(post_table.VERSION_ORDER)})"

    def current(field: str) -> str:
        return f"max_by({field}, {order})"

    files = "parquet.`" + path.replace("`", "``") + "`"
    return (
        f"SELECT id AS rowkey, {current('title')} AS title, {integer_sql(current('score'), 'INT')} AS score, "
        f"{current('text')} AS text, {current('url')} AS url, {current('username')} AS username, "
        f"{current('community')} AS community, {integer_sql(current('timeStamp'), 'BIGINT')} AS `timestamp` "
        f"FROM {files} GROUP BY id")


def create_live_table(spark: SparkSession, name: str, path: str) -> None:
    """Publish ``name`` over the post table at ``path``, which is created if there is none.

    Fails when ``name`` exists.  Nothing is copied.
    """
    post_table.ensure_post_table(spark, path)
    spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ({sql_text(LOCATION)} = {sql_text(path)}) "
              f"AS {typed_history_sql(path)}")


def location(spark: SparkSession, name: str) -> str:
    """The folder that writers of the live table ``name`` append to."""
    return spark.sql(f"SHOW TBLPROPERTIES {name} ({sql_text(LOCATION)})").first()["value"]


def append_versions(versions: DataFrame, name: str, written_by: str | None = None) -> None:
    """Append post versions to the live table ``name``, wherever its history lies now."""
    spark = versions.sparkSession
    target = None
    while target != (now := location(spark, name)):
        post_table.append_versions(versions, now, written_by)
        target = now


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """Every stored version of the live table ``name``."""
    return post_table.read_versions(spark, location(spark, name))


def rewrite(spark: SparkSession, name: str, new_path: str,
            change: Callable[[DataFrame, DataFrame], DataFrame]) -> str:
    """Move the history of ``name`` to ``new_path`` through ``change``; the old folder's path.

    ``change(versions, history)`` gives the rows to store for ``versions``, a part of ``history``.
    The old folder stays for queries that still read it; remove it when they are done.
    """
    old = location(spark, name)
    history = post_table.read_versions(spark, old)
    copied = set(history.inputFiles())
    change(history, history).write.mode("errorifexists").parquet(new_path)
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({sql_text(LOCATION)} = {sql_text(new_path)})")
    history = post_table.read_versions(spark, old)
    late = [file for file in history.inputFiles() if file not in copied]
    if late:
        versions = spark.read.schema(post_table.VERSION_SCHEMA).parquet(*late)
        change(versions, history).write.mode("append").parquet(new_path)
    spark.sql(f"ALTER VIEW {name} AS {typed_history_sql(new_path)}")
    return old


def compact(spark: SparkSession, name: str, new_path: str) -> str:
    """Keep one version per id: the history of ``name`` shrinks to its current posts at ``new_path``."""
    return rewrite(spark, name, new_path, lambda versions, _: post_table.current_versions(versions))
