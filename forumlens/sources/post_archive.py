"""A post table in two parts: live posts, and an archive of those no longer seen.

Every run takes new messages, merges them with the live table, and moves posts last seen a week or
more before the newest message to the archive.  Of the archive it reads only posts that have new
messages: they return to the live table, or are updated where they are.  So a run costs as much as
the live table and the new messages, however large the archive has grown.

One persistent view offers both parts together.  Its properties name the folders of the last complete
run.  A run writes new folders and then replaces the view in one step; if it stops before that, the
view still shows every post as before, and the next run starts from there.  One run works at a time.

The archive is a list of folders, each with the changes of one run: the newest entry of an id counts,
and an entry that isn't ``archived`` says that the post has returned.  After :data:`FOLDERS_AT_MOST`
runs they are merged into one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.common import broadcast_if_small, latest_by
from forumlens.schemas import POST_FIELDS, POST_TABLE_SCHEMA
from forumlens.sources.post_store import sql_text

ARCHIVE_AFTER_DAYS = 7
FOLDERS_AT_MOST = 20
STATE = "posts.archive.state"

ENTRY_SCHEMA = T.StructType([*POST_TABLE_SCHEMA.fields, T.StructField("last_seen", T.TimestampType()),
                             T.StructField("archived", T.BooleanType()), T.StructField("run", T.LongType())])
_CONTENT = [c for c in ENTRY_SCHEMA.names if c != "id"]
_MICROS_PER_DAY = 86_400_000_000


def _state(spark: SparkSession, name: str) -> dict:
    """Folders of the last complete run; none before the first."""
    if not spark.catalog.tableExists(name):
        return {"run": 0, "live": None, "archive": []}
    return json.loads(spark.sql(f"SHOW TBLPROPERTIES {name} ({sql_text(STATE)})").first()["value"])


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ENTRY_SCHEMA)


def live_posts(spark: SparkSession, name: str) -> DataFrame:
    """Posts seen lately, one row per id."""
    live = _state(spark, name)["live"]
    return _read(spark, [live] if live else [])


def archived_posts(spark: SparkSession, name: str) -> DataFrame:
    """Posts in the archive, one row per id."""
    return _newest_entries(_read(spark, _state(spark, name)["archive"])).where("archived")


def _newest_entries(entries: DataFrame) -> DataFrame:
    return latest_by(entries, "id", ["run"], _CONTENT)


def _publish(spark: SparkSession, name: str, state: dict) -> None:
    """Point the view ``name`` at the folders of ``state``, in one step."""
    def files(folder: str) -> str:
        return "parquet.`" + folder.replace("`", "``") + "`"

    shown = ", ".join([f"`{f}`" for f in POST_FIELDS] + ["last_seen", "archived"])
    newest = ", ".join(f"max_by({f}, run) AS {f}" for f in _CONTENT)
    entries = " UNION ALL ".join(f"SELECT * FROM {files(folder)}" for folder in state["archive"])
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({sql_text(STATE)} = {sql_text(json.dumps(state))}) AS "
              f"SELECT {shown} FROM {files(state['live'])} UNION ALL "
              f"SELECT {shown} FROM (SELECT id, {newest} FROM ({entries}) GROUP BY id) WHERE archived")


def archive_old_posts(accepted: DataFrame, name: str, path: str) -> list[str]:
    """Take accepted messages into the archived table ``name``, whose folders lie below ``path``.

    Messages may come in any split and order, and more than once: a post's current version is the one
    with the greatest position, and it was last seen at its greatest log time.  Returns the folders
    that the view no longer reads; remove them once running queries are done.
    """
    spark = accepted.sparkSession
    state = _state(spark, name)
    run, folder = state["run"] + 1, f"{path}/{uuid.uuid4().hex}"
    messages = accepted.withColumnsRenamed({"partition": "seq_partition", "offset": "seq", "log_time": "last_seen"})
    fields = [c for c in POST_TABLE_SCHEMA.names if c != "id"]
    # Reduced once for the posts looked up in the archive and for the merge.
    seen = _merged(messages.select("id", *fields, "last_seen", F.lit(False).alias("archived"))).persist()
    archive = _read(spark, state["archive"])
    returning = _newest_entries(archive.join(broadcast_if_small(seen.select("id")), "id", "left_semi")).where("archived")
    merged = _merged(_read(spark, [state["live"]] if state["live"] else []).drop("run")
                     .unionByName(returning.drop("run")).unionByName(seen)).persist()
    try:
        newest = merged.agg(F.max(F.unix_micros("last_seen"))).first()[0] or 0
        old = F.unix_micros("last_seen") <= newest - ARCHIVE_AFTER_DAYS * _MICROS_PER_DAY
        placed = merged.withColumnRenamed("archived", "was_archived").withColumns(
            {"archived": old, "run": F.lit(run).cast("bigint")})
        placed.where(~F.col("archived")).select(*ENTRY_SCHEMA.names).write.parquet(f"{folder}/live")
        changes = placed.where("archived OR was_archived").select(*ENTRY_SCHEMA.names)
        folders, replaced = state["archive"], [state["live"]] if state["live"] else []
        if len(folders) >= FOLDERS_AT_MOST:
            changes = _newest_entries(archive.unionByName(changes)).where("archived").select(*ENTRY_SCHEMA.names)
            folders, replaced = [], replaced + folders
        changes.write.parquet(f"{folder}/archive")
    finally:
        merged.unpersist()
        seen.unpersist()
    _publish(spark, name, {"run": run, "live": f"{folder}/live", "archive": [*folders, f"{folder}/archive"]})
    return replaced


def _merged(parts: DataFrame) -> DataFrame:
    """One row per id of parts that may repeat it: its last version, when it was last seen, and whether
    any part came from the archive."""
    fields = [c for c in POST_TABLE_SCHEMA.names if c != "id"]
    return (parts.groupBy("id").agg(F.max_by(F.struct(*fields), F.struct("seq", "seq_partition")).alias("post"),
                                    F.max("last_seen").alias("last_seen"), F.bool_or("archived").alias("archived"))
            .select("id", "post.*", "last_seen", "archived"))
