"""The persistent post table: one row per post id, its latest valid version.

Storage is an append-only Parquet history.  Every write appends the winning version of
each id it touches, with the log position (``seq_partition``, ``seq``) that produced it,
so a write costs only its own rows and rewrites nothing else.  Reading takes, per id, the
version with the greatest position.  Appending the same batch twice therefore changes
nothing a reader sees, and the order of batches does not matter.  ``rebuild`` writes the table
to a new location and repoints the published table; :mod:`forumlens.sources.live_table` rewrites
a history that is still being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.common import latest_by
from forumlens.schemas import POST_FIELDS, POST_TABLE_SCHEMA
from forumlens.sources.post_store import sql_text

#: Stored versions also name the batch that wrote them; NULL where none was named.  ``seq_text``
#: orders versions of one position, for sources whose positions aren't unique; NULL for a message log.
VERSION_SCHEMA = T.StructType([*POST_TABLE_SCHEMA.fields, T.StructField("written_by", T.StringType()),
                               T.StructField("seq_text", T.StringType())])

#: What orders the versions of a post; the greatest is the current one.
VERSION_ORDER = ["seq", "seq_partition", "seq_text"]


def ensure_post_table(spark: SparkSession, path: str) -> None:
    """Create an empty post table at ``path`` if none exists; existing rows are kept."""
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("ignore").parquet(path)


def append_versions(versions: DataFrame, path: str, written_by: str | None = None) -> None:
    """Append post versions (post fields, ``seq_partition``, ``seq`` and, if present, ``seq_text``)."""
    tie = F.col("seq_text") if "seq_text" in versions.columns else F.lit(None).cast("string")
    (versions.select(*POST_TABLE_SCHEMA.names, F.lit(written_by).cast("string").alias("written_by"),
                     tie.alias("seq_text"))
     .write.mode("append").parquet(path))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def current_versions(versions: DataFrame) -> DataFrame:
    """Per id the version that comes last, with all columns of the stored history."""
    keep = [c for c in VERSION_SCHEMA.names if c != "id"]
    return latest_by(versions, "id", VERSION_ORDER, keep).select(*VERSION_SCHEMA.names)


def scan_posts(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """The current table: per id, the stored version with the greatest position."""
    keep = POST_FIELDS[1:] + (["seq_partition", "seq"] if with_position else [])
    current = latest_by(read_versions(spark, path), "id", VERSION_ORDER, keep)
    return current.select(*POST_FIELDS, *(["seq_partition", "seq"] if with_position else []))


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the catalog table ``name`` at the compacted table files at ``path``.

    An existing table changes its location in one step; files of earlier locations are left in place.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {sql_text(path)}")
    return spark.table(name)


def rebuild(spark: SparkSession, current: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``current`` (one row per id, with its position) to ``path`` and publish it as ``name``."""
    current.select(*[f.name for f in POST_TABLE_SCHEMA.fields]).write.mode("errorifexists").parquet(path)
    return publish(spark, name, path)
