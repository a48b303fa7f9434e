"""The keyed post store: spreading posts into cells, rebuilding them, and typed reading.

A post is stored under its id as seven cells in two families: post-info (title, text,
url, community) and general-info (username, timestamp, score).  A cell may hold several
versions; the newest version is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numbers import integer_text
from forumlens.schemas import CELL_FIELDS

_KNOWN = [(fam, qual) for fam, qual, _ in CELL_FIELDS]


def posts_to_cells(posts: DataFrame) -> DataFrame:
    """One row per post and known cell: (rowkey, family, qualifier, value)."""
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(field).alias("value"))
        for fam, qual, field in CELL_FIELDS
    ])
    return (posts.select(F.col("id").alias("rowkey"), F.inline(cells))
            .select("rowkey", "family", "qualifier", "value"))


def _is_known(family, qualifier):
    cond = F.lit(False)
    for fam, qual in _KNOWN:
        cond = cond | ((family == fam) & (qualifier == qual))
    return cond


def _newest(family: str, qualifier: str):
    """Value of the newest version of one cell; equal versions: the greater value."""
    mine = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max_by(F.col("value"), F.when(mine, F.struct(F.col("version"), F.col("value"))))


def cells_to_posts(cells: DataFrame) -> DataFrame:
    """Rebuild one post per rowkey from its cells; unknown cells are ignored, missing are NULL.

    One aggregate per rowkey picks the newest version of each known cell, so the export is
    shuffled once and map tasks already reduce repeated rows and old versions.
    """
    return cells.groupBy("rowkey").agg(
        *[_newest(fam, qual).alias(field) for fam, qual, field in CELL_FIELDS]
    ).withColumnRenamed("rowkey", "id")


def typed_posts(posts: DataFrame) -> DataFrame:
    """Typed view of posts: rowkey, title, score INT, text, url, username, community, timestamp BIGINT.

    Columns missing from ``posts`` (a narrowed post table) are left out of the view.
    """
    have = set(posts.columns)
    typed = {
        "title": F.col("title"),
        "score": integer_text(F.col("score"), "int"),
        "text": F.col("text"), "url": F.col("url"), "username": F.col("username"),
        "community": F.col("community"),
        "timestamp": integer_text(F.col("timeStamp"), "bigint") if "timeStamp" in have else None,
    }
    source = {"timestamp": "timeStamp"}
    cols = [F.col("id").alias("rowkey")] + [
        expr.alias(name) for name, expr in typed.items() if source.get(name, name) in have]
    return posts.select(*cols)


def cell_integrity(cells: DataFrame) -> DataFrame:
    """Per rowkey: known cells missing, distinct unknown cells, and old versions of known cells.

    Only rowkeys where any count is above zero are returned.
    """
    distinct_cells = cells.dropDuplicates(["rowkey", "family", "qualifier", "version"])
    known = _is_known(F.col("family"), F.col("qualifier"))
    per_cell = (distinct_cells.groupBy("rowkey", "family", "qualifier")
                .agg(F.count(F.lit(1)).alias("versions"))
                .withColumn("known", known))
    per_key = per_cell.groupBy("rowkey").agg(
        F.sum(F.when(F.col("known"), 1).otherwise(0)).alias("known_cells"),
        F.sum(F.when(~F.col("known"), 1).otherwise(0)).alias("unknown_cells"),
        F.sum(F.when(F.col("known"), F.col("versions") - 1).otherwise(0)).alias("old_versions"))
    return (per_key
            .select("rowkey",
                    (F.lit(len(_KNOWN)) - F.col("known_cells")).cast("int").alias("missing_cells"),
                    F.col("unknown_cells").cast("int"),
                    F.col("old_versions").cast("int"))
            .where((F.col("missing_cells") > 0) | (F.col("unknown_cells") > 0) | (F.col("old_versions") > 0)))


def typed_cast_failures(cells: DataFrame) -> DataFrame:
    """Current score and timestamp cells whose text the typed table reads as NULL.

    The text 'null' is a deliberate placeholder, not a failure.
    """
    current = cells.where(F.col("family") == "general-info").groupBy("rowkey").agg(
        _newest("general-info", "score").alias("score"),
        _newest("general-info", "timestamp").alias("timestamp"))
    failures = F.array(
        F.struct(F.lit("score").alias("column"), F.col("score").alias("raw_value"),
                 integer_text(F.col("score"), "int").isNull().alias("bad")),
        F.struct(F.lit("timestamp").alias("column"), F.col("timestamp").alias("raw_value"),
                 integer_text(F.col("timestamp"), "bigint").isNull().alias("bad")))
    return (current.select("rowkey", F.inline(failures))
            .where(F.col("raw_value").isNotNull() & (F.col("raw_value") != "null") & F.col("bad"))
            .select("rowkey", "column", "raw_value"))
