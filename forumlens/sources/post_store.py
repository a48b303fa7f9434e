"""The typed external table over the keyed post store's cells.

The cells stay where they are: a catalog table points at their files (LOCATION, so it is
external and dropping it never deletes data), and a view rebuilds typed posts from them
on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.numbers import INTEGER_TEXT_PATTERN
from forumlens.schemas import CELL_FIELDS

_CELLS_DDL = "rowkey STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


def sql_text(s: str) -> str:
    """``s`` as a SQL text literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def integer_sql(expr: str, type_name: str) -> str:
    """SQL of :func:`forumlens.functions.integer_text` over the SQL expression ``expr``."""
    digits = f"regexp_extract({expr}, {sql_text(INTEGER_TEXT_PATTERN)}, 1)"
    return f"CASE WHEN {digits} <> '' THEN try_cast({digits} AS {type_name}) END"


def typed_view_sql(cells_table: str) -> str:
    """Spark SQL of the typed posts over a cells table (newest version of each known cell)."""
    cols = {}
    for fam, qual, field in CELL_FIELDS:
        mine = f"family = {sql_text(fam)} AND qualifier = {sql_text(qual)}"
        cols[field] = f"max_by(value, CASE WHEN {mine} THEN struct(version, value) END)"
    return (
        f"SELECT rowkey, {cols['title']} AS title, {integer_sql(cols['score'], 'INT')} AS score, "
        f"{cols['text']} AS text, {cols['url']} AS url, {cols['username']} AS username, "
        f"{cols['community']} AS community, {integer_sql(cols['timeStamp'], 'BIGINT')} AS `timestamp` "
        f"FROM {cells_table} GROUP BY rowkey")


def register_typed_table(spark: SparkSession, name: str, cells_location: str) -> DataFrame:
    """Publish ``name``: typed posts over the cell files at ``cells_location``, not copied.

    Fails when ``name`` (or its cells table ``<name>_cells``) already exists.
    """
    cells_table = f"{name}_cells"
    spark.sql(f"CREATE TABLE {cells_table} ({_CELLS_DDL}) USING parquet LOCATION {sql_text(cells_location)}")
    spark.sql(f"CREATE VIEW {name} AS {typed_view_sql(cells_table)}")
    return spark.table(name)


def recreate_typed_table(spark: SparkSession, name: str, cells_location: str) -> DataFrame:
    """Drop the table or view ``name`` if present and create the typed table over the same cells.

    Only catalog entries are dropped; the cell files are external and survive.
    """
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY") else "TABLE"
        spark.sql(f"DROP {kind} {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_cells")
    return register_typed_table(spark, name, cells_location)
