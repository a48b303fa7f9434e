"""Reading the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import CELL_SCHEMA, LISTING_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_SCHEMA, TRACKED_SCHEMA

TABLE_SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "post_cells": CELL_SCHEMA,
    "api_payloads": PAYLOAD_SCHEMA,
    "tracked_communities": TRACKED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The path of table ``name`` for a stream, be it a single file or a folder of files.

    Spark's file streams refuse the plain path of a single file, but take a pattern that matches it.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
