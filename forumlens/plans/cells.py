"""Jobs over the keyed post store's cell export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import cells as cell_ops
from forumlens.plans.posts import post_table
from forumlens.sources import post_store
from forumlens.sources.tables import read_table, table_path

# Catalog name of the typed table the recreate job maintains.
TYPED_TABLE = "forum_typed_posts"


def cells_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records rebuilt from the cell export, one per row key."""
    return cell_ops.cells_to_posts(read_table(spark, data_dir, "post_cells"))


def cell_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys with missing, unknown or multi-versioned cells."""
    return cell_ops.cell_integrity(read_table(spark, data_dir, "post_cells"))


def typed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score and timestamp cells the typed table cannot read as integers."""
    return cell_ops.typed_cast_failures(read_table(spark, data_dir, "post_cells"))


def typed_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new typed external table over the stored cells and read it.

    Each run publishes under a new name, since publishing refuses an existing name.
    """
    name = f"forum_typed_posts_{uuid.uuid4().hex[:12]}"
    return post_store.register_typed_table(spark, name, table_path(data_dir, "post_cells"))


def recreate_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and re-create the typed external table over the same cells, then read it."""
    return post_store.recreate_typed_table(spark, TYPED_TABLE, table_path(data_dir, "post_cells"))


def export_post_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current post spread into the seven cells of the keyed store."""
    return cell_ops.posts_to_cells(post_table(spark, data_dir))
