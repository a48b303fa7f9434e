"""Cell-export jobs against their DuckDB statements, and the external table's life cycle."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from forumlens.operators import cells as cell_ops
from forumlens.plans import cells, cells_sql, posts
from forumlens.sources import post_store
from tests.conftest import assert_matches_sql, assert_same_rows, data_root

CASES = [
    (cells.cells_to_posts, cells_sql.CELLS_TO_POSTS_SQL),
    (cells.typed_post_table, cells_sql.TYPED_POST_TABLE_SQL),
    (cells.recreate_typed_table, cells_sql.TYPED_POST_TABLE_SQL),
    (cells.cell_integrity, cells_sql.CELL_INTEGRITY_SQL),
    (cells.typed_cast_failures, cells_sql.TYPED_CAST_FAILURES_SQL),
    (cells.export_post_cells, cells_sql.EXPORT_POST_CELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_cells_round_trip_to_post_table(spark, mid_dir):
    table = posts.latest_posts(spark, mid_dir)
    back = cell_ops.cells_to_posts(cell_ops.posts_to_cells(table).withColumn("version", F.lit(1)))
    assert_same_rows(back.collect(), table.collect(), "round trip")


def test_typed_table_survives_drop_and_refuses_existing_name(spark, small_dir):
    work = tempfile.mkdtemp(prefix="cells-")
    copy = os.path.join(work, "post_cells.parquet")
    shutil.copy(os.path.join(small_dir, "post_cells.parquet"), copy)
    first = post_store.register_typed_table(spark, "typed_life_cycle", copy).collect()
    with pytest.raises(Exception):
        post_store.register_typed_table(spark, "typed_life_cycle", copy)
    again = post_store.recreate_typed_table(spark, "typed_life_cycle", copy).collect()
    assert os.path.exists(copy)
    assert_same_rows(again, first, "recreated")
    twice = post_store.recreate_typed_table(spark, "typed_life_cycle", copy).collect()
    assert_same_rows(twice, first, "recreated twice")
