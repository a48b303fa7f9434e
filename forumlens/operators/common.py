"""Small building blocks used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side is broadcast only when it is measured to have at most this many rows and bytes.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``limit`` rows and ``byte_limit`` bytes.

    Both are measured on the (small) side itself, bytes as the length of its rows as JSON.  Beyond
    either limit the plain DataFrame is returned and Spark chooses a shuffle join.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    size = df.limit(limit + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= limit and size["bytes"] <= byte_limit else df


def latest_by(df: DataFrame, key: str | list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row with the greatest ``order``.

    An aggregate rather than a window, so each map task first reduces its rows to one per
    key; a key with very many rows (a hot id) never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in keep])


def top_n(df: DataFrame, by: str, label: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``by``; ties by ``label`` ascending, NULL last.

    Runs as a bounded top-k (TakeOrderedAndProject): each task keeps n rows.
    """
    return df.orderBy(F.col(by).desc(), F.col(label).asc_nulls_last()).limit(n)


def ranked_within(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 1.

    With a literal ``k`` Spark plans a WindowGroupLimit, trimming every group to k rows
    before the shuffle, so a hot group costs no more than any other.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
