"""The crosspost link graph: posts whose url is a permalink of another post.

Each post has one url (the greatest when its rows differ), so it links to at most one
other post.  Following links leads to a root post, the first one linking nowhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import crosspost_target
from forumlens.operators.common import broadcast_if_small

DAMPING = 0.85


def post_links(listings: DataFrame) -> DataFrame:
    """(id, target): posts whose url links to another post present in ``listings``."""
    per_id = listings.groupBy("id").agg(F.max("url").alias("url"))
    targets = per_id.select("id", crosspost_target(F.col("url")).alias("target")) \
        .where(F.col("target").isNotNull() & (F.col("target") != F.col("id")))
    known = per_id.select(F.col("id").alias("target"))
    return targets.join(known, "target", "left_semi").select("id", "target")


def crosspost_roots(links: DataFrame) -> DataFrame:
    """Per linking post, the root its links lead to and the number of links followed.

    Pointer jumping: every round each unresolved post jumps to the pointer of the post it
    points at, doubling the distance covered, so a chain of length L takes log2(L) rounds.
    A post whose pointer reaches a root is resolved.  Posts on or leading into a cycle never
    resolve; they are detected when a round resolves nothing more, and get NULLs.
    Each round's state is checkpointed to the shared folder.
    """
    linking = links.select("id").withColumnRenamed("id", "ptr")
    state = (links.select("id", F.col("target").alias("ptr"), F.lit(1).cast("bigint").alias("depth"))
             .join(linking.withColumn("open", F.lit(True)), "ptr", "left")
             .select("id", "ptr", "depth", F.col("open").isNull().alias("done"))
             .checkpoint())
    open_count = state.where(~F.col("done")).count()
    while open_count:
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("depth").alias("d2"), F.col("done").alias("done2"))
        moved = state.join(hop, "ptr", "left")
        state = moved.select(
            "id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("ptr2")).alias("ptr"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("d2")).alias("depth"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("done2")).alias("done")).checkpoint()
        remaining = state.where(~F.col("done")).count()
        if remaining == open_count:
            break
        open_count = remaining
    return state.select("id", F.when(F.col("done"), F.col("ptr")).alias("root_id"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def community_link_graph(listings: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (community) and weighted edges (src, dst, weight) between upper-cased communities.

    A post belongs to the greatest upper-cased community of its rows; the weight of A -> B
    is the number of distinct posts of A linking to a post of B (A unlike B).
    """
    home = listings.groupBy("id").agg(F.max(F.upper("community")).alias("community"))
    nodes = listings.select(F.upper("community").alias("community")).distinct()
    src = home.select("id", F.col("community").alias("src"))
    dst = home.select(F.col("id").alias("target"), F.col("community").alias("dst"))
    edges = (links.join(src, "id").join(dst, "target")
             .where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.countDistinct("id").alias("weight")))
    return nodes, edges


# Up to this many communities the rank is found by squaring the link operator.
SQUARING_NODE_LIMIT = 2_000


def _series_by_rounds(shares: DataFrame, nodes: DataFrame, tol: float, check_every: int) -> DataFrame:
    """x = sum_k B^k 1 by sparse multiply-and-aggregate rounds (B[dst, src] = p).

    Every term is at most DAMPING times the one before it, so the rounds come to an end.
    """
    state = nodes.select("community", F.lit(1.0).alias("x"), F.lit(1.0).alias("y")).checkpoint()
    while True:
        for _ in range(check_every):
            term = (shares.join(state.select(F.col("community").alias("src"), "y"), "src")
                    .groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("y_new")))
            # Each round reads the state twice, so it is materialized every round.
            state = (state.join(term, state["community"] == term["dst"], "left")
                     .select("community", (F.col("x") + F.coalesce("y_new", F.lit(0.0))).alias("x"),
                             F.coalesce("y_new", F.lit(0.0)).alias("y"))
                     .checkpoint())
        sums = state.agg(F.sum("x").alias("sx"), F.sum("y").alias("sy")).first()
        if not sums["sx"] or sums["sy"] <= tol * sums["sx"]:
            break
    return state.select("community", "x")


def _series_by_squaring(shares: DataFrame, nodes: DataFrame, tol: float) -> DataFrame:
    """x = sum_k B^k 1 by doubling: s <- (I + M) s and M <- M M, with M = B^(2^j).

    After j steps s holds 2^j terms of the series; the remainder is below ``tol`` of the
    sum once DAMPING^(2^j) / (1 - DAMPING) < tol, which takes about eight steps.  M has at
    most (communities)^2 entries, which the caller bounds.  M is read twice per step and is
    checkpointed each step; s is read once per step, so its plan grows only linearly and
    is computed once at the end.  ``nodes`` should be materialized by the caller.
    """
    steps = max(1, math.ceil(math.log2(math.log(tol * (1 - DAMPING)) / math.log(DAMPING))))
    m = shares.select(F.col("dst").alias("i"), F.col("src").alias("k"), F.col("p").alias("v")).checkpoint()
    eye = nodes.select(F.col("community").alias("i"), F.col("community").alias("k"), F.lit(1.0).alias("v"))
    s = nodes.select(F.col("community").alias("i"), F.lit(1.0).alias("x"))
    for _ in range(steps):
        step = m.unionByName(eye)
        s = (step.join(s.select(F.col("i").alias("k"), "x"), "k")
             .groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("x")))
        left = m.select("i", F.col("k").alias("mid"), F.col("v").alias("a"))
        right = m.select(F.col("i").alias("mid"), F.col("k").alias("k"), F.col("v").alias("b"))
        m = (left.join(right, "mid").groupBy("i", "k").agg(F.sum(F.col("a") * F.col("b")).alias("v"))
             .where(F.col("v") > 0).checkpoint())
    return s.select(F.col("i").alias("community"), "x")


def link_rank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
              tol: float = 1e-13, check_every: int = 8) -> DataFrame:
    """PageRank of ``nodes`` over weighted ``edges``; nodes without out-edges spread evenly.

    The stationary vector is proportional to x = sum_k (d * P^T)^k 1, where P holds the
    out-weight shares; dangling mass and teleportation only rescale it.  The series is
    summed by squaring the operator when the number of communities is at most
    ``SQUARING_NODE_LIMIT`` (a logarithmic number of steps), and otherwise by sparse
    multiply-and-aggregate rounds that stop when the newest term is negligible.  The
    result is normalized to sum to 1.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = (edges.join(out_w, "src")
              .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("total")).alias("p"))
              .checkpoint())
    nodes = nodes.checkpoint()
    node_count = nodes.limit(SQUARING_NODE_LIMIT + 1).count()
    if node_count <= SQUARING_NODE_LIMIT:
        series = _series_by_squaring(shares, nodes, tol)
    else:
        series = _series_by_rounds(broadcast_if_small(shares), nodes, tol, check_every)
    series = series.checkpoint()
    total = series.agg(F.sum("x")).first()[0] or 1.0
    return series.select("community", (F.col("x") / F.lit(total)).alias("rank"))
