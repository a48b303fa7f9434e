"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each row.

Rows are the leaves of one tree a group (such as a language), in the order of their ids; the roots of
the groups, in the order of their names, are the leaves of a tree above them.  A node is the hash of
its two children, or of its only child at the end of a level with an odd number of nodes.

Each tree is built by appending.  Leaves lie in aligned blocks, and each block is a stream: an
appended leaf is an open subtree, and two neighbouring open subtrees of one height close into the
next.  Every leaf holds a witness, the siblings on its way up.  It is partial while its subtree is open
and grows by one sibling whenever that closes.  Block roots are appended to blocks of their own in the same
way, until one is left; their witnesses then continue those of their leaves.

NULL groups and ids come first and are a group and an id like any other.  Rows with equal ids keep a
place each, in the order of their hashes.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.session import pickle_package_by_value

#: Levels of a tree that one block covers.
BLOCK_LEVELS = 12
#: Steps of a witness: a sibling on the left or right, or none.
LEFT, RIGHT, ALONE = "<", ">", "."


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hexadecimal) of a row: ``-`` for each NULL, else byte count, ``:`` and value as text."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it is the true root only if both are unchanged."""
    def step(node: Column, sibling: Column) -> Column:
        side, other = F.substring(sibling, 1, 1), F.substring(sibling, 2, 64)
        return F.sha2(F.when(side == LEFT, F.concat(other, node)).when(side == RIGHT, F.concat(node, other))
                      .otherwise(node), 256)
    return F.aggregate(witness, leaf, step)


def _parent(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def append_leaves(leaves: Iterable[str], whole: bool, levels: int = BLOCK_LEVELS) -> tuple[str, list[list[str]]]:
    """Append leaves one by one: the root of their subtree, and every leaf's witness up to it.

    ``whole`` says that they are a tree by themselves, which ends as soon as one node is left; other
    blocks reach ``levels`` whatever they hold.
    """
    witness: list[list[str]] = []
    subtrees: list[tuple[int, str, int]] = []  # open ones: height, root, first leaf

    def close_last_two() -> None:
        height, right, middle = subtrees.pop()
        _, left, first = subtrees.pop()
        for steps in witness[first:middle]:
            steps.append(RIGHT + right)
        for steps in witness[middle:]:
            steps.append(LEFT + left)
        subtrees.append((height + 1, _parent(left, right), first))

    def pair() -> bool:
        return len(subtrees) > 1 and subtrees[-2][0] == subtrees[-1][0]

    for leaf in leaves:
        subtrees.append((0, leaf, len(witness)))
        witness.append([])
        while pair():
            close_last_two()
    while len(subtrees) > 1 or (not whole and subtrees[-1][0] < levels):
        if pair():
            close_last_two()
        else:
            height, root, first = subtrees.pop()
            for steps in witness[first:]:
                steps.append(ALONE)
            subtrees.append((height + 1, _parent(root), first))
    return subtrees[0][1], witness


def dealt(rows: DataFrame, tree: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in the ``order`` of their ``tree``, dealt to parts by ranges, and what each part begins with.

    One large tree is thus spread over all tasks.  A part's rows are counted on from those of the parts
    before it: the second table (_tree, _part, first, before, size) has one row for each tree in a part.
    """
    placed = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("row", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("row", 33))
    parts = placed.groupBy(F.col(tree).alias("_tree"), F.col("part").alias("_part")).agg(
        F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("_tree")
    earlier = F.sum("n").over(of_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return placed, parts.select("_tree", "_part", "first", F.coalesce(earlier, F.lit(0)).alias("before"),
                                F.sum("n").over(of_tree).alias("size"))


def numbered(placed: DataFrame, parts: DataFrame, tree: str, part_tree: str = "_tree") -> DataFrame:
    """Adds to the rows of :func:`dealt` their place ``at`` (from 0) in their tree, and its ``size``."""
    same = F.col(tree).eqNullSafe(F.col(part_tree)) & (F.col("part") == F.col("_part"))
    return placed.join(parts, same).withColumn("at", F.col("row") - F.col("first") + F.col("before"))


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes with their block, and whether it is the only one of its tree."""
    return nodes.withColumn("whole", F.col("size") <= 2 ** levels).withColumn("block", F.shiftright("at", levels))


def climb(leaves: DataFrame, largest: int, levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Trees over ``leaves`` (tree, at, size, digest, ...), of at most ``largest`` each: the nodes of each
    block level, and (tree, digest) of the roots."""
    def root(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("at")
        top, _ = append_leaves(frame["digest"], bool(frame["whole"].iloc[0]), levels)
        return pd.DataFrame({"tree": frame["tree"].iloc[:1], "at": frame["block"].iloc[:1],
                             "size": -(-frame["size"].iloc[:1] // 2 ** levels), "digest": [top]})

    floors = [_in_blocks(leaves, levels)]
    while True:
        slim = floors[-1].select("tree", "at", "size", "digest", "whole", "block")
        roots = stored(slim.groupBy("tree", "block").applyInPandas(root, "tree long, at long, size long, digest string"))
        if largest <= 2 ** levels:
            return floors, roots.select("tree", "digest")
        largest = -(-largest // 2 ** levels)
        floors.append(_in_blocks(roots, levels))


def descend(floors: list[DataFrame], above: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The nodes of the lowest floor with their witness up to the root.

    ``above`` (tree, subroot, root, witness) says for each tree how its own root goes on.
    """
    above = above.withColumn("at", F.lit(0).cast("long"))
    for floor in reversed(floors):
        kept = floor.drop("size", "whole", "block")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
        blocks = above.select("tree", F.col("at").alias("block"), "subroot", "root", "witness")
        above = floor.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
            _continued(kept.columns, levels), f"{schema}, subroot string, root string, witness array<string>")
    return above


def _continued(kept: list[str], levels: int):
    """For the nodes of a block and the witness of its root: the nodes with their whole witnesses."""
    def witnesses(nodes: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        _, own = append_leaves(nodes["digest"], bool(nodes["whole"].iloc[0]), levels)
        rest = list(parent["witness"].iloc[0])
        return nodes[kept].assign(subroot=parent["subroot"].iloc[0], root=parent["root"].iloc[0],
                                  witness=[steps + rest for steps in own])
    return witnesses


def dataset_manifest(docs: DataFrame, columns: list[str], group_column: str = "lang", id_column: str = "doc_id",
                     carried: dict[str, Column] | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each row of ``docs``: its id, ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``leaf`` is the hash of ``columns``, ``subroot`` the root of the row's group, ``root`` that of the whole
    dataset, and ``witness`` the way between (see :func:`fold_witness`).  ``carried`` names text
    columns to compute from ``docs`` and keep beside them.
    """
    pickle_package_by_value()
    carried = carried or {}
    names = [f"kept_{k}" for k in range(len(carried))]
    rows = docs.select(F.col(group_column).alias("group_name"), F.col(id_column).cast("long").alias("id"),
                       row_digest(*columns).alias("digest"), *[c.alias(n) for n, c in zip(names, carried.values(), strict=True)])
    placed, parts = dealt(rows, "group_name", ["id", "digest"])
    names_placed, name_parts = dealt(parts.select("_tree").distinct().withColumn("all", F.lit("")), "all", ["_tree"])
    groups = stored(numbered(names_placed, name_parts.withColumnRenamed("_tree", "_all"), "all", "_all")
                    .select(F.col("_tree").alias("_name"), F.col("at").alias("tree"), F.col("size").alias("groups")))
    parts = stored(parts.join(groups, F.col("_tree").eqNullSafe(F.col("_name"))))
    largest = parts.agg(F.max("size"), F.max("groups")).first()
    leaves = numbered(placed, parts, "group_name").select("tree", "at", "size", "digest", "id", *names)
    floors, subroots = climb(leaves, largest[0] or 0, levels)
    named = subroots.join(groups, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                                 F.col("groups").alias("size"), "digest")
    top_floors, top = climb(named, largest[1] or 0, levels)
    above = top.select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("witness"))
    groups_up = descend(top_floors, above, levels).select(
        F.col("at").alias("tree"), F.col("digest").alias("subroot"), "root", "witness")
    found = descend(floors, groups_up, levels)
    return found.select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "witness",
                        *[F.col(n).alias(c) for n, c in zip(names, carried, strict=True)])
