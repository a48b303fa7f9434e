"""Connected components of an undirected graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the text pairs ``edges`` (a, b); the component's least node.

    Edges turn into stars round by round: every node links its greater neighbours to the least
    node it knows, then its lesser ones ("large star" and "small star").  The number of rounds grows
    with the logarithm of the longest path, and the number of edges never grows.  A node with very
    many neighbours is met by partial aggregation, and by a join whose other side has one row for it.
    Loops and repeated edges change nothing.  Each round is checkpointed in the shared folder.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = edges.where(F.col("a") != F.col("b")).select(high, low).distinct().checkpoint()
    while True:
        ends = (links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
                .groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if ends.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty():
            break
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        raised = (both.join(least, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = raised.groupBy("high").agg(F.min("low").alias("least"))
        lowered = raised.join(least, "high")
        links = (lowered.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low")))
                 .distinct().checkpoint())
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
