"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes: one row ``(node, component)`` per node with a link.

    ``links`` has two integer columns; direction, repeats, self-links and
    links with a null end make no difference. ``component`` is the smallest
    node of the group.

    The graph is contracted until no link is left: every node joins the least
    node among its neighbours and their neighbours, and the links between the
    merged nodes go into the next round. Each round orders the nodes anew (an
    XOR with another mask), so that long chains shrink by a constant factor
    too, and the number of rounds grows with the logarithm of the input. Every
    round is written to the shared folder, which keeps plans short and lets a
    lost executor cost one round at most.
    """
    a, b = links.columns[:2]
    edges = materialize(links.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b"))
                        .where("a <> b").distinct(), "component-links")
    order = random.Random(0)
    mask, rounds = 0, []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = (both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(F.lit(mask).cast("bigint"))).alias("low"))
               .select("a", F.least("low", F.col("a").bitwiseXOR(F.lit(mask).cast("bigint"))).alias("low")))
        parents = materialize(
            both.join(low.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("low").alias("low"))
            .select(F.col("a").alias("node"),
                    F.col("low").bitwiseXOR(F.lit(mask).cast("bigint")).alias("parent")), "component-parents")
        rounds.append(parents)
        edges = materialize(
            edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(), "component-links")
        mask = order.getrandbits(63)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = (rounds.pop().join(later, "parent", "left")
                 .select("node", F.coalesce("root", "parent").alias("parent")))
    roots = materialize(roots, "component-roots")
    least = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(least, "parent").select("node", "component")
