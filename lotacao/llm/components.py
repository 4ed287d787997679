"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, least) with ``least`` lowered to the smallest in the node's component.

    ``links`` has columns a and b. Only linked nodes take part in the rounds: each hands its component's
    root the smallest root next to it, then every node jumps to its root's root. The number of rounds grows
    with the logarithm of the longest chain. Each round is checkpointed, so a lost executor costs one round.
    """
    both = links.union(links.select("b", "a")).filter("a <> b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("root")).checkpoint()
    while True:
        # The smallest root next to each root, over all links of its nodes.
        ends = both.join(labels.select(F.col("node").alias("a"), F.col("root").alias("from")), "a")
        ends = ends.join(labels.select(F.col("node").alias("b"), F.col("root").alias("to")), "b").filter("to < from")
        hooks = ends.groupBy("from").agg(F.min("to").alias("to"))
        hooked = labels.join(hooks, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        jumps = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = hooked.join(jumps, "root", "left").select("node", F.least("root", F.coalesce("next", "root")).alias("root"))
        before, labels = labels, moved.checkpoint()
        changed = labels.join(before.withColumnRenamed("root", "old"), "node").filter("root <> old")
        if changed.isEmpty():
            break
    least = nodes.join(labels, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    smallest = least.groupBy("root").agg(F.min("least").alias("least"))
    return least.drop("least").join(smallest, "root").select("node", "least")
