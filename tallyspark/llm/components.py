"""Connected components of a graph given by its links, in rounds of hooking and contraction.

Each round points every node at its smallest neighbour, follows the pointers to their ends, and replaces the
graph by one of the ends alone. A component with more than one node loses at least half of its nodes per
round, so the number of rounds grows with the logarithm of the largest component. All tables are distributed, and each
round is written to the shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node as ``root``, for all nodes of ``links`` (long ``a``, ``b``).

    Links need no order and may repeat; self-links only make their node appear.
    """
    links = materialize(links.select("a", "b").distinct())
    found = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn(
        "root", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hook = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                           .withColumn("to", F.least("node", "to")))
        while True:
            ahead = hook.select(F.col("node").alias("to"), F.col("to").alias("ahead"))
            jumped = materialize(hook.join(ahead, "to").select("node", "to", "ahead"))
            hook = jumped.select("node", F.col("ahead").alias("to"))
            if jumped.where("to <> ahead").isEmpty():
                break
        found = materialize(found.join(hook.select(F.col("node").alias("root"), "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")))
        links = links.join(hook.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a").join(
            hook.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
        links = materialize(links.where("a_to <> b_to").select(
            F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b")).distinct())
    return found
