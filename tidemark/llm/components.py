"""Connected components of a link table by randomised contraction.

Each round every node adopts the member of its neighbourhood (itself
included) with the smallest hash under that round's seed, links are rewritten
to the adopted nodes, and links inside one node disappear. The random order
shrinks chains and stars alike by a constant factor a round, so the number of
rounds grows with the logarithm of the number of nodes. Every step is a
partially aggregated ``groupBy`` or a join; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (columns ``a``, ``b``, 64-bit ids).

    ``component`` is one of the component's nodes. Self-links and repeated
    links are ignored; nodes that only appear in self-links are not returned.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    seed = 0
    while not edges.isEmpty():
        seed += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("h"), F.col(c).alias("n"))
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"))
        adopted = stored(best.select("node", F.least(F.col("near"), order("node"))["n"].alias("component")))
        to = lambda side: adopted.select(F.col("node").alias(side), F.col("component").alias("to_" + side))
        moved = edges.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b")
        edges = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if found is None:
            found = adopted
        else:
            step = adopted.select(F.col("node").alias("component"), F.col("component").alias("next"))
            found = found.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
