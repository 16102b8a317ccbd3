"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from careworks.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root); nodes that are roots are left out.

    ``links`` has columns a and b. Two steps take turns until nothing
    changes: every node links its larger neighbours to its smallest one, then
    its smaller neighbours and itself. Both need only minima per node, which
    are formed before rows move, and the number of rounds grows with the
    logarithm of the longest way between two nodes.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("link"))
        links = stored(small.select(F.col("link.a").alias("a"), F.col("link.root").alias("b"))
                       .where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
