"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) for every node of ``links`` but the roots themselves.

    ``links`` has two BIGINT columns a and b. Every pass points larger neighbours, then smaller ones, to the smallest
    neighbour of their node until each component is a star, which takes a number of passes that grows with the
    logarithm of its size. The nodes' minima are aggregated before the shuffle and joined back null-safely, so
    Spark can split the partition of a node with very many neighbours. Links of a node to itself and nulls are
    ignored; an empty table gives an empty result.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state[0] == 0 or state == before:
            return links
        before = state
        both = links.union(links.select("root", "node"))
        low = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("root"), F.col("of")).alias("low"))
        large = (both.join(low, F.col("node").eqNullSafe(F.col("of"))).where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("low"))
        small = large.join(low, F.col("node").eqNullSafe(F.col("of")))
        links = cut_lineage(small.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                            .union(small.select("node", "low")).distinct())
