"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import store, with_group_totals


def _least_neighbour(links: DataFrame) -> DataFrame:
    return with_group_totals(links, "a", "b", {"least": (F.min("b"), F.min)})


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b: bigint): columns node, root.

    Alternates two steps until nothing changes: every node sends its larger neighbours to the
    smallest one it knows, then its smaller neighbours and itself. The number of rounds grows with
    the logarithm of the longest chain. Nodes without links are absent; links of a node to itself
    and null ends are ignored. Each round is written to shared storage.
    """
    a, b = F.col("a"), F.col("b")
    edges = store(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (_least_neighbour(both).where(b > a)
                 .select(b.alias("a"), F.least(a, F.col("least")).alias("b")))
        near = _least_neighbour(large.distinct())
        small = near.select(a, F.col("least").alias("b")).union(
            near.where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b")))
        edges = store(small.distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(b.alias("node"), b.alias("root")).distinct()
    return edges.select(a.alias("node"), b.alias("root")).union(roots)
