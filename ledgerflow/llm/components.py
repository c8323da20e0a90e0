"""Connected components of a large undirected graph, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Join each edge (u, v) with the least node that u is linked with, itself included, as m."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), the latter being its smallest node.

    ``links`` has columns a and b. Nodes are moved from their neighbours to smaller ones until each
    hangs on the smallest of its component (the large-star and small-star steps of Kiveris et al.).
    The rounds needed grow with the logarithm of the component, not with the length of a chain.
    No step gathers a node's neighbours: each takes their minimum.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        near = _nearest(large)
        small = near.select("v", "m").unionByName(near.select(F.col("u").alias("v"), "m"))
        edges = written(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
