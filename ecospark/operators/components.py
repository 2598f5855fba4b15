"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecospark.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with its component's smallest node.

    Nodes are numbers, or structs, which compare field by field. Each pass hangs
    all larger neighbours of a node on its smallest neighbour, then all smaller
    ones, which ends in one star per component after a number of passes that
    grows with the logarithm of the longest chain. Neighbour lists are only ever
    reduced to a minimum, so hubs need no memory. Returns (node, root), roots
    included; no edges give no rows.
    """
    edges = cut_lineage(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        near = _both_ways(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = near.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
                 .unionAll(least.selectExpr("a", "m AS b")))
        edges = cut_lineage(small.where("a <> b").distinct())
    return (edges.selectExpr("a AS node", "b AS root")
            .unionAll(edges.selectExpr("b AS node", "b AS root").distinct()))
