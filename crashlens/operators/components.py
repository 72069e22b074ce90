"""Connected components of a graph given as links, by alternating large and small stars.

Every step moves links towards the smallest node of their surroundings until each
component is a star around its smallest node (Kiveris and others, 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): the smallest node reachable from each other node.

    Nodes are of any type that can be ordered. Roots themselves and nodes without a link to another node have no row. The
    smallest neighbours are written before each join, so that adaptive execution
    can split the links of a node that has very many.
    """
    stars = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, now = None, fingerprint(stars)
    while now != before:
        both = stars.union(stars.select(F.col("root"), F.col("node")))
        least = materialize(both.groupBy("node").agg(
            F.least(F.min("root"), F.col("node")).alias("least")))
        large = materialize(both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = materialize(large.groupBy("node").agg(F.min("root").alias("least")))
        stars = materialize(large.join(least, "node").select(
            F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"),
        ).where("node <> root").distinct())
        before, now = now, fingerprint(stars)
    return stars


def fingerprint(rows: DataFrame) -> tuple:
    """A checksum that tells whether two tables hold the same different rows."""
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first())
