"""Groups of names that are written almost alike, by a set-similarity join with prefix filtering.

A name's pieces are its runs of three characters. Names that share enough pieces must
share one of each other's rarest few, so only names that meet there are compared
(Bayardo and others, 2007).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import materialize

PIECE = 3


def similar_name_groups(names: DataFrame, tenths: int = 8) -> DataFrame:
    """Group (area, name, weight) rows, one for each different name of an area.

    Two names of an area are alike when they share at least `tenths` tenths of all pieces
    found in either; names linked by a chain of such pairs form a group. Adds `leader`, the
    group's name with the highest weight, ties going to the first in text order. An empty
    table gives an empty table.
    """
    pieces = F.expr(f"array_distinct(transform(sequence(1, greatest(1, length(name) - {PIECE - 1})), "
                    f"i -> substring(name, i, {PIECE})))")
    named = materialize(names.withColumn("key", F.struct("area", "name")).withColumn("pieces", pieces).withColumn(
        "size", F.size("pieces")))
    listed = named.select("area", "key", "size", F.explode("pieces").alias("piece"))
    # Rarest pieces first. Names of other areas count too: any fixed order serves.
    frequency = listed.groupBy("piece").agg(F.count("*").alias("times"))
    ordered = materialize(listed.join(frequency, "piece").groupBy("area", "key", "size").agg(
        F.sort_array(F.collect_list(F.struct("times", "piece"))).alias("pieces")).select(
        "area", "key", "size", F.transform("pieces", lambda p: p["piece"]).alias("pieces")))
    # Alike names of sizes m and n share at least t * (m + n) / (1 + t) pieces, which is at least t * m.
    prefix = F.expr(f"size - ceil({tenths} * size / 10) + 1").cast("int")
    keyed = materialize(ordered.select("*", F.posexplode(F.slice("pieces", F.lit(1), prefix)).alias("at", "piece")))
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.area") == F.col("b.area")) & (F.col("a.piece") == F.col("b.piece"))
                 & (F.col("a.key") < F.col("b.key"))
                 & (F.col("a.size") * 10 >= F.col("b.size") * tenths) & (F.col("b.size") * 10 >= F.col("a.size") * tenths))
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    alike = met.where(shared * 10 >= (F.col("a.size") + F.col("b.size") - shared) * tenths).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    roots = connected_components(alike)
    grouped = materialize(named.join(roots, F.col("key") == F.col("node"), "left").select(
        *names.columns, F.coalesce("root", "key").alias("group")))
    leaders = grouped.groupBy("group").agg(
        F.min(F.struct(-F.col("weight"), "name")).alias("first"))
    return grouped.join(leaders, "group").select(*names.columns, F.col("first.name").alias("leader"))
