"""Choose places that together reach the most points, one after another.

Points that the same sites reach are alike for every choice, so they are counted together
first. How many such counts there are depends on the map, not on the number of points, and
each choice reads only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.clusters import Grid, distance_sql
from crashlens.session import materialize


def reached_together(points: DataFrame, sites: DataFrame, reach_km: float) -> DataFrame:
    """Number of `points` (lat, long) for each set of `sites` (site, lat, long) that reaches them."""
    grid = Grid(reach_km)
    nearby = grid.reached(sites).groupBy(F.col("near").alias("cell")).agg(
        F.collect_list(F.struct("site", "lat", "long")).alias("nearby"))
    spots = grid.place(points.groupBy("lat", "long").agg(F.count("*").alias("points")))
    within = f"filter(nearby, s -> {distance_sql('lat', 'long', 's.lat', 's.long')} <= {reach_km})"
    return spots.join(nearby, "cell").select(
        F.expr(f"array_sort(transform({within}, s -> s.site))").alias("sites"), "points").groupBy("sites").agg(
        F.sum("points").alias("points"))


def choose_sites(points: DataFrame, sites: DataFrame, reach_km: float, most: int) -> list[tuple]:
    """Up to `most` sites as (site, new points), each reaching the most points not reached before.

    Ties go to the smaller site. Choosing ends early when no site reaches a further point.
    """
    together = materialize(reached_together(points, sites, reach_km))
    chosen: list[tuple] = []
    while len(chosen) < most:
        left = together.where(~F.arrays_overlap("sites", F.array(*[F.lit(site) for site, _ in chosen]))) \
            if chosen else together
        best = left.select(F.explode("sites").alias("site"), "points").groupBy("site").agg(
            F.sum("points").alias("points")).orderBy(F.desc("points"), "site").first()
        if best is None:
            break
        chosen.append((best.site, best.points))
    return chosen
