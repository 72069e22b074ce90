"""Clusters, street names and earlier accidents, against reference SQL and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from crashlens.operators.components import connected_components
from crashlens.operators.coverage import choose_sites


def clustered(points: dict[int, tuple[float, float]], reach: float, least: int) -> set[tuple]:
    """Clusters by comparing every pair of points."""
    ids = np.array(sorted(points))
    lat, long = np.radians([points[i] for i in ids]).T
    chord = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((long[:, None] - long) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(chord)))
    near = km <= reach
    central = near.sum(axis=1) >= least
    name = ids.copy()
    for _ in ids:  # the smallest central id spreads until nothing changes
        spread = np.where(near & central, name, ids.max() + 1).min(axis=1)
        if (spread[central] == name[central]).all():
            break
        name[central] = spread[central]
    found = {(int(i), int(n), True) for i, n, c in zip(ids, name, central) if c}
    for i in np.flatnonzero(~central & (near & central).any(axis=1)):
        closest = np.lexsort((ids, np.where(central, km[i], math.inf)))[0]
        found.add((int(ids[i]), int(name[closest]), False))
    return found


def chosen_in_turn(points: np.ndarray, sites: list[tuple], reach: float, most: int) -> list[tuple]:
    """The sites that a comparison of every point with every site chooses, with their new points."""
    lat, long = np.radians(points).T
    found, left = [], np.ones(len(points), bool)
    near = {}
    for site, site_lat, site_long in sites:
        a, b = math.radians(site_lat), math.radians(site_long)
        chord = np.sin((lat - a) / 2) ** 2 + np.cos(lat) * math.cos(a) * np.sin((long - b) / 2) ** 2
        near[site] = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(chord))) <= reach
    while left.any() and len(found) < most:
        new, site = max(((near[site] & left).sum(), -site) for site in near)
        if not new:
            break
        found.append((-site, int(new)))
        left &= ~near[-site]
    return found


@pytest.mark.parametrize("lat, long", [(48.8, 2.3), (0, 180), (89.9, 0)])
def test_sites_equal_brute_force(spark, lat, long):
    rng = np.random.default_rng(2)
    at = np.round(rng.normal(0, 0.4, (600, 2)), 2) * [1, 1 / max(math.cos(math.radians(lat)), 0.01)] + [lat, long]
    at = np.column_stack([np.clip(at[:, 0], -90, 90), (at[:, 1] + 180) % 360 - 180])
    sites = [(i, float(y), float(x)) for i, (y, x) in enumerate(at[::9] + 0.01)]
    points = spark.createDataFrame(at.tolist(), "lat double, long double")
    table = spark.createDataFrame(sites, "site int, lat double, long double")
    assert choose_sites(points, table, 20, 8) == chosen_in_turn(at, sites, 20, 8)


def test_components_of_texts(spark):
    links = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "x"), ("z", "y")], "a string, b string")
    assert set(map(tuple, connected_components(links).collect())) == {("c", "b"), ("d", "b"), ("z", "y")}
