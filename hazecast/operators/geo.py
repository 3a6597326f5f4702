"""Nearby monitoring locations by great-circle distance, without an all-pairs join.

Locations are placed on the unit sphere and binned into cubes whose edge is the
chord length of the search radius. Two locations within the radius are at most
one cube apart on each axis, so each location meets only the locations of its
27 surrounding cubes: an equi-join on the cube, then the exact haversine test.
Where many lie close together, the search starts with a small radius and
widens it only for locations that have found too few neighbours.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.session import shared_root

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _unit_xyz(lat: Column, lon: Column) -> list[Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def _within(of: DataFrame, sites: DataFrame, radius_m: float, radius_earth_m: float) -> DataFrame:
    """Pairs of a site of ``of`` and one of ``sites`` at most ``radius_m`` apart, with their distance."""
    # Chord of the radius on the unit sphere, padded so rounding never loses a pair.
    cube = 2 * math.sin(radius_m / radius_earth_m / 2) * 1.001 + 1e-12
    axes = ("cx", "cy", "cz")
    place = [F.floor(x / F.lit(cube)).alias(a) for x, a in zip(_unit_xyz(F.col("latitude"), F.col("longitude")), axes, strict=True)]
    around = sites.select(F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"), *place)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    pairs = of.select("latitude", "longitude", *place).join(around, list(axes))
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("n_lat"), F.col("n_lon"), radius_earth_m)
    return pairs.select("latitude", "longitude", "n_lat", "n_lon", dist.alias("distance_m")).where(F.col("distance_m") <= F.lit(radius_m))


def _densest(sites: DataFrame, radius_m: float, radius_earth_m: float) -> int:
    """The most sites in one cube of the search for ``radius_m``."""
    cube = 2 * math.sin(radius_m / radius_earth_m / 2)
    cell = [F.floor(x / F.lit(cube)) for x in _unit_xyz(F.col("latitude"), F.col("longitude"))]
    return sites.groupBy(*cell).count().agg(F.max("count")).first()[0] or 0


def locations_within(
    locations: DataFrame, radius_m: float = 25_000.0, limit: int = 20, radius_earth_m: float = EARTH_RADIUS_M, dense: int = 1000
) -> DataFrame:
    """For each location, the other locations within ``radius_m``, nearest first.

    Ties in distance go to the smaller neighbor_id; at most ``limit`` per
    location, ranked from 1. Locations without coordinates give and get no
    rows, and a location is never its own neighbour.

    Locations at one place are one site, which needs only its ``limit`` + 1 smallest ids.
    The first radius leaves at most ``dense`` sites in a cube. Sites with ``limit`` others
    within a radius are done; the rest, which therefore lie thinly, go on with four times
    that radius. So no site meets more than a bounded number of searching ones.
    """
    spot = ["latitude", "longitude"]
    placed = locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("location_id", *spot)
    own = Window.partitionBy(*spot).orderBy("location_id")
    named = placed.withColumn("k", F.row_number().over(own)).where(F.col("k") <= limit + 1).drop("k")
    sites = named.select(*spot).distinct()

    radii = [radius_m]
    while radii[0] > 1 and _densest(sites, radii[0], radius_earth_m) > dense:
        radii.insert(0, radii[0] / 4)
    found, left = [], sites
    for radius in radii:
        near = _within(left, sites, radius, radius_earth_m)
        if radius < radius_m:
            shared_root(locations.sparkSession)
            near = near.checkpoint()
            full = near.groupBy(*spot).count().where(F.col("count") > limit).select(*spot)
            near = near.join(full, spot, "left_semi")
            left = left.join(full, spot, "left_anti").checkpoint()
        found.append(near)
    near = reduce(DataFrame.unionByName, found)
    # The nearest sites of each site, itself included, hold all its locations' neighbours.
    closest = Window.partitionBy(*spot).orderBy("distance_m")
    near = near.withColumn("k", F.rank().over(closest)).where(F.col("k") <= limit + 1)
    ids = named.select(F.col("location_id").alias("neighbor_id"), F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"))
    near = near.join(ids, ["n_lat", "n_lon"]).withColumn("k", F.row_number().over(closest.orderBy("distance_m", "neighbor_id")))
    near = near.where(F.col("k") <= limit + 1).select(*spot, "neighbor_id", "distance_m")
    pairs = placed.join(near, spot).where(F.col("location_id") != F.col("neighbor_id"))
    w = Window.partitionBy("location_id").orderBy("distance_m", "neighbor_id")
    ranked = pairs.select("location_id", "neighbor_id", "distance_m", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(limit))


def nearest_to(locations: DataFrame, latitude: float, longitude: float, radius_m: float = 25_000.0, limit: int = 20) -> DataFrame:
    """location_id and distance_m of the ``limit`` locations nearest to a coordinate, at most ``radius_m`` away.

    Ties go to the smaller location_id; locations without coordinates are left out.
    """
    dist = haversine_m(F.lit(latitude), F.lit(longitude), F.col("latitude"), F.col("longitude"))
    near = locations.select("location_id", dist.alias("distance_m")).where(F.col("distance_m") <= radius_m)
    return near.orderBy("distance_m", "location_id").limit(limit)
