"""Spatial self-join of points on great-circle distance."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join

EARTH_RADIUS_KM = 6371


def find_pairs_within_distance(points: DataFrame, max_distance_km: float) -> DataFrame:
    """Return pairs ``a``, ``b`` within a great-circle distance, in both orders and with self-pairs.

    ``points`` has three columns: name, latitude and longitude. Points are bucketed into a 3D grid
    with cells as wide as the distance, and compared only within the same or adjacent cells. Unlike
    a latitude/longitude grid, this needs no special handling at the poles or the antimeridian.
    """
    chord = 2 * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    coords = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    bucketed = points.toDF("name", "latitude", "longitude").select(
        "name", F.array(*coords), F.array(*(F.floor(coord / chord) for coord in coords))
    )
    offsets = F.explode(
        F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    )
    probes = bucketed.toDF("a", "at_a", "cube").withColumn("shift", offsets)
    adjacent_cell = F.array(*(F.col("cube")[n] + F.col("shift")[n] for n in range(3)))
    candidates = skew_join(
        probes.withColumn("cube", adjacent_cell),
        bucketed.toDF("b", "at_b", "cube"),
        "cube",
    )
    squared_distance = sum(F.expr(f"pow(at_a[{n}] - at_b[{n}], 2)") for n in range(3))
    return candidates.filter(squared_distance <= chord**2).select("a", "b")
