"""Planar geometry in metres.

A point is ``struct<x, y>``, a ring is a closed array of points (the last equals the first), and a
polygon is an array of rings: the exterior ring first, then the holes.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Definition of EPSG:2154 (Lambert-93): a conformal conic projection of the GRS80 ellipsoid.
_SEMI_MAJOR_AXIS = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_SOUTH_PARALLEL, _NORTH_PARALLEL = 44.0, 49.0
_ORIGIN_LON, _ORIGIN_LAT = 3.0, 46.5
_ORIGIN_X, _ORIGIN_Y = 700_000.0, 6_600_000.0
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))


def _radius_and_isometric_latitude(degrees: float) -> tuple[float, float]:
    """Return the radius and isometric latitude of a parallel."""
    sine = math.sin(math.radians(degrees))
    cosine = math.cos(math.radians(degrees))
    radius = _SEMI_MAJOR_AXIS * cosine / math.sqrt(1 - (_ECCENTRICITY * sine) ** 2)
    return radius, math.atanh(sine) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sine)


def to_lambert93(lon: Column, lat: Column) -> Column:
    """Project longitude and latitude in degrees to a Lambert-93 point; null if either is null.

    No datum shift is applied.
    Formulas from Snyder (1987), Map Projections: A Working Manual, chapter 15.
    """
    south_radius, south_iso_lat = _radius_and_isometric_latitude(_SOUTH_PARALLEL)
    north_radius, north_iso_lat = _radius_and_isometric_latitude(_NORTH_PARALLEL)
    cone = math.log(south_radius / north_radius) / (north_iso_lat - south_iso_lat)
    scale = south_radius / cone * math.exp(cone * south_iso_lat)
    apex_y = _ORIGIN_Y + scale * math.exp(
        -cone * _radius_and_isometric_latitude(_ORIGIN_LAT)[1]
    )

    lat_rad = F.radians(lat)
    iso_lat = (
        F.asinh(F.tan(lat_rad))
        - F.atanh(F.sin(lat_rad) * _ECCENTRICITY) * _ECCENTRICITY
    )
    radius = F.exp(iso_lat * -cone) * scale
    angle = F.radians(lon - _ORIGIN_LON) * cone
    x = radius * F.sin(angle) + _ORIGIN_X
    y = apex_y - radius * F.cos(angle)
    return F.when(F.isnotnull(lon) & F.isnotnull(lat), point(x, y))


def point(x: Column, y: Column) -> Column:
    """Build a point struct from its coordinates."""
    return F.struct(x.alias("x"), y.alias("y"))


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, or null if a coordinate is missing."""
    return F.hypot(a["x"] - b["x"], a["y"] - b["y"])


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _map_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    num_edges = F.size(ring) - 1
    return F.zip_with(F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), func)


def _cross_product(a: Column, b: Column, c: Column) -> Column:
    """Return twice the triangle's signed area: positive if ``c`` is left of the line a -> b."""
    x, y = a["x"], a["y"]
    return (b["x"] - x) * (c["y"] - y) - (b["y"] - y) * (c["x"] - x)


def _holes(polygon: Column) -> Column:
    return F.slice(polygon, 2, F.size(polygon))


def is_ring(points: Column) -> Column:
    """Check whether an array is a closed ring of at least four points with no null coordinates."""
    all_non_null = F.forall(points, lambda p: F.isnotnull(p["x"]) & F.isnotnull(p["y"]))
    is_closed = F.get(points, 0) == F.try_element_at(points, F.lit(-1))
    return F.coalesce((F.size(points) >= 4) & all_non_null & is_closed, F.lit(False))


def _ring_area(ring: Column) -> Column:
    # Fan triangulation from the first vertex keeps the products small, which preserves precision.
    return (
        F.abs(array_sum(_map_edges(ring, lambda a, b: _cross_product(ring[0], a, b))))
        / 2
    )


def area(polygon: Column) -> Column:
    """Return the area of the exterior ring minus the area of the holes."""
    return _ring_area(polygon[0]) - array_sum(F.transform(_holes(polygon), _ring_area))


def perimeter(polygon: Column) -> Column:
    """Return the total length of all rings, including holes."""
    return array_sum(
        F.flatten(F.transform(polygon, lambda ring: _map_edges(ring, distance)))
    )


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of points as four named columns."""
    return {
        "x_min": F.array_min(points["x"]),
        "y_min": F.array_min(points["y"]),
        "x_max": F.array_max(points["x"]),
        "y_max": F.array_max(points["y"]),
    }


def covers(polygon: Column, position: Column) -> Column:
    """Check whether a point is on any ring, or inside the exterior ring and outside all holes."""
    x, y = position["x"], position["y"]

    def is_on_edge(a: Column, b: Column) -> Column:
        in_bbox = ((a["x"] - x) * (b["x"] - x) <= 0) & (
            (a["y"] - y) * (b["y"] - y) <= 0
        )
        return in_bbox & (_cross_product(a, b, position) == 0)

    def crosses_ray(a: Column, b: Column) -> Column:
        ends_above = b["y"] > y
        return ((a["y"] > y) != ends_above) & (
            (_cross_product(a, b, position) > 0) == ends_above
        )

    def is_in_ring(ring: Column) -> Column:
        return F.size(F.array_remove(_map_edges(ring, crosses_ray), False)) % 2 == 1

    inside = is_in_ring(polygon[0]) & ~F.exists(_holes(polygon), is_in_ring)
    return inside | F.exists(
        polygon, lambda ring: F.array_contains(_map_edges(ring, is_on_edge), True)
    )
