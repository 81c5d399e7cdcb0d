"""Great-circle distance and grid helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = DEFAULT_CONFIG.earth_radius_m) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; the chord between two points fixes their distance."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_for(metres: float, radius_m: float = DEFAULT_CONFIG.earth_radius_m) -> float:
    return 2 * math.sin(metres / (2 * radius_m))


def cell_edge(metres: float) -> float:
    """Edge of the cubes below: the chord of ``metres``, and a little more against rounding."""
    return chord_for(metres) * 1.0001


def cell_columns(lat: Column, lon: Column, metres: float, prefix: str = "_c") -> dict[str, Column]:
    """Cube of a 3-D grid whose edge is the chord of ``metres``.

    Two points within ``metres`` lie in the same or adjacent cubes, anywhere on
    the globe (poles and the antimeridian included), so a join on cube ids
    finds every candidate pair.
    """
    edge = cell_edge(metres)
    x, y, z = unit_vector(lat, lon)
    return {f"{prefix}x": F.floor(x / edge), f"{prefix}y": F.floor(y / edge), f"{prefix}z": F.floor(z / edge)}


NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def neighbour_cells(prefix: str = "_c") -> Column:
    """The 27 cubes around a point's cube, as an array to explode."""
    return F.array(*[
        F.struct((F.col(f"{prefix}x") + dx).alias("x"), (F.col(f"{prefix}y") + dy).alias("y"),
                 (F.col(f"{prefix}z") + dz).alias("z"))
        for dx, dy, dz in NEIGHBOUR_OFFSETS
    ])


def touches_surface(x: Column, y: Column, z: Column, edge: float) -> Column:
    """Whether a cube of the grid can hold points of the unit sphere: its centre lies no farther from it than half a diagonal."""
    centre = F.sqrt(sum(((c + 0.5) * edge * ((c + 0.5) * edge) for c in (x, y, z)), F.lit(0.0)))
    return F.abs(centre - 1) <= edge * 0.87
