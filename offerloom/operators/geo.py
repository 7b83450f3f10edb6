"""Spatial equi-joins on point columns, which are structs of ``lat`` and ``lon``.

Points are indexed in an Earth-centred grid of cubes. Unlike a latitude/longitude grid, it has no
discontinuity at the antimeridian and its cells don't shrink towards the poles.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.geo import EARTH_RADIUS_KM, cartesian_km_sql, haversine_km
from offerloom.operators.joins import salted_join

PATCH_KM = 100.0
TOLERANCE_KM = 1e-3
NO_CUBE = 2**62
AXES = "xyz"
# Chord distance is a cheap lower bound on great-circle distance and preserves its ordering.
CHORD_KM = "sqrt(pow(_point_x - _place_x, 2) + pow(_point_y - _place_y, 2) + pow(_point_z - _place_z, 2))"


def _with_position(df: DataFrame, point_col: str) -> DataFrame:
    """Add the Cartesian coordinates of ``point_col``."""
    return df.selectExpr(
        "*",
        *(
            f"{sql} as _{point_col}_{axis}"
            for axis, sql in zip(AXES, cartesian_km_sql(point_col), strict=True)
        ),
    )


def _cube(point_col: str, side_km: float, offset_km: float = 0.0) -> tuple[str, int]:
    """Return SQL for the id of the cube containing the offset position, and the number of cubes per axis."""
    width = int(2 * EARTH_RADIUS_KM / side_km) + 4
    x, y, z = (
        f"floor((_{point_col}_{axis} + {offset_km}D) / {side_km}D)" for axis in AXES
    )
    # A non-nullable join key stops Spark from evaluating the trigonometry a second time in a null check.
    return f"coalesce(({x} * {width} + {y}) * {width} + {z}, {NO_CUBE})", width


def join_within_radius(
    df: DataFrame, places: DataFrame, radius_km: float, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row's ``point`` to every ``place`` less than ``radius_km`` away, and add ``distance_km``.

    Cubes are twice as wide as the radius, so eight of them cover a place's search area. Places are
    replicated to those cubes; the rows of ``df``, identified by ``key``, are never replicated.
    """
    padded_radius_km = radius_km + TOLERANCE_KM
    corner_cube, width = _cube("place", 2 * padded_radius_km, -padded_radius_km)
    cube_offsets = ", ".join(
        f"{(x * width + y) * width + z}L" for x, y, z in product((0, 1), repeat=3)
    )
    replicated_places = (
        _with_position(places.filter("place is not null"), "place")
        .selectExpr("*", f"explode(array({cube_offsets})) as _step")
        .selectExpr("*", f"{corner_cube} + _step as _cube")
    )
    points = _with_position(df, "point").selectExpr(
        "*", f"{_cube('point', 2 * padded_radius_km)[0]} as _cube"
    )
    distance = haversine_km("point", "place")
    is_within_radius = F.when(F.expr(CHORD_KM) < padded_radius_km, distance < radius_km)
    pairs = salted_join(
        points, replicated_places, ["_cube"], how, key, where=is_within_radius
    )
    return pairs.select(*df.columns, *places.columns, distance.alias("distance_km"))


def join_nearest_candidates(
    df: DataFrame, places: DataFrame, on: str, key: str, always: str = "false"
) -> DataFrame:
    """Join rows to places ``on`` a column, keeping nearest-neighbour candidates and places that match ``always``.

    The places for each join key are grouped into spatial patches. A patch is pruned if its bounding box
    is farther away than the nearest patch representative, so a row whose join key covers a whole country
    is compared with that country's patches and only a few of its places. Every place tied for nearest
    to a ``key`` is kept, regardless of distance.
    """
    members = _with_position(places.filter(f"{always} or place is not null"), "place")
    members = members.selectExpr(
        "*", f"if({always}, {NO_CUBE}, {_cube('place', PATCH_KM)[0]}) as _patch"
    )
    patches = members.groupBy(on, "_patch").agg(
        *(
            F.expr(f"{bound}(_place_{axis}) as _{bound}_{axis}")
            for axis in AXES
            for bound in ("min", "max")
        ),
        *(
            F.expr(f"min_by(_place_{axis}, xxhash64(place)) as _place_{axis}")
            for axis in AXES
        ),
    )
    axis_gaps = (
        f"greatest(_min_{axis} - _point_{axis}, _point_{axis} - _max_{axis}, 0)"
        for axis in AXES
    )
    bbox_distance = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in axis_gaps)})"

    points = _with_position(df, "point")
    candidate_patches = (
        salted_join(points, patches, [on], "inner", key)
        .selectExpr(
            *points.columns,
            "_patch",
            f"{bbox_distance} as _at_least",
            f"{CHORD_KM} as _to_representative",
        )
        .selectExpr(
            "*",
            f"min(_to_representative) over (partition by {key}) + {TOLERANCE_KM}D as _at_most",
        )
        .filter(f"_patch = {NO_CUBE} or _at_least <= _at_most")
    )
    pairs = salted_join(candidate_patches, members, [on, "_patch"], "inner", key)
    candidates = pairs.filter(f"_patch = {NO_CUBE} or {CHORD_KM} <= _at_most")
    return candidates.select(
        *df.columns,
        *places.drop(on).columns,
        haversine_km("point", "place").alias("distance_km"),
    )
