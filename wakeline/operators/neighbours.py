"""K-nearest-neighbour search using equi-joins on a hierarchical grid of cubes in Earth-centred (ECEF) coordinates.

The chord between two positions is never longer than their great-circle distance, so checking the cubes
that intersect the search sphere finds every neighbour, including at the poles and the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, distance_m, to_ecef, point_from_columns
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

_AXES = ("_x", "_y", "_z")
_ROUNDING_TOLERANCE_M = 1e-3

# Cubes at each level have an edge length of 2**level metres.
_FINEST_LEVEL = -4


def nearest_neighbours(
    points: DataFrame, id_col: str, k: int, max_distance_m: float
) -> DataFrame:
    """Find each row's `k` nearest neighbours within `max_distance_m`: `place` (rank), `neighbour_id` and `distance_m`.

    Ties go to the smallest id. The search radius adapts to each position: the smallest enclosing cube with
    enough rows bounds the distance to its neighbours, so dense areas such as harbours cost no more per
    vessel than the open sea. `points` is read several times and should be materialized or cached.
    """
    coord_cols = ["latitude", "longitude"]
    k_with_self = k + 1
    top_level = max(math.ceil(math.log2(max(max_distance_m, 1))), _FINEST_LEVEL + 1)
    edge = F.pow(2, "_level")
    cube_keys = ["_level", *_AXES]

    # Among rows with identical coordinates, only the first k + 1 by id can be a nearest neighbour.
    candidates = (
        points.select(
            id_col,
            *coord_cols,
            F.row_number()
            .over(Window.partitionBy(*coord_cols).orderBy(id_col))
            .alias("_rank"),
        )
        .filter(F.col("_rank") <= k_with_self)
        .withColumn(
            "_level", F.explode(F.sequence(F.lit(_FINEST_LEVEL), F.lit(top_level)))
        )
        .transform(_assign_cube, edge)
    )
    full_cubes = (
        candidates.groupBy(*cube_keys).count().filter(F.col("count") >= k_with_self)
    )

    # Search one level above the smallest full cube (at least k + 1 rows), where the edge length exceeds its diagonal.
    search_cubes = (
        candidates.filter(F.col("_rank") == 1)
        .join(full_cubes, cube_keys, "left")
        .groupBy(*coord_cols)
        .agg(F.min(F.when(F.col("count").isNotNull(), F.col("_level"))).alias("_full"))
        .select(
            *(F.col(name).alias(f"a_{name}") for name in coord_cols),
            F.least(F.col("_full") + 1, F.lit(top_level)).alias("_level"),
            F.least(
                F.pow(2, "_full") * math.sqrt(3), F.lit(float(max_distance_m))
            ).alias("_reach"),
        )
        .transform(
            _explode_overlapping_cubes, point_from_columns("a_"), edge, F.col("_reach")
        )
    )
    distance_window = Window.partitionBy("a_latitude", "a_longitude").orderBy(
        "distance_m", id_col
    )
    nearest_by_position = (
        search_cubes.join(candidates.drop("_rank"), cube_keys)
        .select(
            "a_latitude",
            "a_longitude",
            id_col,
            distance_m(point_from_columns("a_"), point_from_columns()).alias(
                "distance_m"
            ),
        )
        .filter(F.col("distance_m") <= max_distance_m)
        .withColumn("_rank", F.row_number().over(distance_window))
        .filter(F.col("_rank") <= k_with_self)
        .groupBy(*(F.col(f"a_{name}").alias(name) for name in coord_cols))
        .agg(
            F.array_sort(
                F.collect_list(F.struct("distance_m", F.col(id_col).alias("id")))
            ).alias("_found")
        )
    )
    neighbours = F.slice(
        F.filter("_found", lambda entry: entry.id != F.col(id_col)), 1, k
    )
    return (
        lookup_join(
            points, materialize(nearest_by_position), coord_cols, spread_by=[id_col]
        )
        .select(id_col, F.posexplode(neighbours))
        .select(
            id_col,
            (F.col("pos") + 1).alias("place"),
            F.col("col.id").alias("neighbour_id"),
            "col.distance_m",
        )
    )


def _assign_cube(rows: DataFrame, edge: Column) -> DataFrame:
    coordinates = to_ecef(point_from_columns())
    return rows.withColumns(
        {
            axis: F.floor(value / edge)
            for axis, value in zip(_AXES, coordinates, strict=True)
        }
    )


def _explode_overlapping_cubes(
    rows: DataFrame, centre: Point, edge: Column, radius: Column
) -> DataFrame:
    """Explode each row into one row per cube that comes within `radius` of `centre` along all three axes."""
    padded_radius = radius + _ROUNDING_TOLERANCE_M
    rows = rows.withColumns(dict(zip(_AXES, to_ecef(centre), strict=True)))
    for axis in _AXES:
        cubes = F.sequence(
            F.floor((F.col(axis) - padded_radius) / edge),
            F.floor((F.col(axis) + padded_radius) / edge),
        )
        rows = rows.withColumn(axis, F.explode(cubes))
    return rows
