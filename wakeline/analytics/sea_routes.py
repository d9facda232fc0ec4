"""Shortest-path distances to ports over a grid of navigable cells inferred from vessel traffic."""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.places import CELL_KEY, MILE_GRID
from wakeline.functions.batches import haversine_m
from wakeline.functions.clock import floor_div
from wakeline.functions.geo import grid_cell
from wakeline.sources.scratch import materialize

# Tile width in cells. A task holds one tile plus its halo in memory, at most 258 x 258 cells.
TILE_CELLS = 256

_TILE_KEY = ["tile_y", "tile_x"]
_UNREACHED = float("inf")
_NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]


def find_navigable_cells(
    fixes: DataFrame, ports: DataFrame, min_fixes: int = 3
) -> DataFrame:
    """Return the grid cells that contain a port or at least `min_fixes` fixes."""
    fix_cells = fixes.select(
        *grid_cell(MILE_GRID), F.lit(1).alias("fixes"), F.lit(False).alias("has_port")
    )
    port_cells = ports.select(*grid_cell(MILE_GRID), F.lit(0), F.lit(True))
    cells = (
        fix_cells.union(port_cells)
        .groupBy(*CELL_KEY)
        .agg(F.sum("fixes").alias("fixes"), F.max("has_port").alias("has_port"))
    )
    return cells.filter((F.col("fixes") >= min_fixes) | F.col("has_port"))


def compute_distances_to_port(cells: DataFrame) -> DataFrame:
    """Compute `route_m`, each cell's shortest-path distance to a port via adjacent cells, or null if unreachable.

    Tiles overlap by a one-cell halo. Each iteration solves tiles independently, then takes the minimum distance
    for shared cells; only tiles with an improved distance are solved again. The iteration count therefore depends
    on the number of tiles a route crosses, not the number of cells.
    """

    def get_tile_index(col_name: str, offset: int = 0) -> Column:
        return floor_div(F.col(col_name) + offset, TILE_CELLS)

    for tile_col, cell_col in zip(_TILE_KEY, CELL_KEY, strict=True):
        cells = cells.withColumn(
            tile_col,
            F.explode(
                F.sequence(get_tile_index(cell_col, -1), get_tile_index(cell_col, 1))
            ),
        )
    unsolved = cells.withColumn(
        "route_m", F.when(F.col("has_port"), 0.0).otherwise(_UNREACHED)
    ).drop("has_port")
    solved = unsolved.limit(0)
    min_distance = F.min("route_m").over(Window.partitionBy(*CELL_KEY))
    while True:
        tiles = solved.unionByName(
            unsolved.groupBy(*_TILE_KEY).applyInArrow(_solve_tile, unsolved.schema)
        )
        tiles = materialize(
            tiles.withColumns(
                {"route_m": min_distance, "improved": min_distance < F.col("route_m")}
            )
        )
        improved_tiles = tiles.filter("improved").select(*_TILE_KEY).distinct()
        if improved_tiles.isEmpty():
            break
        solved, unsolved = (
            tiles.join(improved_tiles, _TILE_KEY, how).drop("improved")
            for how in ("left_anti", "left_semi")
        )

    is_core_cell = (F.col("tile_y") == get_tile_index("cell_y")) & (
        F.col("tile_x") == get_tile_index("cell_x")
    )
    return tiles.filter(is_core_cell).select(
        *CELL_KEY, "fixes", F.nullif("route_m", F.lit(_UNREACHED)).alias("route_m")
    )


def _solve_tile(tile: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one tile, seeded with the current distances."""
    y = tile["cell_y"].to_numpy()
    x = tile["cell_x"].to_numpy()
    row, column = y - y.min() + 1, x - x.min() + 1
    index_grid = np.full((row.max() + 2, column.max() + 2), -1)
    index_grid[row, column] = np.arange(len(y))
    dy, dx = np.array(_NEIGHBOUR_OFFSETS).T
    neighbours = index_grid[row[:, None] + dy, column[:, None] + dx].tolist()
    latitude = (y[:, None] + 0.5) / MILE_GRID
    costs = haversine_m(latitude, 0, latitude + dy / MILE_GRID, dx / MILE_GRID).tolist()

    distances = tile["route_m"].to_pylist()
    frontier = sorted(
        (distance, cell)
        for cell, distance in enumerate(distances)
        if distance < _UNREACHED
    )
    while frontier:
        distance, cell = heapq.heappop(frontier)
        if distance > distances[cell]:
            continue
        for neighbour, cost in zip(neighbours[cell], costs[cell], strict=True):
            if neighbour >= 0 and distance + cost < distances[neighbour]:
                distances[neighbour] = distance + cost
                heapq.heappush(frontier, (distance + cost, neighbour))
    field_index = tile.schema.get_field_index("route_m")
    return tile.set_column(
        field_index, tile.field(field_index), pa.array(distances, pa.float64())
    )
