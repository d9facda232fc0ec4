"""Spatial joins of positions to boxes, discs and polygons, using a single equi-join on a grid index."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    Point,
    clamp,
    distance_m,
    point_from_columns,
    radius_to_degrees,
)
from wakeline.operators.joins import salted_join

# Broadcast threshold for an index, in entries of about 50 bytes each.
BROADCAST_ENTRIES = 400_000
_CELLS_PER_AREA = 16
_CELLS_PER_DEGREE = (64, 32, 16, 8, 4, 2, 1, 1 / 4, 1 / 16, 1 / 256)


@dataclass(frozen=True)
class AreaIndex:
    """Spatial index that maps each grid cell to the areas whose bounding boxes intersect it."""

    cells: DataFrame
    cells_per_degree: float
    is_small: bool

    @classmethod
    def build(
        cls,
        areas: DataFrame,
        make_entry: Callable[[Column, Column], Column],
        weight: Column | None = None,
    ) -> "AreaIndex":
        """Index `areas` by their bounding box columns `south`, `north`, `west` and `east`.

        `make_entry(cell_south, cell_north)` builds the value that a cell stores for an area, and `weight`
        is its size in entries. Uses the finest resolution that fits the size budget, so a few huge
        areas coarsen the grid, and a very large number of areas forces a shuffle join instead of a broadcast.
        """
        weight = F.lit(1) if weight is None else weight

        south_west, north_east = (
            _clamp_coordinates(Point(F.col(y), F.col(x)))
            for y, x in (("south", "west"), ("north", "east"))
        )
        height, width = (
            high - low for low, high in zip(south_west, north_east, strict=True)
        )
        sums = areas.agg(
            F.sum(weight),
            F.sum(weight * (height + width)),
            F.sum(weight * height * width),
        ).collect()[0]
        total_weight, total_half_perimeter, total_area = (value or 0 for value in sums)

        # With r cells per degree, a box intersects at most (height * r + 2) * (width * r + 2) cells.
        sizes = {
            r: total_area * r * r + 2 * total_half_perimeter * r + 4 * total_weight
            for r in _CELLS_PER_DEGREE
        }
        resolution = max(
            r
            for r, size in sizes.items()
            if size <= max(BROADCAST_ENTRIES, _CELLS_PER_AREA * total_weight)
        )

        (bottom, left), (top, right) = (
            _get_grid_cell(corner, resolution) for corner in (south_west, north_east)
        )
        cells = (
            areas.withColumn("_y", F.explode(F.sequence(bottom, top)))
            .withColumn(
                "_area",
                make_entry(F.col("_y") / resolution, (F.col("_y") + 1) / resolution),
            )
            .withColumn("_x", F.explode(F.sequence(left, right)))
            .groupBy(_cell_id(F.col("_y"), F.col("_x")).alias("_cell"))
            .agg(F.collect_list("_area").alias("nearby"))
        )
        return cls(cells, resolution, sizes[resolution] <= BROADCAST_ENTRIES)

    def with_nearby(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add a `nearby` column with the index entries of the cell that contains each row's position."""
        with_cell = rows.withColumn(
            "_cell",
            _cell_id(
                *_get_grid_cell(
                    _clamp_coordinates(point_from_columns()), self.cells_per_degree
                )
            ),
        )
        if self.is_small:
            return with_cell.join(F.broadcast(self.cells), "_cell", how).drop("_cell")
        return salted_join(
            with_cell, self.cells, ["_cell"], how, spread_by=rows.columns
        ).drop("_cell")


def _clamp_coordinates(place: Point) -> Point:
    """Clamp out-of-range coordinates so that they map to the grid's outermost cells."""
    return Point(clamp(place.latitude, -90, 90), clamp(place.longitude, -180, 180))


def _get_grid_cell(place: Point, resolution: float) -> tuple[Column, Column]:
    return F.floor(place.latitude * resolution), F.floor(place.longitude * resolution)


def _cell_id(y: Column, x: Column) -> Column:
    return y * 2**16 + x


def filter_by_boxes(rows: DataFrame, boxes: DataFrame) -> DataFrame:
    """Keep the rows inside at least one box, boundary included, and list the matching boxes in `box_ids`."""
    bounds = boxes.select(
        "box_id",
        F.least("lat_1", "lat_2").alias("south"),
        F.greatest("lat_1", "lat_2").alias("north"),
        F.least("lon_1", "lon_2").alias("west"),
        F.greatest("lon_1", "lon_2").alias("east"),
    )
    index = AreaIndex.build(bounds, lambda *_: F.struct(*bounds.columns))
    point = point_from_columns()
    containing_boxes = F.filter(
        "nearby",
        lambda box: point.latitude.between(box.south, box.north)
        & point.longitude.between(box.west, box.east),
    )
    matched = index.with_nearby(rows).select(
        *rows.columns, F.explode(F.array(containing_boxes["box_id"])).alias("box_ids")
    )
    return matched.filter(F.size("box_ids") > 0)


def index_discs(discs: DataFrame, id_col: str) -> AreaIndex:
    """Index discs by bounding box. Each entry contains `id_col`, the centre coordinates and `radius_m`."""
    centre = point_from_columns()
    half_height, half_width = radius_to_degrees(centre.latitude, F.col("radius_m"))
    # A disc that crosses the antimeridian is indexed on both sides of it.
    bounds = (
        discs.filter(F.col("radius_m") >= 0)
        .withColumn("_turn", F.explode(F.array(F.lit(-360), F.lit(0), F.lit(360))))
        .withColumns(
            {
                "south": centre.latitude - half_height,
                "north": centre.latitude + half_height,
                "west": centre.longitude + F.col("_turn") - half_width,
                "east": centre.longitude + F.col("_turn") + half_width,
            }
        )
        .filter((F.col("west") <= 180) & (F.col("east") >= -180))
    )
    return AreaIndex.build(
        bounds, lambda *_: F.struct(id_col, "latitude", "longitude", "radius_m")
    )


def with_nearest_disc(rows: DataFrame, discs: DataFrame, id_col: str) -> DataFrame:
    """Add the `id_col` of the nearest disc containing each row's position, or null. Ties go to the smallest id."""
    index = index_discs(discs, id_col)

    def distance_to(disc: Column) -> Column:
        return distance_m(point_from_columns(), Point(disc.latitude, disc.longitude))

    def make_candidate(disc: Column) -> Column:
        return F.struct(
            distance_to(disc).alias("distance_m"),
            disc[id_col].alias("id"),
            disc.radius_m.alias("radius_m"),
        )

    # Higher-order array functions are interpreted (no codegen), so skip them for the common single-disc cell.
    first_disc = F.get("nearby", 0)
    containing_discs = F.filter(
        F.transform("nearby", make_candidate),
        lambda disc: disc.distance_m <= disc.radius_m,
    )
    nearest_id = F.when(F.size("nearby") > 1, F.array_min(containing_discs)["id"]).when(
        distance_to(first_disc) <= first_disc.radius_m, first_disc[id_col]
    )
    return index.with_nearby(rows, "left").select(
        *rows.columns, nearest_id.alias(id_col)
    )


def index_polygons(polygons: DataFrame, *attributes: str) -> AreaIndex:
    """Index polygons by their `ring` of vertices. Each cell stores only the edges that overlap its latitude range."""
    ring = F.col("ring")

    def make_edge(start: Column, vertex_idx: Column) -> Column:
        end = ring[(vertex_idx + 1) % F.size(ring)]
        return F.struct(
            start.latitude.alias("y1"),
            start.longitude.alias("x1"),
            end.latitude.alias("y2"),
            end.longitude.alias("x2"),
        )

    def make_entry(south: Column, north: Column) -> Column:
        edges = F.filter(
            "edges",
            lambda e: (F.greatest(e.y1, e.y2) >= south)
            & (F.least(e.y1, e.y2) <= north),
        )
        return F.struct(*attributes, edges.alias("edges"))

    bounds = polygons.select(
        *attributes,
        F.transform(ring, make_edge).alias("edges"),
        F.array_min(ring.latitude).alias("south"),
        F.array_max(ring.latitude).alias("north"),
        F.array_min(ring.longitude).alias("west"),
        F.array_max(ring.longitude).alias("east"),
    )
    return AreaIndex.build(bounds, make_entry, weight=F.size("edges"))


def join_containing_polygons(rows: DataFrame, index: AreaIndex) -> DataFrame:
    """Join each row to the attributes of every polygon that contains its position, using the even-odd rule."""
    y, x = point_from_columns()

    def crosses_ray_east(edge: Column) -> Column:
        spans_latitude = (edge.y1 > y) != (edge.y2 > y)
        return F.when(
            spans_latitude,
            x < edge.x1 + (y - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1),
        )

    containing_polygons = F.filter(
        "nearby",
        lambda polygon: F.size(F.filter(polygon.edges, crosses_ray_east)) % 2 == 1,
    )
    return (
        index.with_nearby(rows)
        .select(*rows.columns, F.inline(containing_polygons))
        .drop("edges")
    )
