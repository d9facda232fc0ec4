"""Spatiotemporal proximity join, implemented as an equi-join on grid cells.

The grid has latitude bands of equal height, each divided into as many cells as fit around the globe at that latitude.
Cells are therefore roughly square everywhere, and each band wraps around at the antimeridian.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import micros_between, add_interval, slot_no, to_micros
from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    point_from_columns,
    radius_to_degrees,
    wrap_degrees,
)
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Skew threshold: a bucket with more rows than this is salted across several tasks.
CROWD = 2_000

# Larger cells and time slots mean less row replication, but more candidate pairs to check.
_CELL_SIZE_FACTOR = 4
_SLOT_SIZE_FACTOR = 3


def proximity_join(
    a: DataFrame,
    b: DataFrame,
    radius_m: float,
    *,
    within: timedelta | None = None,
    same: Sequence[str] = (),
    different: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Join rows of `a` to the rows of `b` at most `radius_m` away, returning `a_*`, `b_*` and `distance_m`.

    If `within` is set, the `b` row's `produced_at` must be between zero and `within` after the `a` row's.
    Pairs must match on the `same` columns, differ on the `different` column, and satisfy the `only` predicate.
    `b` is read twice, first to detect skewed buckets, so it should be materialized or cached.
    """
    cell_degrees = math.degrees(max(radius_m, 1) * _CELL_SIZE_FACTOR / EARTH_RADIUS_M)
    point_a = point_from_columns("a_")
    point_b = point_from_columns("b_")
    lat_radius, lon_radius = radius_to_degrees(point_a.latitude, F.lit(radius_m))
    build_df = _assign_cell(_prefix_columns(b, "b_"), cell_degrees)
    probe_df = _explode_overlapping_cells(
        _prefix_columns(a, "a_").withColumn("_east_reach", lon_radius),
        lat_radius,
        cell_degrees,
    )
    bucket_cols = ["_band", "_cell"]

    # These cheap predicates reject most candidates before the trigonometric distance calculation.
    predicates = [
        F.abs(point_b.latitude - point_a.latitude) <= lat_radius,
        F.abs(wrap_degrees(point_b.longitude - point_a.longitude))
        <= F.col("_east_reach"),
        *(F.col(f"a_{name}") == F.col(f"b_{name}") for name in same),
    ]
    if within:
        slot_width = _SLOT_SIZE_FACTOR * within
        build_df = build_df.withColumn("_slot", slot_no("b_produced_at", slot_width))
        slots = F.sequence(
            slot_no("a_produced_at", slot_width),
            slot_no(add_interval("a_produced_at", within), slot_width),
        )
        probe_df = probe_df.withColumn("_slot", F.explode(slots))
        predicates.insert(
            0,
            micros_between("a_produced_at", "b_produced_at").between(
                0, to_micros(within)
            ),
        )
        bucket_cols.append("_slot")
    if different:
        predicates.append(F.col(f"a_{different}") != F.col(f"b_{different}"))
    if only is not None:
        predicates.append(only)

    build_df, probe_df = (
        df.withColumn(
            "_bucket", F.xxhash64(*bucket_cols, *(prefix + name for name in same))
        ).drop(*bucket_cols)
        for df, prefix in ((build_df, "b_"), (probe_df, "a_"))
    )
    join_keys = ["_bucket"]
    if not build_df.groupBy("_bucket").count().filter(F.col("count") > CROWD).isEmpty():
        build_df, probe_df = _salt_skewed_buckets(build_df, probe_df, different)
        join_keys.append("_lane")
    return (
        probe_df.join(build_df, join_keys)
        .withColumn("distance_m", distance_m(point_a, point_b))
        .filter(reduce(and_, predicates) & (F.col("distance_m") <= radius_m))
        .drop(*join_keys, "_east_reach")
    )


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(*(prefix + name for name in rows.columns))


def _cells_in_band(cell_degrees: float) -> Column:
    mid_latitude = (F.col("_band") + 0.5) * cell_degrees
    return F.greatest(
        F.floor(360 / cell_degrees * F.cos(F.radians(mid_latitude))), F.lit(1)
    )


def _longitude_to_cell(longitude: Column) -> Column:
    return F.floor(longitude / 360 * F.col("_cells"))


def _assign_cell(rows: DataFrame, cell_degrees: float) -> DataFrame:
    point = point_from_columns("b_")
    return (
        rows.withColumn("_band", F.floor(point.latitude / cell_degrees))
        .withColumn("_cells", _cells_in_band(cell_degrees))
        .withColumn("_cell", F.pmod(_longitude_to_cell(point.longitude), "_cells"))
        .drop("_cells")
    )


def _explode_overlapping_cells(
    rows: DataFrame, lat_radius: Column, cell_degrees: float
) -> DataFrame:
    """Replicate each row to every cell that overlaps the bounding box of its search radius."""
    point = point_from_columns("a_")
    band_bounds = (
        F.floor((point.latitude + sign * lat_radius) / cell_degrees) for sign in (-1, 1)
    )
    west, east = (
        _longitude_to_cell(point.longitude + sign * F.col("_east_reach"))
        for sign in (-1, 1)
    )
    return (
        rows.withColumn("_band", F.explode(F.sequence(*band_bounds)))
        .withColumn("_cells", _cells_in_band(cell_degrees))
        .withColumn(
            "_cell",
            F.explode(F.sequence(west, F.least(east, west + F.col("_cells") - 1))),
        )
        .withColumn("_cell", F.pmod("_cell", "_cells"))
        .drop("_cells")
    )


def _salt_skewed_buckets(
    build_df: DataFrame, probe_df: DataFrame, id_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Salt each skewed bucket into groups of about `CROWD` rows and replicate its probe rows for every salt (`_lane`).

    The bucket's most frequent id gets dedicated salts, which its own probe rows skip. A hot id with many
    rows at one location is therefore never compared with itself.
    """
    build_id, probe_id = (
        F.col(prefix + id_col) if id_col else F.lit(None).cast("string")
        for prefix in ("b_", "a_")
    )
    hot_id_count = F.when(
        F.col("busiest.owner").isNotNull(), F.col("busiest.count")
    ).otherwise(0)
    skewed_buckets = materialize(
        build_df.groupBy("_bucket", build_id.alias("owner"))
        .count()
        .groupBy("_bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "owner")).alias("busiest"),
        )
        .filter(F.col("total") > CROWD)
        .select(
            "_bucket",
            F.col("busiest.owner").alias("_busiest"),
            F.greatest(F.ceil((F.col("total") - hot_id_count) / CROWD), F.lit(1)).alias(
                "_common_lanes"
            ),
            F.ceil(hot_id_count / CROWD).alias("_own_lanes"),
        )
    )
    shared_salts = F.coalesce("_common_lanes", F.lit(1))
    hot_salts = F.coalesce("_own_lanes", F.lit(0))
    row_hash = F.xxhash64(*build_df.columns)
    build_salt = F.when(
        build_id == F.col("_busiest"), shared_salts + F.pmod(row_hash, hot_salts)
    ).otherwise(F.pmod(row_hash, shared_salts))
    salts_to_probe = F.when(probe_id == F.col("_busiest"), shared_salts).otherwise(
        shared_salts + hot_salts
    )
    probe_salt = F.explode(F.sequence(F.lit(0), salts_to_probe - 1))
    return tuple(
        lookup_join(
            df, skewed_buckets, ["_bucket"], "left", spread_by=df.columns
        ).select(*df.columns, salt.alias("_lane"))
        for df, salt in ((build_df, build_salt), (probe_df, probe_salt))
    )
