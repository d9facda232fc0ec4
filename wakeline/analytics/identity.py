"""Identity resolution for vessel ids shared by multiple transponders.

When dead-reckoned to a common timestamp, fixes from the same ship project to nearly the same position. Fixes are
therefore bucketed into grid cells by projected position, and each is compared with its predecessor in the cell. The
cost is linear in the number of fixes, regardless of how many ships share an id or a harbour.
"""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import MAX_GAP, count_daily_jumps
from wakeline.functions.clock import (
    seconds_between,
    slot_no,
    slot_start,
    is_within_interval,
)
from wakeline.functions.geo import (
    KNOT_M_PER_S,
    apply_offset,
    to_ecef,
    offset_m,
    point_from_columns,
    velocity_m_per_s,
)
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# A single outlier causes two jumps, whereas interleaved reports from several ships make most of a day's steps jumps.
MIN_JUMPS = 6
MIN_JUMP_SHARE = 0.3

# Link short gaps first. Later passes only process unlinked endpoints, so they can afford a wider search.
LINKING_PASS_GAPS = (timedelta(minutes=5), timedelta(minutes=12), MAX_GAP)

# Cell sizes are the distances covered at these speeds over a pass's maximum gap. Small cells separate nearby
# ships, and large cells still match a ship that turns or reports no course.
_CELL_SPEEDS_KN = (4, 40)

# A second grid, offset by half a cell, catches pairs split by a cell boundary in the first.
_GRID_SHIFTS = (0, 0.5)

_MAX_SHIP_SPEED_KN = 35
_POSITION_NOISE_M = 250

# Link cost per second of gap, in metres of position error, so a ship's next fix ranks above the one after it.
_GAP_ALLOWANCE_M_PER_S = 1.5

_FIX_COLUMNS = (
    "node",
    "produced_at",
    "latitude",
    "longitude",
    "sog",
    "northward",
    "eastward",
)


def find_shared_ids(fixes: DataFrame) -> DataFrame:
    """Return the ids that, on at least one day, have too many position jumps to belong to a single ship."""
    has_frequent_jumps = (F.col("jumps") >= MIN_JUMPS) & (
        F.col("jumps") >= MIN_JUMP_SHARE * F.col("steps")
    )
    return (
        count_daily_jumps(fixes).filter(has_frequent_jumps).select("user_id").distinct()
    )


def split_shared_ids(fixes: DataFrame) -> DataFrame:
    """Assign each fix of a shared id a `ship_id` and that ship's fix count, `ship_fixes`.

    Two fixes are linked if they are mutual best matches by dead reckoning. Each connected component is one ship,
    identified by the vessel id and the timestamp of its first fix. A reporting gap of over 30 minutes starts a new
    component, and an outlier forms a component of its own.
    """
    north_velocity, east_velocity = velocity_m_per_s(
        F.col("sog"), F.when(F.col("cog") < 360, F.col("cog"))
    )
    node = F.concat_ws("@", "user_id", F.unix_micros("produced_at"))
    shared_fixes = materialize(
        lookup_join(
            fixes,
            materialize(find_shared_ids(fixes)),
            ["user_id"],
            "left_semi",
            spread_by=["produced_at"],
        )
        .withColumns(
            {"node": node, "northward": north_velocity, "eastward": east_velocity}
        )
        .select("user_id", *_FIX_COLUMNS)
    )

    endpoints = shared_fixes.withColumns(
        {"lacks_next": F.lit(True), "lacks_previous": F.lit(True)}
    )
    links = materialize(
        _select_mutual_best_matches(
            _find_candidate_links(endpoints, LINKING_PASS_GAPS[0])
        )
    )
    for max_gap in LINKING_PASS_GAPS[1:]:
        links = links.unionByName(
            materialize(
                _select_mutual_best_matches(
                    _find_candidate_links(
                        _find_unlinked_endpoints(shared_fixes, links), max_gap
                    )
                )
            )
        )

    labelled_fixes = materialize(
        shared_fixes.select("user_id", "produced_at", "latitude", "longitude", "node")
        .join(connected_components(links), "node", "left")
        .withColumn("chain", F.coalesce("component", "node"))
    )
    ships = labelled_fixes.groupBy("chain").agg(
        F.min_by("node", "produced_at").alias("ship_id"),
        F.count("*").alias("ship_fixes"),
    )
    return labelled_fixes.join(ships, "chain").drop("chain", "component", "node")


def _find_unlinked_endpoints(fixes: DataFrame, links: DataFrame) -> DataFrame:
    for side, flag in (("a", "lacks_next"), ("b", "lacks_previous")):
        linked = links.select(F.col(side).alias("node"), F.lit(False).alias(flag))
        fixes = fixes.join(linked, "node", "left").fillna({flag: True})
    return fixes.filter(F.col("lacks_next") | F.col("lacks_previous"))


def _find_candidate_links(endpoints: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair each fix with no predecessor (`b_*`) with the latest earlier fix per cell that has no successor (`a_*`)."""
    current_slot = slot_no("produced_at", max_gap)
    seconds_to_tick = seconds_between("produced_at", slot_start("tick", max_gap))
    projected_point = apply_offset(
        point_from_columns(),
        *(
            seconds_to_tick * F.coalesce(velocity_column, F.lit(0.0))
            for velocity_column in ("northward", "eastward")
        ),
    )
    projected_fixes = (
        endpoints.withColumn(
            "tick", F.explode(F.sequence(current_slot, current_slot + 1))
        )
        .withColumns(
            {
                "landing_latitude": projected_point.latitude,
                "landing_longitude": projected_point.longitude,
            }
        )
        .withColumns(
            dict(zip("xyz", to_ecef(point_from_columns("landing_")), strict=True))
        )
    )

    def hash_cell(grid_no: int, speed_kn: float, shift: float) -> Column:
        cell_size_m = speed_kn * KNOT_M_PER_S * max_gap.total_seconds()
        return F.xxhash64(
            "tick",
            F.lit(grid_no),
            *(F.floor(F.col(axis) / cell_size_m + shift) for axis in "xyz"),
        )

    cells = [
        hash_cell(grid_no, *grid)
        for grid_no, grid in enumerate(product(_CELL_SPEEDS_KN, _GRID_SHIFTS))
    ]
    preceding_rows = (
        Window.partitionBy("cell", "user_id")
        .orderBy("produced_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        projected_fixes.select(
            *endpoints.columns, F.explode(F.array(*cells)).alias("cell")
        )
        .withColumn(
            "a",
            F.last(
                F.when(F.col("lacks_next"), F.struct(*_FIX_COLUMNS)), ignorenulls=True
            ).over(preceding_rows),
        )
        .filter(
            F.col("lacks_previous")
            & is_within_interval("a.produced_at", "produced_at", max_gap)
        )
        .select(
            *(F.col(f"a.{name}").alias(f"a_{name}") for name in _FIX_COLUMNS),
            *(F.col(name).alias(f"b_{name}") for name in _FIX_COLUMNS),
        )
    )


def _select_mutual_best_matches(candidates: DataFrame) -> DataFrame:
    elapsed_s = seconds_between("a_produced_at", "b_produced_at")
    error_m, tolerance_m = _dead_reckoning_error(elapsed_s)
    links = candidates.filter(error_m <= tolerance_m).select(
        F.col("a_node").alias("a"),
        F.col("b_node").alias("b"),
        (error_m + _GAP_ALLOWANCE_M_PER_S * elapsed_s).alias("cost"),
    )
    # Keep each fix's lowest-cost successor, then each successor's lowest-cost remaining predecessor.
    for side, other_side in (("a", "b"), ("b", "a")):
        rank = F.row_number().over(Window.partitionBy(side).orderBy("cost", other_side))
        links = links.withColumn("rank", rank).filter(F.col("rank") == 1)
    return links.select("a", "b")


def _dead_reckoning_error(elapsed_s: Column) -> tuple[Column, Column]:
    """Return the error and tolerance, in metres, of predicting `b` from `a` using their mean velocity."""
    residuals = []
    for displacement, velocity_column in zip(
        offset_m(point_from_columns("a_"), point_from_columns("b_")),
        ("northward", "eastward"),
        strict=True,
    ):
        velocity_a = F.col(f"a_{velocity_column}")
        velocity_b = F.col(f"b_{velocity_column}")
        residuals.append(
            displacement
            - elapsed_s
            * F.coalesce(
                (velocity_a + velocity_b) / 2, velocity_a, velocity_b, F.lit(0.0)
            )
        )
    speed_kn = F.coalesce(F.greatest("a_sog", "b_sog"), F.lit(_MAX_SHIP_SPEED_KN))
    return F.hypot(*residuals), _POSITION_NOISE_M + elapsed_s * speed_kn * KNOT_M_PER_S
