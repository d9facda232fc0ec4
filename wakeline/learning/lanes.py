"""Discovery of shipping lanes between ports, with a representative path for each.

Each voyage is resampled to a fixed number of waypoints, equally spaced by distance, so stops and speed have no
effect. Its shape is its cross-track offset from the direct route at 25%, 50% and 75% of its length. Shapes are
binned on a grid, and each cell is linked to the densest cell in its neighbourhood. Each density peak defines a
lane. This avoids pairwise comparison of voyages and does not require the number of lanes in advance.
"""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.ports import detect_port_calls, voyages
from wakeline.analytics.tracks import is_jump, with_steps
from wakeline.functions.clock import DAY, slot_no
from wakeline.functions.codes import IDLE_BELOW_KN
from wakeline.functions.geo import (
    KNOT_M_PER_S,
    between,
    apply_offset,
    distance_m,
    offset_m,
    point_from_columns,
)
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import explode_time_slots, lookup_join
from wakeline.operators.sequence import with_running_aggregate
from wakeline.sources.scratch import materialize

# Each path has NUM_LEGS + 1 waypoints.
NUM_LEGS = 16

# Bin width for cross-track offsets: a fraction of the port-to-port distance, with a lower bound in metres.
_WIDTH_RATIO = 0.05
_MIN_WIDTH_M = 1000

# A voyage's route cannot be reconstructed if it has a reporting gap longer than this.
MAX_REPORT_GAP = timedelta(hours=12)

_VOYAGE_KEYS = ["user_id", "left_at"]
_PORT_PAIR_KEYS = ["from_port_id", "to_port_id"]
_STEP_COLUMNS = [
    "produced_at",
    "latitude",
    "longitude",
    "next_latitude",
    "next_longitude",
    "step_m",
]
_SHAPE_WAYPOINTS = {
    "quarter": NUM_LEGS // 4,
    "half": NUM_LEGS // 2,
    "three_quarters": 3 * NUM_LEGS // 4,
}


def build_voyage_steps(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the steps of each voyage, regardless of duration, with its longest reporting gap (`silence_seconds`)."""
    voyage_slots = materialize(
        explode_time_slots(
            voyages(detect_port_calls(fixes, ports)), "left_at", "arrived_at", DAY
        )
    )
    is_moving = F.col("step_m") >= F.col("step_seconds") * IDLE_BELOW_KN * KNOT_M_PER_S
    steps = with_steps(fixes).withColumn("slot", slot_no("produced_at", DAY))
    steps = materialize(
        lookup_join(steps, voyage_slots, ["user_id", "slot"], spread_by=["produced_at"])
        .filter(
            (F.col("produced_at") >= F.col("left_at"))
            & (F.col("produced_at") < F.col("arrived_at"))
        )
        .select(
            *_VOYAGE_KEYS,
            *_PORT_PAIR_KEYS,
            *_STEP_COLUMNS,
            "step_seconds",
            (is_moving & ~is_jump()).alias("makes_way"),
        )
    )
    max_gaps = steps.groupBy(*_VOYAGE_KEYS).agg(
        F.max("step_seconds").alias("silence_seconds")
    )
    return lookup_join(steps, max_gaps, _VOYAGE_KEYS, spread_by=["produced_at"])


def compute_voyage_waypoints(steps: DataFrame, ports: DataFrame) -> DataFrame:
    """Resample each voyage to equally spaced waypoints, in metres `north` and `east` of its departure port."""
    steps = steps.filter("makes_way").select(
        *_VOYAGE_KEYS, *_PORT_PAIR_KEYS, *_STEP_COLUMNS
    )
    # Sum integer millimetres to avoid floating-point error, so each waypoint falls on exactly one step.
    step_mm = F.ceil(F.col("step_m") * 1000)
    cumulative = with_running_aggregate(
        steps, _VOYAGE_KEYS, "produced_at", "done", F.sum, step_mm, overall="total"
    )
    start = (F.col("done") - step_mm) * NUM_LEGS / F.col("total")
    end = F.col("done") * NUM_LEGS / F.col("total")
    first = F.when(start == 0, 0).otherwise(F.floor(start) + 1)
    last = F.floor(end)
    position = between(
        point_from_columns(),
        point_from_columns("next_"),
        (F.col("waypoint_no") - start) / (end - start),
    )
    waypoints = cumulative.withColumn(
        "waypoint_no", F.explode(F.when(first <= last, F.sequence(first, last)))
    ).select(
        *_VOYAGE_KEYS,
        *_PORT_PAIR_KEYS,
        F.col("waypoint_no").cast("int"),
        (F.col("total") / 1000).alias("length_m"),
        position.latitude.alias("latitude"),
        position.longitude.alias("longitude"),
    )

    waypoints = _with_port_centres(waypoints, ports, _VOYAGE_KEYS)
    offsets = (
        *offset_m(point_from_columns("from_"), point_from_columns()),
        *offset_m(point_from_columns("from_"), point_from_columns("to_")),
    )
    return waypoints.withColumns(
        dict(zip(("north", "east", "to_north", "to_east"), offsets, strict=True))
    )


def assign_lanes(waypoints: DataFrame) -> DataFrame:
    """Cluster voyages by shape and return the `lane` assigned to each."""
    direct_m = F.hypot("to_north", "to_east")
    cross_track_m = F.try_divide(
        F.col("east") * F.col("to_north") - F.col("north") * F.col("to_east"), direct_m
    )
    cross_track_bin = F.coalesce(
        F.round(
            cross_track_m / F.greatest(direct_m * _WIDTH_RATIO, F.lit(_MIN_WIDTH_M))
        ),
        F.lit(0),
    ).cast("int")
    shapes = waypoints.groupBy(*_VOYAGE_KEYS, *_PORT_PAIR_KEYS).agg(
        *(
            F.max(F.when(F.col("waypoint_no") == waypoint_no, cross_track_bin)).alias(
                name
            )
            for name, waypoint_no in _SHAPE_WAYPOINTS.items()
        )
    )

    def node_id(offsets: tuple[int, ...] = (0, 0, 0)) -> Column:
        return F.concat_ws(
            "/",
            *_PORT_PAIR_KEYS,
            *(
                F.col(name) + offset
                for name, offset in zip(_SHAPE_WAYPOINTS, offsets, strict=True)
            ),
        )

    counts = shapes.groupBy(*_PORT_PAIR_KEYS, *_SHAPE_WAYPOINTS).count()
    neighbours = counts.select(
        node_id().alias("a"),
        F.explode(F.array(*map(node_id, product((-1, 0, 1), repeat=3)))).alias("b"),
    )
    edges = (
        neighbours.join(counts.select(node_id().alias("b"), "count"), "b")
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    lanes = connected_components(edges).toDF("node", "lane")
    return lookup_join(
        shapes.withColumn("node", node_id()), lanes, ["node"], spread_by=_VOYAGE_KEYS
    ).select(*_VOYAGE_KEYS, "lane")


def discover_lanes(
    fixes: DataFrame, ports: DataFrame, max_gap: timedelta = MAX_REPORT_GAP
) -> DataFrame:
    """Return one row per lane and waypoint with the median position and dispersion (`spread_m`) of its voyages.

    Lanes are numbered within each ordered port pair by descending voyage count. Their `kind` is `lane`, or
    `unclustered` for a single-voyage cluster. Voyages with a reporting gap longer than `max_gap` have no known
    path. They are grouped into lane 0, of kind `untracked`, whose only waypoints are the two ports.
    """
    steps = build_voyage_steps(fixes, ports)
    is_tracked = F.col("silence_seconds") <= max_gap.total_seconds()
    untracked = (
        steps.filter(~is_tracked)
        .groupBy(*_PORT_PAIR_KEYS)
        .agg(F.count_distinct(*_VOYAGE_KEYS).alias("voyages"))
    )
    waypoints = materialize(compute_voyage_waypoints(steps.filter(is_tracked), ports))
    paths = (
        waypoints.join(assign_lanes(waypoints), _VOYAGE_KEYS)
        .groupBy(
            *_PORT_PAIR_KEYS, "from_latitude", "from_longitude", "lane", "waypoint_no"
        )
        .agg(
            F.count("*").alias("voyages"),
            F.min(F.struct(*_VOYAGE_KEYS)).alias("first_voyage"),
            *(
                F.percentile_approx(name, 0.5, 1000).alias(name)
                for name in ("north", "east", "length_m")
            ),
            F.sqrt(F.var_pop("north") + F.var_pop("east")).alias("spread_m"),
        )
    )
    lane_no = F.dense_rank().over(
        Window.partitionBy(*_PORT_PAIR_KEYS).orderBy(F.desc("voyages"), "first_voyage")
    )
    median_position = apply_offset(
        point_from_columns("from_"), F.col("north"), F.col("east")
    )
    tracked_lanes = paths.select(
        *_PORT_PAIR_KEYS,
        F.when(F.col("voyages") > 1, "lane").otherwise("unclustered").alias("kind"),
        lane_no.alias("lane_no"),
        "voyages",
        "length_m",
        "waypoint_no",
        median_position.latitude.alias("latitude"),
        median_position.longitude.alias("longitude"),
        "spread_m",
    )
    return tracked_lanes.unionByName(_build_direct_lanes(untracked, ports))


def _build_direct_lanes(port_pairs: DataFrame, ports: DataFrame) -> DataFrame:
    endpoints = F.stack(
        F.lit(2),
        F.lit(0),
        "from_latitude",
        "from_longitude",
        F.lit(NUM_LEGS),
        "to_latitude",
        "to_longitude",
    )
    return _with_port_centres(port_pairs, ports, _PORT_PAIR_KEYS).select(
        *port_pairs.columns,
        F.lit("untracked").alias("kind"),
        F.lit(0).alias("lane_no"),
        distance_m(point_from_columns("from_"), point_from_columns("to_")).alias(
            "length_m"
        ),
        endpoints.alias("waypoint_no", "latitude", "longitude"),
        F.lit(0.0).alias("spread_m"),
    )


def _with_port_centres(
    df: DataFrame, ports: DataFrame, spread_by: list[str]
) -> DataFrame:
    for prefix in ("from", "to"):
        centres = ports.select("port_id", "latitude", "longitude").toDF(
            f"{prefix}_port_id", f"{prefix}_latitude", f"{prefix}_longitude"
        )
        df = lookup_join(df, centres, [f"{prefix}_port_id"], spread_by=spread_by)
    return df
