"""Grid-based spatial analytics: traffic density, speed anomalies and idle sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import HOUR, slot_no, slot_start, yyyymm
from wakeline.functions.codes import IDLE_BELOW_KN
from wakeline.functions.geo import grid_cell
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Cells per degree, giving cell heights of about one nautical mile and about 430 m respectively.
MILE_GRID = 64
BERTH_GRID = 256

CELL_KEY = ["cell_y", "cell_x"]
_GRID_ROW_STRIDE = 1024 * BERTH_GRID


def compute_traffic_density(
    fixes: DataFrame, cells_per_degree: int = MILE_GRID
) -> DataFrame:
    """Compute fix count, vessel count, vessel hours and mean speed per month and grid cell."""
    vessel_hours = fixes.groupBy(
        *grid_cell(cells_per_degree),
        "user_id",
        slot_no("produced_at", HOUR).alias("hour"),
    ).agg(
        F.count("*").alias("fixes"),
        F.sum("sog").alias("speed_sum"),
        F.count("sog").alias("speeds"),
    )
    return vessel_hours.groupBy(
        yyyymm(slot_start("hour", HOUR)).alias("yyyymm"), *CELL_KEY
    ).agg(
        F.sum("fixes").alias("fixes"),
        F.count_distinct("user_id").alias("vessels"),
        F.count("*").alias("vessel_hours"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
    )


def find_speed_anomalies(
    fixes: DataFrame, min_peers: int = 20, max_z: float = 3, min_stddev_kn: float = 0.5
) -> DataFrame:
    """Return fixes whose speed is a z-score outlier relative to other vessels' fixes in the same cell.

    Peer statistics are the cell's totals minus the vessel's own, which avoids a pairwise self-join of fixes.
    """
    speeds = materialize(
        fixes.filter(F.col("sog").isNotNull()).select(
            "user_id", "produced_at", "sog", *grid_cell(MILE_GRID)
        )
    )
    speed = F.col("sog").cast("double")
    moments = {"count": F.lit(1), "sum": speed, "squares": speed * speed}
    vessel_stats = speeds.groupBy(*CELL_KEY, "user_id").agg(
        *(F.sum(value).alias(name) for name, value in moments.items()),
        F.min("sog").alias("slowest"),
        F.max("sog").alias("fastest"),
    )
    cell_stats = vessel_stats.groupBy(*CELL_KEY).agg(
        *(F.sum(name).alias(f"all_{name}") for name in moments)
    )
    peer_count, peer_sum, peer_sum_squares = (
        F.col(f"all_{name}") - F.col(name) for name in moments
    )
    mean = F.try_divide(peer_sum, peer_count)
    stddev = F.sqrt(
        F.greatest(
            F.try_divide(peer_sum_squares, peer_count) - mean * mean,
            F.lit(min_stddev_kn**2),
        )
    )

    def z_score(name: str) -> Column:
        return (F.col(name) - F.col("usual_speed")) / F.col("spread")

    # Only the few baselines violated by a vessel's minimum or maximum speed need to be joined back to its fixes.
    violated_baselines = (
        vessel_stats.join(cell_stats.filter(F.col("all_count") > min_peers), CELL_KEY)
        .filter(peer_count >= min_peers)
        .withColumns({"peers": peer_count, "usual_speed": mean, "spread": stddev})
        .filter((z_score("slowest") < -max_z) | (z_score("fastest") > max_z))
        .select(*CELL_KEY, "user_id", "peers", "usual_speed", "spread")
    )
    return (
        lookup_join(
            speeds,
            materialize(violated_baselines),
            [*CELL_KEY, "user_id"],
            spread_by=["produced_at"],
        )
        .select(
            "user_id",
            "produced_at",
            "sog",
            "peers",
            "usual_speed",
            "spread",
            z_score("sog").alias("z_score"),
        )
        .filter(F.abs("z_score") > max_z)
    )


def find_idle_sites(fixes: DataFrame, min_fixes: int = 5) -> DataFrame:
    """Find anchorages and berths: clusters of adjacent cells dense in idle fixes, keyed by their minimum cell."""
    measures = ("fixes", "latitude", "longitude")
    idle_stats = materialize(
        fixes.filter(F.col("sog") < IDLE_BELOW_KN)
        .groupBy(*grid_cell(BERTH_GRID), "user_id")
        .agg(
            F.count("*").alias("fixes"),
            *(F.sum(name).alias(name) for name in measures[1:]),
        )
        # The stride exceeds the grid width, so the end of one row is never adjacent to the start of the next.
        .withColumn(
            "node", F.col("cell_y").cast("bigint") * _GRID_ROW_STRIDE + F.col("cell_x")
        )
    )
    dense_cells = (
        idle_stats.groupBy("node")
        .agg(F.sum("fixes").alias("fixes"))
        .filter(F.col("fixes") >= min_fixes)
        .select("node")
    )

    # Link each cell to its dense neighbours in four directions, and to itself so an isolated cell still forms a site.
    offsets = F.explode(
        F.array(
            *map(
                F.lit,
                (0, 1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1),
            )
        )
    )
    edges = dense_cells.select(F.col("node").alias("a"), offsets.alias("step")).select(
        "a", (F.col("a") + F.col("step")).alias("b")
    )
    sites = connected_components(edges.join(dense_cells.toDF("b"), "b", "left_semi"))

    stats_with_site = lookup_join(idle_stats, sites, ["node"], spread_by=["user_id"])
    return (
        stats_with_site.groupBy("component")
        .agg(
            *(F.min_by(name, "node").alias(name) for name in CELL_KEY),
            F.count_distinct("node").alias("cells"),
            F.sum("fixes").alias("fixes"),
            F.count_distinct("user_id").alias("vessels"),
            *((F.sum(name) / F.sum("fixes")).alias(name) for name in measures[1:]),
        )
        .drop("component")
    )
