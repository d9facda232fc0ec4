"""Built-in analytics queries. Each takes a Spark session and the directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import (
    berths,
    cleaning,
    encounters,
    fleet,
    identity,
    places,
    ports,
    sea_routes,
    tracks,
    zones,
)
from wakeline.defaults import AS_OF
from wakeline.plans.dashboard import FRESHNESS_WINDOW
from wakeline.plans.staging import fixes, stage
from wakeline.plans.warehouse import Warehouse
from wakeline.sources.inputs import read_input, read_raw


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return stage(read_raw(spark, data_dir), *columns)


def _read_fixes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return fixes(read_raw(spark, data_dir), *columns)


def _load_port_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ports.detect_port_calls(
        _read_fixes(spark, data_dir, *columns), read_input(spark, data_dir, "ports")
    )


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vessel_registry")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sea_zones")


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's periods of unchanged navigational status."""
    return tracks.build_status_episodes(
        _read_reports(spark, data_dir, "navigational_status")
    )


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's continuous track segments with their distance and speed."""
    return tracks.build_track_segments(_read_fixes(spark, data_dir, "sog"))


def daily_distance_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vessels by distance sailed for each day."""
    return tracks.rank_by_daily_distance(_read_fixes(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of moving vessels, with their start position, duration and distance."""
    return tracks.find_reporting_gaps(_read_fixes(spark, data_dir, "sog"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible position jumps per vessel and day."""
    return tracks.count_daily_jumps(_read_fixes(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track at five-minute intervals."""
    return tracks.resample(_read_fixes(spark, data_dir))


def track_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write physically plausible fixes to a cleaned table and return the rejected outliers."""
    warehouse = Warehouse.temporary(spark)
    rejected_table = warehouse.table(cleaning.REJECTED_FIXES)
    cleaning.clean_tracks(
        _read_fixes(spark, data_dir),
        warehouse.table(cleaning.TRUSTED_FIXES),
        rejected_table,
    )
    return rejected_table.read()


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks to the fixes needed to reconstruct all others to within 100 m."""
    return cleaning.simplify_tracks(_read_fixes(spark, data_dir))


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids shared by several transponders, assign each fix to its source vessel."""
    return identity.split_shared_ids(_read_fixes(spark, data_dir, "sog", "cog"))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traffic density on a grid of roughly one-mile cells."""
    return places.compute_traffic_density(_read_fixes(spark, data_dir, "sog"))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes whose speed is an outlier relative to other vessels in the same location."""
    return places.find_speed_anomalies(_read_fixes(spark, data_dir, "sog"))


def anchorage_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anchorages and berths from the positions of stationary vessels."""
    return places.find_idle_sites(_read_fixes(spark, data_dir, "sog"))


def sea_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance to a port from every navigable grid cell."""
    return sea_routes.compute_distances_to_port(
        sea_routes.find_navigable_cells(
            _read_fixes(spark, data_dir), read_input(spark, data_dir, "ports")
        )
    )


def traffic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by vessel type, weekday and hour of day."""
    # Raw rows suffice: only the key columns are read, and taking distinct hours removes duplicates.
    return fleet.aggregate_weekly_traffic(
        read_raw(spark, data_dir), _read_registry(spark, data_dir)
    )


def vessel_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vessel types by coverage and speed."""
    return fleet.profile_vessel_types(
        _read_reports(spark, data_dir, "sog"), _read_registry(spark, data_dir)
    )


def vessel_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's monthly engine energy and CO2 emissions."""
    return fleet.estimate_emissions(
        _read_reports(spark, data_dir, "sog"), _read_registry(spark, data_dir)
    )


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vessel's port calls."""
    return _load_port_calls(spark, data_dir, "navigational_status")


def port_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's hourly arrivals, occupancy and peak load."""
    return ports.compute_congestion(_load_port_calls(spark, data_dir))


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voyage counts and median durations between ports."""
    return ports.compute_port_flows(_load_port_calls(spark, data_dir))


def port_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's monthly call counts and dwell times by vessel type."""
    return ports.compute_throughput(
        _load_port_calls(spark, data_dir), _read_registry(spark, data_dir)
    )


def port_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ports by PageRank in the voyage graph."""
    return ports.compute_port_pagerank(
        _load_port_calls(spark, data_dir), read_input(spark, data_dir, "ports")
    )


def berth_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the berths each port needs so that at most 5 percent of calls wait over 15 minutes."""
    return berths.compute_required_berths(_load_port_calls(spark, data_dir))


def anchorage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at anchor before each port call."""
    positions = _read_fixes(spark, data_dir, "navigational_status")
    return ports.compute_anchorage_waits(
        positions,
        ports.detect_port_calls(positions, read_input(spark, data_dir, "ports")),
    )


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vessel's visits to anchorages, protected areas and slow zones."""
    return zones.detect_zone_visits(
        _read_fixes(spark, data_dir), _read_zones(spark, data_dir)
    )


def protected_area_fishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate apparent fishing effort inside protected areas."""
    positions = _read_fixes(spark, data_dir, "sog", "navigational_status")
    return zones.estimate_fishing_effort(
        positions, _read_zones(spark, data_dir), _read_registry(spark, data_dir)
    )


def speed_zone_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each vessel's speed against the limits of the zones it passed through."""
    return zones.compute_speed_compliance(
        _read_fixes(spark, data_dir, "sog"), _read_zones(spark, data_dir)
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that passed close to each other, by day."""
    return encounters.aggregate_daily_encounters(_read_fixes(spark, data_dir, "sog"))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into connected components of each day's close encounters."""
    return encounters.find_daily_encounter_groups(close_encounters(spark, data_dir))


def collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels on course to pass within 500 m in the next 15 minutes."""
    return encounters.find_collision_courses(_read_fixes(spark, data_dir, "sog", "cog"))


def nearest_vessels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the three nearest neighbours of each vessel that reported in the past hour."""
    return encounters.find_nearest_vessels(
        _read_fixes(spark, data_dir), as_of - FRESHNESS_WINDOW
    )
