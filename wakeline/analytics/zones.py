"""Vessel activity in anchorages, protected areas and slow zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.fleet import with_vessel_type
from wakeline.analytics.tracks import MAX_GAP, VESSEL_KEY, continues_track, with_hour_no
from wakeline.functions.clock import micros_between, utc_day
from wakeline.functions.codes import is_finite
from wakeline.operators.areas import index_polygons, join_containing_polygons
from wakeline.operators.sequence import runs, with_next, with_previous
from wakeline.schemas import FISHING

# Speed range in which a fishing vessel is assumed to be actively fishing.
FISHING_SPEEDS_KN = (2, 5)


def detect_zone_visits(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Sessionize each vessel's fixes into continuous zone visits. Overlapping zones produce separate visits."""
    lagged_fixes = with_previous(
        with_hour_no(fixes), VESSEL_KEY, "produced_at", block="hour_no"
    )
    zone_fixes = join_containing_polygons(
        lagged_fixes, index_polygons(zones, "zone_id", "zone_kind")
    )
    visit_keys = ["user_id", "zone_id", "zone_kind"]
    visits = runs(
        zone_fixes,
        visit_keys,
        "produced_at",
        MAX_GAP,
        follows="previous_produced_at",
        block="hour_no",
    )
    return visits.withColumnsRenamed(
        {"started_at": "entered_at", "ended_at": "left_at", "rows": "fixes"}
    )


def estimate_fishing_effort(
    fixes: DataFrame, zones: DataFrame, registry: DataFrame
) -> DataFrame:
    """Estimate apparent fishing effort per protected zone, vessel and day, from status or from vessel type and speed."""
    has_fishing_status = F.col("navigational_status") == FISHING
    has_fishing_speed = F.col("sog").between(*FISHING_SPEEDS_KN)
    candidates = with_next(fixes, VESSEL_KEY, "produced_at").filter(
        has_fishing_status | has_fishing_speed
    )
    zone_fixes = join_containing_polygons(
        candidates,
        index_polygons(zones.filter(F.col("zone_kind") == "protected"), "zone_id"),
    )
    duration_micros = F.when(
        continues_track(), micros_between("produced_at", "next_produced_at")
    ).otherwise(0)
    return (
        with_vessel_type(zone_fixes, registry, spread_by="produced_at")
        .filter(has_fishing_status | (F.col("vessel_type") == "fishing"))
        .groupBy("zone_id", "user_id", utc_day("produced_at").alias("day"))
        .agg(
            F.count("*").alias("fixes"),
            F.count_if(has_fishing_status).alias("declared_fixes"),
            (F.sum(duration_micros) / 3.6e9).alias("fishing_hours"),
        )
    )


def compute_speed_compliance(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute speeding statistics per vessel for each zone with a speed limit."""
    speed_zones = index_polygons(
        zones.filter(is_finite(F.col("speed_limit_kn"))), "zone_id", "speed_limit_kn"
    )
    is_speeding = F.col("sog") > F.col("speed_limit_kn")
    return (
        join_containing_polygons(fixes.filter(F.col("sog").isNotNull()), speed_zones)
        .groupBy("zone_id", "user_id")
        .agg(
            F.count("*").alias("fixes"),
            F.count_if(is_speeding).alias("speeding_fixes"),
            F.max("sog").alias("max_speed"),
            F.min(F.when(is_speeding, F.col("produced_at"))).alias("first_speeding_at"),
        )
    )
