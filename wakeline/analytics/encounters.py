"""Vessel proximity analytics: encounters, encounter groups, collision risk and nearest neighbours."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import floor_to, seconds_between, add_interval, utc_day
from wakeline.functions.codes import UNDER_WAY_KN
from wakeline.functions.geo import offset_m, point_from_columns, velocity_m_per_s
from wakeline.operators.columns import with_expensive_column
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import lookup_join
from wakeline.operators.neighbours import nearest_neighbours
from wakeline.operators.periods import filter_by_period
from wakeline.operators.proximity import proximity_join
from wakeline.sources.scratch import materialize

ENCOUNTER_WINDOW = timedelta(seconds=60)
ENCOUNTER_DISTANCE_M = 500


def find_encounters(positions: DataFrame, distance_m: float) -> DataFrame:
    """Return unique row pairs from different vessels within one minute and `distance_m`; `a_*` is the earlier row."""
    is_ordered_pair = (F.col("a_produced_at") < F.col("b_produced_at")) | (
        F.col("a_user_id") < F.col("b_user_id")
    )
    return proximity_join(
        positions,
        positions,
        distance_m,
        within=ENCOUNTER_WINDOW,
        different="user_id",
        only=is_ordered_pair,
    )


def aggregate_daily_encounters(
    fixes: DataFrame, distance_m: float = ENCOUNTER_DISTANCE_M
) -> DataFrame:
    """Aggregate encounters between moving vessels to one row per day and vessel pair."""
    moving_fixes = fixes.filter(F.col("sog") >= UNDER_WAY_KN).select(
        "user_id", "produced_at", "latitude", "longitude"
    )
    id_columns = ("a_user_id", "b_user_id")
    return (
        find_encounters(materialize(moving_fixes), distance_m)
        .groupBy(
            F.least(*id_columns).alias("user_a"),
            F.greatest(*id_columns).alias("user_b"),
            utc_day("a_produced_at").alias("day"),
        )
        .agg(
            F.count("*").alias("meetings"),
            F.min("a_produced_at").alias("first_at"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def find_daily_encounter_groups(encounters: DataFrame) -> DataFrame:
    """Find the connected components of each day's encounter graph, each identified by its minimum vessel id."""
    node_a, node_b = (
        F.concat_ws("/", F.col("day").cast("string"), id_column)
        for id_column in ("user_a", "user_b")
    )
    edges = materialize(
        encounters.select(
            "day", "user_a", "user_b", node_a.alias("a"), node_b.alias("b")
        )
    )
    endpoints = F.array(
        *(
            F.struct(F.col(side).alias("node"), F.col(f"user_{side}").alias("user_id"))
            for side in ("a", "b")
        )
    )
    members = materialize(
        edges.select("day", F.inline(endpoints))
        .groupBy("node", "day", "user_id")
        .agg(F.count("*").alias("partners"))
        .join(connected_components(edges), "node")
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    group_members = lookup_join(members, groups, ["component"], spread_by=["user_id"])
    return group_members.select("day", "user_id", "group_id", "group_size", "partners")


def find_collision_courses(
    fixes: DataFrame,
    slot: timedelta = timedelta(minutes=10),
    horizon: timedelta = timedelta(minutes=15),
    search_radius_m: float = 3000,
    cpa_threshold_m: float = 500,
) -> DataFrame:
    """Find pairs with an unsafe closest point of approach (CPA), assuming constant velocity from each slot's end."""
    slot_end = add_interval(floor_to("produced_at", slot), slot).alias("slot_end")
    latest_values = (
        F.max_by(name, "produced_at").alias(name)
        for name in ("latitude", "longitude", "sog", "cog")
    )
    north_velocity, east_velocity = velocity_m_per_s(F.col("sog"), F.col("cog"))
    vessel_states = materialize(
        fixes.filter((F.col("sog") >= UNDER_WAY_KN) & (F.col("cog") < 360))
        .groupBy("user_id", slot_end)
        .agg(*latest_values, F.max("produced_at").alias("produced_at"))
        .withColumns(
            {
                "northward": north_velocity,
                "eastward": east_velocity,
                "age_s": seconds_between("produced_at", "slot_end"),
            }
        )
        .drop("produced_at", "sog", "cog")
    )
    pairs = proximity_join(
        vessel_states,
        vessel_states,
        search_radius_m,
        same=["slot_end"],
        only=F.col("a_user_id") < F.col("b_user_id"),
    )
    pairs_with_motion = with_expensive_column(pairs, "b_from_a", _relative_motion())
    north_m, north_velocity, east_m, east_velocity = (
        F.col(f"b_from_a.{field}")
        for field in ("north", "northward", "east", "eastward")
    )
    unclamped_time_s = F.try_divide(
        -(north_m * north_velocity + east_m * east_velocity),
        north_velocity * north_velocity + east_velocity * east_velocity,
    )
    time_to_cpa_s = F.when(
        unclamped_time_s > 0, F.least(unclamped_time_s, F.lit(horizon.total_seconds()))
    ).otherwise(0.0)
    return pairs_with_motion.select(
        F.col("a_slot_end").alias("slot_end"),
        F.col("a_user_id").alias("user_a"),
        F.col("b_user_id").alias("user_b"),
        F.hypot(
            north_m + north_velocity * time_to_cpa_s,
            east_m + east_velocity * time_to_cpa_s,
        ).alias("closest_m"),
        time_to_cpa_s.alias("closest_in_s"),
    ).filter(F.col("closest_m") < cpa_threshold_m)


def _relative_motion() -> Column:
    """Return a struct of b's position (m) and velocity (m/s) relative to a at the end of the slot."""
    fields = []
    for axis, offset in zip(
        ("north", "east"),
        offset_m(point_from_columns("a_"), point_from_columns("b_")),
        strict=True,
    ):
        velocity_a = F.col(f"a_{axis}ward")
        velocity_b = F.col(f"b_{axis}ward")
        fields += [
            (
                offset + velocity_b * F.col("b_age_s") - velocity_a * F.col("a_age_s")
            ).alias(axis),
            (velocity_b - velocity_a).alias(f"{axis}ward"),
        ]
    return F.struct(*fields)


def find_nearest_vessels(
    fixes: DataFrame, active_since: datetime, k: int = 3, max_distance_m: float = 50_000
) -> DataFrame:
    """Find the `k` nearest neighbours among vessels reporting since `active_since`, using each one's latest fix."""
    latest_positions = (
        filter_by_period(fixes, "produced_at", active_since)
        .groupBy("user_id")
        .agg(
            *(
                F.max_by(name, "produced_at").alias(name)
                for name in ("latitude", "longitude")
            )
        )
    )
    return nearest_neighbours(
        materialize(latest_positions), "user_id", k, max_distance_m
    )
