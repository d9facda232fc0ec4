"""Fleet analytics by vessel type: traffic patterns, speed profiles and emissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import VESSEL_KEY, continues_track
from wakeline.functions.clock import (
    HOUR,
    floor_to,
    hour_of_day,
    seconds_between,
    utc_day,
    yyyymm,
)
from wakeline.functions.codes import IDLE_BELOW_KN, is_finite
from wakeline.functions.geo import clamp
from wakeline.operators.joins import lookup_join
from wakeline.operators.quantiles import cumulative_distribution, percentile
from wakeline.operators.sequence import with_next
from wakeline.sources.scratch import materialize

UNKNOWN_TYPE = "unknown"
CO2_KG_PER_KWH = 0.6


def _type_or_unknown() -> Column:
    return F.coalesce("vessel_type", F.lit(UNKNOWN_TYPE)).alias("vessel_type")


def with_vessel_type(df: DataFrame, registry: DataFrame, spread_by: str) -> DataFrame:
    """Add `vessel_type` from the registry, or 'unknown'. `spread_by` names a column that varies within a vessel."""
    joined = lookup_join(
        df,
        registry.select("user_id", "vessel_type"),
        VESSEL_KEY,
        "left",
        spread_by=[spread_by],
    )
    return joined.withColumn("vessel_type", _type_or_unknown())


def aggregate_weekly_traffic(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate traffic by vessel type, weekday and hour of day, counting each vessel once per clock hour."""
    vessel_hours = reports.select(
        "user_id", floor_to("produced_at", HOUR).alias("hour")
    ).distinct()
    return (
        with_vessel_type(vessel_hours, registry, spread_by="hour")
        .groupBy(
            "vessel_type",
            (F.weekday(utc_day("hour")) + 1).alias("weekday"),
            hour_of_day("hour").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("vessel_hours"),
            F.count_distinct("user_id").alias("vessels"),
        )
        .withColumn(
            "type_share",
            F.col("vessel_hours")
            / F.sum("vessel_hours").over(Window.partitionBy("vessel_type")),
        )
    )


def profile_vessel_types(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return registered and observed vessel counts, share of moving reports and speed percentiles per vessel type."""
    speed_counts = materialize(
        reports.groupBy("user_id", "sog").agg(F.count("*").alias("reports"))
    )
    counts_with_type = with_vessel_type(speed_counts, registry, spread_by="sog")
    is_moving = F.col("sog") >= IDLE_BELOW_KN

    def count_reports_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("reports")).otherwise(0))

    registry_counts = registry.groupBy(_type_or_unknown()).agg(
        F.count("*").alias("listed")
    )
    report_stats = counts_with_type.groupBy("vessel_type").agg(
        F.count_distinct("user_id").alias("heard"),
        F.sum("reports").alias("reports"),
        F.try_divide(
            count_reports_if(is_moving), count_reports_if(F.col("sog").isNotNull())
        ).alias("moving_share"),
    )
    speed_percentiles = (
        cumulative_distribution(
            counts_with_type.filter(is_moving), ["vessel_type"], "sog", weight="reports"
        )
        .groupBy("vessel_type")
        .agg(
            percentile("sog", 50).alias("median_speed"),
            percentile("sog", 95).alias("p95_speed"),
        )
    )
    return (
        registry_counts.join(report_stats, "vessel_type", "full")
        .join(speed_percentiles, "vessel_type", "left")
        .fillna(0, ["listed", "heard", "reports"])
    )


def estimate_emissions(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate monthly engine energy and CO2 per vessel using the propeller law (load scales with speed cubed)."""
    design_speed = F.col("design_speed_kn")
    engines = registry.filter(
        (F.col("engine_kw") > 0) & (design_speed > 0) & is_finite(design_speed)
    )
    intervals = with_next(reports, VESSEL_KEY, "produced_at").filter(
        continues_track() & F.col("sog").isNotNull()
    )
    hours = seconds_between("produced_at", "next_produced_at") / 3600
    load_factor = F.pow(clamp(F.col("sog") / design_speed, 0, 1), 3)
    return (
        lookup_join(
            intervals,
            engines.select("user_id", "engine_kw", design_speed),
            VESSEL_KEY,
            spread_by=["produced_at"],
        )
        .groupBy("user_id", yyyymm("produced_at").alias("yyyymm"))
        .agg(
            F.sum(hours).alias("hours"),
            F.sum(F.col("engine_kw") * load_factor * hours).alias("energy_kwh"),
        )
        .withColumn("co2_kg", CO2_KG_PER_KWH * F.col("energy_kwh"))
    )
