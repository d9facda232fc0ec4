"""Approximate aggregations over the full raw history using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import DAY, floor_to, lag_ms, utc_day, yyyymm
from wakeline.functions.geo import grid_cell, has_position
from wakeline.sources.table import Layout

VESSEL_SKETCHES = Layout(
    "vessel_sketches",
    "cell_y int, cell_x int, day_start timestamp, stored_rows bigint, sketch binary",
    ("cell_y", "cell_x", "day_start"),
    "day_start",
)

# 2^14 registers: at most 16 KB, with a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000

# Enough counters to keep the count error below 0.1 percent of the total row count.
_MAX_ITEMS_TRACKED = 4096


def _format_day(time_column: str) -> Column:
    return utc_day(time_column).cast("string")


def daily_vessel_sketches(raw_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of vessel IDs per one-degree grid cell and day."""
    return (
        raw_df.filter(has_position()).groupBy(
            *grid_cell(1), floor_to("produced_at", DAY).alias("day_start")
        )
        # Hash the ID first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("stored_rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("sketch"),
        )
    )


def vessels_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate daily, monthly and all-time distinct vessels per cell."""
    day = _format_day("day_start")
    periods = F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all")))
    return (
        sketches_df.withColumn("period_name", periods)
        .groupBy("cell_y", "cell_x", "period_name")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels"),
        )
    )


def lag_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 ingest lag, per ingestion day and overall."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "lag_ms", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        raw_df.select(utc_day("consumed_at").alias("day"), lag_ms().alias("lag_ms"))
        .rollup("day")
        .agg(F.count("*").alias("stored_rows"), estimates.alias("estimates"))
        .filter(F.col("stored_rows") > 0)
        .select(
            F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("period_name"),
            "stored_rows",
            *(
                F.col("estimates")[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return IDs estimated to send at least `min_share` of a month's rows, using a monthly frequent-items sketch.

    The default threshold includes every ID with at least 1 percent of the rows and none with less than 0.5 percent.
    """
    k = int(2 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(k),
        F.lit(max(_MAX_ITEMS_TRACKED, 16 * k)),
    )
    monthly_df = raw_df.groupBy(yyyymm("produced_at").alias("yyyymm")).agg(
        F.count("*").alias("month_rows"), top_k.alias("top")
    )
    return (
        monthly_df.select("yyyymm", "month_rows", F.inline("top"))
        .filter(F.col("count") >= min_share * F.col("month_rows"))
        .select(
            "yyyymm",
            F.col("item").alias("user_id"),
            "month_rows",
            F.col("count").alias("estimated_rows"),
        )
    )
