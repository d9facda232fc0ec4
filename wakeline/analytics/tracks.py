"""Per-vessel time series analytics: status episodes, track segments, gaps, position jumps and resampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    MICROSECOND,
    micros_between,
    seconds_between,
    add_interval,
    slot_no,
    slot_start,
    utc_day,
    is_within_interval,
)
from wakeline.functions.codes import UNDER_WAY_KN
from wakeline.functions.geo import (
    KNOT_M_PER_S,
    TOP_SPEED_KN,
    between,
    distance_m,
    point_from_columns,
)
from wakeline.operators.joins import drop_null_keys
from wakeline.operators.sequence import (
    runs,
    with_next,
    with_previous,
    with_running_aggregate,
)
from wakeline.sources.scratch import materialize

# A longer gap between reports ends a track, port call, zone visit or status episode.
MAX_GAP = timedelta(minutes=30)

# Position changes up to this distance may be measurement error rather than movement.
POSITION_TOLERANCE_M = 1000

VESSEL_KEY = ["user_id"]


def with_hour_no(df: DataFrame) -> DataFrame:
    """Add `hour_no`. Sequence operators that use it as `block` and joins keyed on it share one shuffle."""
    return df.withColumn("hour_no", slot_no("produced_at", HOUR))


def with_steps(fixes: DataFrame) -> DataFrame:
    """Add `hour_no` and the step to the next fix: `next_*` time and position, `step_seconds` and `step_m`."""
    return with_next(
        with_hour_no(fixes),
        VESSEL_KEY,
        "produced_at",
        ["latitude", "longitude"],
        "hour_no",
    ).withColumns(
        {
            "step_seconds": seconds_between("produced_at", "next_produced_at"),
            "step_m": distance_m(point_from_columns(), point_from_columns("next_")),
        }
    )


def continues_track() -> Column:
    """Check whether the vessel's next report is within `MAX_GAP`. Requires `next_produced_at`."""
    return is_within_interval("produced_at", "next_produced_at", MAX_GAP)


def exceeds_top_speed() -> Column:
    """Check whether a step's implied speed exceeds what a transponder can report. Requires `with_steps` columns."""
    return F.col("step_m") > F.col("step_seconds") * (TOP_SPEED_KN * KNOT_M_PER_S)


def is_jump() -> Column:
    """Check whether a step exceeds both the position tolerance and the top speed. Requires `with_steps` columns."""
    return (F.col("step_m") > POSITION_TOLERANCE_M) & exceeds_top_speed()


def with_track_start(df: DataFrame, *lag_cols: str) -> DataFrame:
    """Add `started_at`, the time of the track's first fix, and `previous_*` values for the timestamp and `lag_cols`."""
    track_start = F.when(
        is_within_interval("previous_produced_at", "produced_at", MAX_GAP), None
    ).otherwise(F.col("produced_at"))
    # Filter before the plan branches so that the branches can reuse the shuffles upstream of `df`.
    keyed_df = drop_null_keys(with_hour_no(df), [*VESSEL_KEY, "hour_no"])
    lagged_df = with_previous(keyed_df, VESSEL_KEY, "produced_at", lag_cols, "hour_no")
    return with_running_aggregate(
        lagged_df,
        VESSEL_KEY,
        "produced_at",
        "started_at",
        F.max,
        track_start,
        block="hour_no",
    ).drop("hour_no")


def build_status_episodes(reports: DataFrame) -> DataFrame:
    """Group each vessel's reports into episodes of unchanged navigational status, with the previous episode's status."""
    episodes = materialize(
        runs(reports, VESSEL_KEY, "produced_at", MAX_GAP, same=["navigational_status"])
    )
    return with_previous(
        episodes, VESSEL_KEY, "started_at", ["navigational_status"]
    ).select(
        "user_id",
        "started_at",
        "ended_at",
        "navigational_status",
        F.col("previous_navigational_status").alias("previous_status"),
        F.col("rows").alias("reports"),
    )


def build_track_segments(fixes: DataFrame) -> DataFrame:
    """Sessionize each vessel's fixes into track segments, with distance and time-weighted mean speed."""
    weight_seconds = F.when(
        continues_track() & F.col("sog").isNotNull(), F.col("step_seconds")
    )
    aggregations = {
        "distance_m": (
            F.sum,
            F.when(continues_track(), F.col("step_m")).otherwise(0.0),
        ),
        "knot_seconds": (F.sum, weight_seconds * F.col("sog")),
        "timed_seconds": (F.sum, weight_seconds),
    }
    # MAX_GAP limits a vessel to 48 tracks a day, few enough to number in a single task.
    track_no = F.row_number().over(Window.partitionBy("user_id").orderBy("started_at"))
    return runs(
        with_steps(fixes),
        VESSEL_KEY,
        "produced_at",
        MAX_GAP,
        totals=aggregations,
        block="hour_no",
    ).select(
        "user_id",
        track_no.cast("bigint").alias("track_no"),
        "started_at",
        "ended_at",
        F.col("rows").alias("fixes"),
        "distance_m",
        F.try_divide("knot_seconds", "timed_seconds").alias("timed_speed_kn"),
    )


def rank_by_daily_distance(fixes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` vessels by distance for each day, excluding reporting gaps and steps above the top speed."""
    daily_distances = (
        with_steps(fixes)
        .filter(continues_track() & ~exceeds_top_speed())
        .groupBy(utc_day("next_produced_at").alias("day"), "user_id")
        .agg(F.sum("step_m").alias("distance_m"), F.count("*").alias("steps"))
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("distance_m"), "user_id")
    )
    return daily_distances.select(
        "day", rank.alias("place"), "user_id", "distance_m", "steps"
    ).filter(F.col("place") <= top_n)


def find_reporting_gaps(
    fixes: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=15),
    max_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find reporting gaps of moving vessels, with the last position, duration and distance to the next fix."""
    time_cols = ("produced_at", "next_produced_at")
    return (
        with_steps(fixes)
        .filter(
            ~is_within_interval(*time_cols, gap_threshold)
            & is_within_interval(*time_cols, max_duration)
            & (F.col("sog") >= UNDER_WAY_KN)
        )
        .select(
            "user_id",
            F.col("produced_at").alias("lost_at"),
            F.col("next_produced_at").alias("found_at"),
            "latitude",
            "longitude",
            F.col("step_seconds").alias("gap_seconds"),
            F.col("step_m").alias("distance_m"),
        )
    )


def count_daily_jumps(fixes: DataFrame) -> DataFrame:
    """Count position jumps for each affected vessel and day. Jumps suggest a faulty receiver or a shared vessel id."""
    return (
        with_steps(fixes)
        .filter(F.col("next_produced_at").isNotNull())
        .withColumn("is_jump", is_jump())
        .groupBy("user_id", utc_day("next_produced_at").alias("day"))
        .agg(
            F.count("*").alias("steps"),
            F.count_if("is_jump").alias("jumps"),
            F.min(F.when(F.col("is_jump"), F.col("next_produced_at"))).alias(
                "first_jump_at"
            ),
            F.max(F.when(F.col("is_jump"), F.col("step_m"))).alias("longest_jump_m"),
        )
        .filter(F.col("jumps") > 0)
    )


def resample(fixes: DataFrame, interval: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Resample each vessel's tracks at a fixed interval, interpolating positions between fixes of the same track."""
    # Each fix covers the ticks from its own timestamp (inclusive) to the track's next fix (exclusive).
    coverage_end = F.when(
        continues_track(), add_interval("next_produced_at", -MICROSECOND)
    ).otherwise(F.col("produced_at"))
    first_tick = slot_no(add_interval("produced_at", -MICROSECOND), interval) + 1
    last_tick = slot_no(coverage_end, interval)
    ticks = (
        with_next(fixes, VESSEL_KEY, "produced_at", ["latitude", "longitude"])
        .withColumn(
            "tick",
            F.explode(
                F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
            ),
        )
        .withColumn("tick_at", slot_start("tick", interval))
    )
    is_interpolated = F.col("tick_at") != F.col("produced_at")
    fraction = micros_between("produced_at", "tick_at") / micros_between(
        "produced_at", "next_produced_at"
    )
    interpolated_point = between(
        point_from_columns(), point_from_columns("next_"), fraction
    )
    return ticks.select(
        "user_id",
        "tick_at",
        *(
            F.when(is_interpolated, value).otherwise(F.col(name)).alias(name)
            for name, value in interpolated_point._asdict().items()
        ),
        is_interpolated.alias("interpolated"),
    )
