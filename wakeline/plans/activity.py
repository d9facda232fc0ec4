"""Hourly activity: report counts and speed statistics per vessel."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    floor_to,
    hour_of_day,
    hour_start,
    timestamp_lit,
    utc_day,
)
from wakeline.operators.joins import lookup_join
from wakeline.operators.periods import get_covering_periods
from wakeline.plans.staging import stage
from wakeline.sources.scratch import cached
from wakeline.sources.table import (
    Marks,
    Table,
    produced_during,
    produced_since,
    with_source_file,
)

_KEY = ["user_id", "hour"]


def activity_measures() -> list[Column]:
    """Return aggregates over staged reports. Reports with a null speed are counted but excluded from speed metrics."""
    return [
        F.count("*").alias("messages_count"),
        F.avg("sog").alias("avg_speed"),
        F.min("sog").alias("min_speed"),
        F.max("sog").alias("max_speed"),
    ]


def hourly_activity(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate reports by vessel and clock hour. An hour is complete if it had ended by `as_of`."""
    return (
        staged.groupBy("user_id", floor_to("produced_at", HOUR).alias("hour"))
        .agg(*activity_measures())
        .withColumn("is_complete", F.col("hour") < timestamp_lit(hour_start(as_of)))
    )


def build_activity(
    staging: Table | DataFrame,
    activity: Table,
    as_of: datetime,
    marks: Marks | None = None,
) -> None:
    """Build the activity table from all staged reports, overwriting any existing data."""
    activity.replace(hourly_activity(produced_since(staging, None), as_of), marks)


def update_activity(
    staging: Table | DataFrame,
    activity: Table,
    as_of: datetime,
    lookback_hours: int = 1,
    marks: Marks | None = None,
) -> None:
    """Recompute the current clock hour and the preceding `lookback_hours`, or build the table if it doesn't exist.

    Older hours are left unchanged, even if they are incomplete. Use `backfill_activity` to recompute them.
    """
    if not activity.exists():
        build_activity(staging, activity, as_of, marks)
        return
    recent_reports = produced_since(staging, hour_start(as_of) - lookback_hours * HOUR)
    activity.upsert(hourly_activity(recent_reports, as_of), marks)


def get_affected_hours(new_rows: DataFrame) -> DataFrame:
    """Return the distinct (vessel, hour) pairs in `new_rows`."""
    return new_rows.select(
        "user_id", floor_to("produced_at", HOUR).alias("hour")
    ).distinct()


def reports_in_hours(
    source: Table | DataFrame,
    hours: DataFrame,
    is_raw: bool = False,
    name_files: bool = False,
) -> DataFrame:
    """Return the staged reports for the given vessel `hours`. If `is_raw`, filter the source before staging it.

    Time filters are pushed down to the scan. For a staging table, `name_files` adds each row's source file as `_file`.
    """
    df = produced_during(source, get_covering_periods(hours, "hour")).withColumn(
        "hour", floor_to("produced_at", HOUR)
    )
    if name_files:
        df = with_source_file(df)
    df = lookup_join(df, hours, _KEY, "left_semi", spread_by=["produced_at"]).drop(
        "hour"
    )
    return stage(df, "sog") if is_raw else df


def recompute_hours(
    new_rows: DataFrame,
    source: Table | DataFrame,
    activity: Table,
    as_of: datetime,
    marks: Marks | None = None,
    is_raw: bool = False,
) -> None:
    """Recompute and upsert only the vessel hours affected by `new_rows`, from a staged or raw source."""
    with cached(get_affected_hours(new_rows)) as hours:
        activity.upsert(
            hourly_activity(reports_in_hours(source, hours, is_raw), as_of), marks
        )


def backfill_activity(
    new_rows: DataFrame,
    source: Table | DataFrame,
    activity: Table,
    as_of: datetime,
    is_raw: bool = False,
) -> DataFrame:
    """Recompute the hours affected by late-arriving rows or corrections, and return them with their `previous_count`."""
    periods = get_covering_periods(new_rows, "produced_at")
    previous_counts = activity.read_periods(periods).select(
        *_KEY, F.col("messages_count").alias("previous_count")
    )
    recompute_hours(new_rows, source, activity, as_of, is_raw=is_raw)
    backfilled = activity.read_periods(periods).join(
        get_affected_hours(new_rows), _KEY, "left_semi"
    )
    return backfilled.join(previous_counts, _KEY, "left").fillna({"previous_count": 0})


def rollup(staged: DataFrame) -> DataFrame:
    """Roll up vessel and fleet activity by day and by month, plus a grand total. `grain` identifies the level.

    Speeds are aggregated as sums and counts, so each average is over reports rather than over hourly averages.
    """
    vessel_days = (
        staged.groupBy("user_id", utc_day("produced_at").alias("day"))
        .agg(
            # Count distinct hours with an hour-of-day bitmask to avoid a second shuffle.
            F.bit_count(
                F.bit_or(
                    F.call_function("shiftleft", F.lit(1), hour_of_day("produced_at"))
                )
            ).alias("hours"),
            F.count("*").alias("reports"),
            F.sum("sog").alias("speed_sum"),
            F.count("sog").alias("speeds"),
            F.min("sog").alias("min_speed"),
            F.max("sog").alias("max_speed"),
        )
        .withColumns({"month": F.trunc("day", "month"), "vessel": F.col("user_id")})
    )
    grouping_sets = [["user_id", "day"], ["user_id", "month"], ["day"], ["month"], []]
    scope = F.when(F.col("user_id").isNull(), "fleet").otherwise("vessel")
    grain = (
        F.when(F.col("day").isNotNull(), F.concat(scope, F.lit("_day")))
        .when(F.col("month").isNotNull(), F.concat(scope, F.lit("_month")))
        .otherwise("total")
    )
    totals = vessel_days.groupingSets(grouping_sets, "user_id", "day", "month").agg(
        F.count_distinct("vessel").alias("vessels"),
        F.sum("hours").alias("active_hours"),
        F.sum("reports").alias("messages_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    )
    measures = totals.columns[3:]
    return totals.filter(F.col("vessels") > 0).select(
        grain.alias("grain"),
        "user_id",
        F.coalesce("day", "month").alias("period_start"),
        *measures
    )
