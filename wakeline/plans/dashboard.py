"""Queries for the fleet dashboard."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    MICROSECOND,
    timestamp_lit,
    add_interval,
    slot_no,
)
from wakeline.functions.codes import status_label
from wakeline.operators.joins import explode_time_slots, lookup_join
from wakeline.operators.sequence import with_next

# A vessel is considered active for this long after its last report.
FRESHNESS_WINDOW = HOUR

_MAP_COLUMNS = ("longitude", "latitude", "cog", "sog", "true_heading")


def _labelled_status() -> Column:
    return status_label(F.col("navigational_status")).alias("navigational_status")


def _is_fresh(as_of: datetime) -> Column:
    return F.col("last_seen_at") >= timestamp_lit(as_of - FRESHNESS_WINDOW)


def map_markers(last_positions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return a map marker with a status label for every vessel, including those with stale positions."""
    return last_positions.select(
        F.col("user_id").alias("ship_id"),
        *_MAP_COLUMNS,
        _labelled_status(),
        *extra_cols
    )


def status_chart(last_positions: DataFrame, as_of: datetime) -> DataFrame:
    """Count the vessels active at `as_of` by status label, ranked by descending count."""
    status_counts = (
        last_positions.filter(_is_fresh(as_of))
        .groupBy(_labelled_status())
        .agg(F.count("*").alias("vessel_cnt"))
    )
    # An unpartitioned window is safe because there are only eleven labels.
    rank_window = Window.orderBy(F.desc("vessel_cnt"), "navigational_status")
    return status_counts.withColumn("slice_no", F.row_number().over(rank_window))


def fleet_board(
    last_positions: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the map markers enriched with each vessel's activity metrics and a freshness flag."""
    active_hours = activity.groupBy("user_id").agg(F.count("*").alias("active_hours"))
    vessels = last_positions.join(active_hours, "user_id", "left").fillna(
        {"active_hours": 0}
    )
    return map_markers(
        vessels,
        "last_seen_at",
        "total_messages",
        "active_hours",
        _is_fresh(as_of).alias("is_fresh"),
    )


def get_latest_raw_rows(raw: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the latest `limit` raw rows, with a row number and the map columns as stored."""
    columns = ["user_id", *_MAP_COLUMNS, "navigational_status"]
    order_by = [F.desc("produced_at"), *columns]
    latest_rows = raw.select("produced_at", *columns).orderBy(*order_by).limit(limit)
    return latest_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), *columns
    )


def status_chart_history(
    staged: DataFrame,
    refresh_runs: DataFrame,
    freshness_window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Compute the status chart as of the start of each successful refresh.

    A report is valid until the vessel's next report or until it goes stale. Runs are joined to these validity
    intervals by hour, so the cost scales with the number of reports rather than with vessels times runs.
    """
    reports = with_next(
        staged.select("user_id", "produced_at", "navigational_status"),
        ["user_id"],
        "produced_at",
    )
    valid_until = F.least(
        add_interval("next_produced_at", -MICROSECOND),
        add_interval("produced_at", freshness_window),
    )
    intervals = explode_time_slots(
        reports.withColumn("stands_until", valid_until), "produced_at", "stands_until"
    )
    run_starts = refresh_runs.filter("succeeded").select(
        "run_id", "started_at", slot_no("started_at", HOUR).alias("slot")
    )
    return (
        lookup_join(intervals, run_starts, ["slot"], spread_by=["produced_at"])
        .filter(
            F.col("started_at").between(F.col("produced_at"), F.col("stands_until"))
        )
        .groupBy("run_id", _labelled_status())
        .agg(F.count("*").alias("vessel_cnt"))
    )
