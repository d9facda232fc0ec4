"""Audits that find data missed by the incremental refresh, using the raw table and the scheduler's run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_to,
    timestamp_lit,
    add_interval,
    slot_no,
    slot_start,
)
from wakeline.operators.joins import explode_time_slots, lookup_join
from wakeline.operators.periods import get_min_timestamp
from wakeline.operators.sequence import with_previous, with_running_aggregate
from wakeline.schemas import REPORT_KEY
from wakeline.sources.scratch import materialize


def _first_arrivals(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*REPORT_KEY).agg(F.min("consumed_at").alias("consumed_at"))


def find_missed_reports(raw: DataFrame, refresh_runs: DataFrame) -> DataFrame:
    """Return the late-arriving reports that were older than the high-water mark and so were never staged.

    The high-water mark never decreases, so the first run to see a report determines whether it is staged.
    """
    by_day = slot_no("started_at", DAY)
    # If several runs have the same start time, only the first sees new rows.
    run_starts = (
        refresh_runs.filter("succeeded")
        .groupBy("started_at")
        .agg(F.min("run_id").alias("run_id"))
    )
    new_from = F.coalesce(
        add_interval("previous_started_at", MICROSECOND), "started_at"
    )
    runs = materialize(
        with_previous(run_starts, [], "started_at", block=by_day).withColumn(
            "new_from", new_from
        )
    )
    first_start = get_min_timestamp(runs, "started_at")

    def with_first_run(df: DataFrame, candidate_runs: DataFrame) -> DataFrame:
        visible_at = (
            F.greatest("consumed_at", timestamp_lit(first_start))
            if first_start
            else F.col("consumed_at")
        )
        binned = df.withColumn("slot", slot_no(visible_at, HOUR))
        joined = lookup_join(
            binned,
            explode_time_slots(candidate_runs, "new_from", "started_at"),
            ["slot"],
            spread_by=["produced_at"],
        )
        return joined.filter(visible_at.between(F.col("new_from"), F.col("started_at")))

    max_per_run = (
        with_first_run(raw, runs)
        .groupBy("run_id", "new_from", "started_at")
        .agg(F.max("produced_at").alias("newest"))
    )
    running_max = with_running_aggregate(
        materialize(max_per_run),
        [],
        "started_at",
        "reached",
        F.max,
        F.col("newest"),
        block=by_day,
    )
    high_water_marks = with_previous(
        running_max, [], "started_at", ["reached"], block=by_day
    ).select(
        "run_id", "new_from", "started_at", F.col("previous_reached").alias("mark_at")
    )
    return (
        with_first_run(_first_arrivals(raw), materialize(high_water_marks))
        .filter(F.col("produced_at") < F.col("mark_at"))
        .select(
            *REPORT_KEY,
            F.col("consumed_at").alias("first_consumed_at"),
            "run_id",
            "mark_at"
        )
    )


def find_stale_hours(
    raw: DataFrame, refresh_runs: DataFrame, lookback_hours: int = 1
) -> DataFrame:
    """For each hour with reports, return the last run that recomputed it and how many reports that run could see.

    `hour_state` is `missing` if there is no such run, `open` if it started before the hour ended, `short` if
    reports arrived after it started, and `whole` otherwise.
    """
    run_hour = slot_no("started_at", HOUR)
    last_runs = (
        refresh_runs.filter("succeeded")
        .select(
            "started_at",
            "run_id",
            F.explode(F.sequence(run_hour - lookback_hours, run_hour)).alias("slot"),
        )
        .groupBy(slot_start("slot", HOUR).alias("hour"))
        .agg(F.max(F.struct("started_at", "run_id")).alias("run"))
        .select("hour", "run.*")
    )
    reports = _first_arrivals(raw).withColumn("hour", floor_to("produced_at", HOUR))
    hourly_counts = (
        lookup_join(reports, last_runs, ["hour"], "left", spread_by=["produced_at"])
        .groupBy("hour", "run_id", "started_at")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("consumed_at") <= F.col("started_at")).alias("counted"),
        )
    )
    hour_state = (
        F.when(F.col("run_id").isNull(), "missing")
        .when(F.col("started_at") < add_interval("hour", HOUR), "open")
        .when(F.col("counted") < F.col("reports"), "short")
        .otherwise("whole")
    )
    return hourly_counts.select(
        "hour", "reports", "run_id", "counted", hour_state.alias("hour_state")
    )
