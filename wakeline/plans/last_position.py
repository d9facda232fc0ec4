"""Build and update the last position table: each vessel's latest known position and motion."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import HOUR, floor_to
from wakeline.operators.joins import fits_broadcast, salted_join
from wakeline.operators.lookup import filter_by_keys
from wakeline.operators.periods import (
    filter_by_periods,
    get_max_timestamp,
    get_covering_periods,
)
from wakeline.operators.versions import last_non_null
from wakeline.plans.activity import reports_in_hours, get_affected_hours
from wakeline.plans.staging import restage, stage, unstage
from wakeline.schemas import RAW_COLUMNS
from wakeline.sources.scratch import materialize, materialized
from wakeline.sources.table import Marks, Table, produced_since

STATE_COLUMNS = (
    "latitude",
    "longitude",
    "sog",
    "cog",
    "navigational_status",
    "true_heading",
)


def last_positions(staged: DataFrame) -> DataFrame:
    """Return one row per vessel with each column's latest non-null value. A row may combine several reports."""
    return _aggregate_latest_state(
        staged.withColumns(
            {"last_seen_at": F.col("produced_at"), "total_messages": F.lit(1)}
        )
    )


def _aggregate_latest_state(states: DataFrame) -> DataFrame:
    return states.groupBy("user_id").agg(
        *(last_non_null(name, F.col("last_seen_at")) for name in STATE_COLUMNS),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("total_messages").alias("total_messages"),
    )


def build_last_positions(
    staging: Table | DataFrame, table: Table, marks: Marks | None = None
) -> None:
    """Build the table from all staged reports, overwriting any existing data."""
    table.replace(last_positions(produced_since(staging, None)), marks)


def update_last_positions(
    staging: Table | DataFrame, table: Table, marks: Marks | None = None
) -> None:
    """Upsert the vessels with reports at or after the table's high-water mark, leaving other vessels unchanged.

    Each new row is computed from this run's reports only: `total_messages` counts just those, and the speed becomes
    null if none of them has one. `accumulate_last_positions` preserves both.
    """
    watermark = (
        get_max_timestamp(table.read(), "last_seen_at") if table.exists() else None
    )
    table.upsert(last_positions(produced_since(staging, watermark)), marks)


def hours_to_compare(arrivals: DataFrame, table: Table) -> DataFrame:
    """Return the vessel hours affected by the raw `arrivals`, plus the last-seen hour of each vessel with late data."""
    late_vessels = _stored_positions(arrivals, table).filter(_is_late())
    return get_affected_hours(arrivals).union(
        late_vessels.select("user_id", floor_to("stored.last_seen_at", HOUR))
    )


def _stored_positions(arrivals: DataFrame, table: Table) -> DataFrame:
    """Return each vessel in `arrivals` with its `earliest` report time in the batch and its `stored` row, if any."""
    earliest_times = arrivals.groupBy("user_id").agg(
        F.min("produced_at").alias("earliest")
    )
    return earliest_times.join(
        table.read().select("user_id", F.struct("*").alias("stored")), "user_id", "left"
    )


def _is_late() -> Column:
    return F.col("earliest") <= F.col("stored.last_seen_at")


def merge_last_positions(
    arrivals: DataFrame,
    staging: Table,
    table: Table,
    marks: Marks | None = None,
    reports: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Merge the raw `arrivals`, however late, so that the table matches a full build that includes them.

    Call this before staging the arrivals, on a table that matches a full build so far. It reads the affected hours,
    plus the last-seen hour of each vessel with late data. A vessel's full history is read only if that hour has no
    value for one of its non-null stored columns, since a late row might have corrected the stored value.

    Pass `reports` to reuse the staged reports for `hours_to_compare`, from before and after applying the arrivals.
    """
    if table.has_reached(marks):
        return

    def with_arrivals(staged: DataFrame) -> DataFrame:
        return restage(staged, arrivals, *STATE_COLUMNS)

    if not table.exists():
        build_last_positions(with_arrivals(staging.read()), table, marks)
        return

    stored = _stored_positions(arrivals, table)
    is_late = _is_late()
    last_hour = floor_to("stored.last_seen_at", HOUR)
    may_be_corrected = (
        F.col("stored")[name].isNotNull()
        & ~F.coalesce(F.col(f"{name}_at") >= last_hour, F.lit(False))
        for name in STATE_COLUMNS
    )
    event_time = F.col("produced_at")
    with ExitStack() as stack:
        if reports is None:
            staged = reports_in_hours(
                staging,
                stack.enter_context(materialized(hours_to_compare(arrivals, table))),
            )
            reports = staged, with_arrivals(staged)
        before, restaged = reports
        after = restaged.groupBy("user_id").agg(
            *(last_non_null(name, event_time) for name in STATE_COLUMNS),
            *(
                F.max(F.when(F.col(name).isNotNull(), event_time)).alias(f"{name}_at")
                for name in STATE_COLUMNS
            ),
            F.max("produced_at").alias("last_seen_at"),
            F.count("*").alias("reports"),
        )
        joined = stored.join(after, "user_id").join(
            before.groupBy("user_id").count(), "user_id", "left"
        )
        merged = joined.select(
            "user_id",
            *(F.coalesce(name, f"stored.{name}").alias(name) for name in STATE_COLUMNS),
            F.greatest("last_seen_at", "stored.last_seen_at").alias("last_seen_at"),
            (
                F.zeroifnull("stored.total_messages")
                + F.col("reports")
                - F.zeroifnull("count")
            ).alias("total_messages"),
            F.coalesce(is_late & F.greatest(*may_be_corrected), F.lit(False)).alias(
                "in_doubt"
            ),
        )
        merged = stack.enter_context(materialized(merged))
        versions = unstage(staging.read()).unionByName(arrivals.select(*RAW_COLUMNS))
        histories = filter_by_keys(
            versions, "user_id", merged.filter("in_doubt"), spread_by=["produced_at"]
        )
        resolved = merged.filter(~F.col("in_doubt")).drop("in_doubt")
        table.upsert(
            resolved.unionByName(last_positions(stage(histories, *STATE_COLUMNS))),
            marks,
        )


def accumulate_last_positions(raw: DataFrame, table: Table) -> None:
    """Merge each vessel's reports produced after its own `last_seen_at`, keeping running totals and known values.

    Each vessel's watermark advances in the same write that merges its reports, so reruns never double-count them.
    """
    if table.exists():
        raw = filter_after_watermarks(
            raw, table.read().select("user_id", "last_seen_at")
        )
    table.merge(
        last_positions(stage(raw, *STATE_COLUMNS)),
        lambda stored, new: _aggregate_latest_state(stored.unionByName(new)),
    )


def filter_after_watermarks(raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the raw rows produced after their vessel's `last_seen_at` watermark, and all rows of vessels without one.

    Old rows are not shuffled. If the watermarks are too large to broadcast, an aggregate per vessel and hour finds
    the hours with new rows, and only those are joined.
    """
    is_new = F.col("last_seen_at").isNull() | (
        F.col("produced_at") > F.col("last_seen_at")
    )
    if fits_broadcast(marks):
        return (
            raw.join(F.broadcast(marks), "user_id", "left")
            .filter(is_new)
            .drop("last_seen_at")
        )
    hour = floor_to("produced_at", HOUR).alias("hour")
    latest_per_hour = raw.groupBy("user_id", hour).agg(
        F.max("produced_at").alias("produced_at")
    )
    hours = materialize(
        latest_per_hour.join(marks, "user_id", "left")
        .filter(is_new)
        .drop("produced_at")
    )
    recent = filter_by_periods(
        raw, "produced_at", get_covering_periods(hours, "hour")
    ).select("*", hour)
    joined = salted_join(recent, hours, ["user_id", "hour"], spread_by=["produced_at"])
    return joined.filter(is_new).drop("hour", "last_seen_at")
