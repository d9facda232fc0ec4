"""Maintenance and queries for the stored history: compaction, retention, catalogue and track extracts."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import timestamp_lit, add_one_year
from wakeline.functions.codes import status_label
from wakeline.functions.geo import has_position
from wakeline.operators.joins import lookup_join
from wakeline.operators.lookup import filter_by_keys
from wakeline.operators.periods import get_distinct_days, filter_by_period
from wakeline.operators.sequence import with_running_aggregate
from wakeline.plans.staging import fixes, get_latest_versions
from wakeline.sources.table import Table

_COMPACTED_MARK = "compacted"


def with_month(table: Table) -> DataFrame:
    """Read a table with its monthly partition column, `yyyymm`."""
    return table.read_partitioned().drop("day")


def compact(raw: Table, new_rows: DataFrame | None = None) -> None:
    """Merge in any `new_rows` and deduplicate the table, keeping the latest version of each report.

    All versions of a report share a day partition, so only partitions that received rows since their last compaction
    are rewritten. Ingestion can run concurrently; the rows it appends are handled by the next compaction.
    """
    days = set(raw.days(unless_label=_COMPACTED_MARK))
    if new_rows is not None:
        days.update(get_distinct_days(new_rows, "produced_at"))

    def deduplicate(stored: DataFrame) -> DataFrame:
        versions = (
            stored
            if new_rows is None
            else stored.unionByName(new_rows.to(raw.layout.struct))
        )
        return get_latest_versions(versions, raw.layout.columns)

    if days:
        raw.rewrite(days, deduplicate, label=_COMPACTED_MARK)
        raw.sweep()


def expire_raw(raw: Table, as_of: datetime) -> None:
    """Delete raw rows at the start of the day they turn one year old.

    Whole day partitions are dropped, so no rows are read or rewritten.
    """
    today = as_of.astimezone(UTC).date()
    _drop_days(raw, [day for day in raw.days() if _add_one_year(day) <= today])


def expire_staging(staging: Table, as_of: datetime) -> None:
    """Delete staged rows exactly one year after `produced_at`. Only partitions that expire today are rewritten."""
    today = as_of.astimezone(UTC).date()
    if expiring_days := [day for day in staging.days() if _add_one_year(day) == today]:
        staging.rewrite(
            expiring_days,
            lambda df: df.filter(add_one_year("produced_at") > timestamp_lit(as_of)),
        )
    _drop_days(staging, [day for day in staging.days() if _add_one_year(day) < today])


def _drop_days(table: Table, days: list[date]) -> None:
    if days:
        table.drop(days)
    table.sweep()


def _add_one_year(day: date) -> date:
    if day.year == date.max.year:
        return date.max
    return day.replace(
        year=day.year + 1, day=28 if (day.month, day.day) == (2, 29) else day.day
    )


def month_sizes(table: Table) -> DataFrame:
    """Return the row count (`rows`) and earliest report time (`oldest`) for each monthly partition."""
    return (
        with_month(table)
        .groupBy("yyyymm")
        .agg(F.count("*").alias("rows"), F.min("produced_at").alias("oldest"))
    )


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the `month_sizes` from before and after a retention run."""
    retained = after.toDF("yyyymm", "rows_kept", "oldest_kept")
    return (
        before.select("yyyymm", F.col("rows").alias("rows_before"))
        .join(retained, "yyyymm", "left")
        .fillna({"rows_kept": 0})
    )


def catalogue(raw: Table) -> DataFrame:
    """Return the row count and report time range for each month and vessel."""
    return (
        with_month(raw)
        .groupBy("yyyymm", "user_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("produced_at").alias("first_at"),
            F.max("produced_at").alias("last_at"),
        )
    )


def fleet_tracks(
    raw: Table | DataFrame,
    registry: DataFrame,
    vessel_types: Collection[str],
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Return the fixes of registered vessels of `vessel_types` from `since` up to `until`, numbered per vessel."""
    reports = (
        raw.read(since, until)
        if isinstance(raw, Table)
        else filter_by_period(raw, "produced_at", since, until)
    )
    fleet = registry.filter(F.col("vessel_type").isin(list(vessel_types))).select(
        "user_id", "vessel_name"
    )
    # Filter out other vessels before the first shuffle, and join the vessel names after the last one.
    fleet_reports = lookup_join(
        reports,
        fleet.select("user_id"),
        ["user_id"],
        "left_semi",
        spread_by=["produced_at"],
    )
    numbered = with_running_aggregate(
        fixes(fleet_reports, "sog"),
        ["user_id"],
        "produced_at",
        "fix_no",
        F.sum,
        F.lit(1),
    )
    return lookup_join(numbered, fleet, ["user_id"], spread_by=["produced_at"]).select(
        "user_id",
        "vessel_name",
        "fix_no",
        "produced_at",
        "latitude",
        "longitude",
        "sog",
    )


def get_vessel_tracks(
    staging: Table, vessels: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return the fixes of `vessels` with status labels. For a small set of vessels, most row groups are skipped."""
    status = status_label(F.col("navigational_status")).alias("navigational_status")
    reports = filter_by_keys(
        staging.read(since), "user_id", vessels, spread_by=["produced_at"]
    )
    return reports.filter(has_position()).select(
        "user_id", "produced_at", "latitude", "longitude", "sog", "cog", status
    )
