"""Staging: one cleaned row per report, and the jobs that keep the staging table current."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import from_micros, timestamp_lit, lag_ms, to_micros
from wakeline.functions.codes import not_available_code, null_if_unavailable
from wakeline.functions.geo import has_position
from wakeline.operators.joins import drop_null_keys
from wakeline.operators.periods import get_max_timestamp
from wakeline.operators.versions import deduplicate_by_key
from wakeline.plans.warehouse import STAGING
from wakeline.schemas import NOT_AVAILABLE, RAW_COLUMNS, REPORT_KEY
from wakeline.sources.scratch import cached
from wakeline.sources.table import Marks, Table, produced_since

# Deduplication keeps the most recently consumed version of a report; the other columns are only tie-breakers.
VERSION_ORDER = tuple(name for name in RAW_COLUMNS if name not in REPORT_KEY)

# Maps staging columns to their raw source columns, where the names differ.
_RAW_SOURCE = {"lag_ms": "consumed_at", "utc_second": "timestamp"}


def get_latest_versions(
    raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return the latest version of each report, with its raw values unchanged.

    Tie-breakers after the last requested column can't change the result, so they are pruned. Any
    `columns` outside the raw schema break the remaining ties.
    """
    num_order_cols = max(
        (index for index, name in enumerate(VERSION_ORDER, 1) if name in columns),
        default=1,
    )
    order_by = (
        *VERSION_ORDER[:num_order_cols],
        *(name for name in columns if name not in RAW_COLUMNS),
    )
    raw = drop_null_keys(raw, REPORT_KEY)
    if len(order_by) == 1:
        return (
            raw.groupBy(*REPORT_KEY)
            .agg(F.max("consumed_at").alias("consumed_at"))
            .select(*columns)
        )
    return deduplicate_by_key(
        raw.select(*REPORT_KEY, *order_by), ("produced_at", "user_id"), order_by
    ).select(*columns)


def stage(raw: DataFrame, *columns: str) -> DataFrame:
    """Convert raw rows to staging rows: deduplicate, add the ingest lag and replace not-available codes with null.

    Pass `columns` to select only those and the key; unneeded columns are pruned from the scan and the shuffle.
    """
    columns = (*REPORT_KEY, *columns) if columns else STAGING.columns
    source_cols = dict.fromkeys(_RAW_SOURCE.get(name, name) for name in columns)
    return get_latest_versions(raw, list(source_cols)).select(
        *(_staging_column(name).alias(name) for name in columns)
    )


def fixes(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the key, position and any extra staging `columns` of the staged reports with valid coordinates."""
    return stage(raw, "latitude", "longitude", *columns).filter(has_position())


def _staging_column(name: str) -> Column:
    if name == "lag_ms":
        return lag_ms()
    return (
        null_if_unavailable(name)
        if name in NOT_AVAILABLE
        else F.col(_RAW_SOURCE.get(name, name))
    )


def unstage(staged: DataFrame) -> DataFrame:
    """Convert staging rows back to raw rows, for comparison with newly arrived versions."""
    restored_cols = {
        name: F.coalesce(name, not_available_code(name)) for name in NOT_AVAILABLE
    }
    return (
        staged.withColumns(restored_cols)
        .withColumnRenamed("utc_second", "timestamp")
        .select(*RAW_COLUMNS)
    )


def restage(staged: DataFrame, raw: DataFrame, *columns: str) -> DataFrame:
    """Combine `staged` rows with new `raw` rows and stage the result. See `stage` for `columns`."""
    return stage(unstage(staged).unionByName(raw.select(*RAW_COLUMNS)), *columns)


def build_staging(
    raw: Table | DataFrame, staging: Table, marks: Marks | None = None
) -> None:
    """Build the staging table from the full raw history, overwriting any existing data."""
    staging.replace(stage(produced_since(raw, None)), marks)


def update_staging(
    raw: Table | DataFrame,
    staging: Table,
    lookback: timedelta = timedelta(0),
    marks: Marks | None = None,
) -> None:
    """Upsert the raw rows produced at or after the staging table's high-water mark.

    This is the cheapest incremental load, but late-arriving rows older than the high-water mark are
    never staged. `lookback` reduces that loss, and `merge_arrivals` avoids it entirely.
    """
    high_water_mark = staging.high_water_mark()
    if high_water_mark is None:
        build_staging(raw, staging, marks)
        return
    with cached(stage(produced_since(raw, high_water_mark - lookback))) as updates:
        is_new = F.col("produced_at") > timestamp_lit(high_water_mark)
        # Rows up to the high-water mark are usually staged already. If so, append to avoid rewriting files.
        if (
            updates.filter(~is_new)
            .subtract(staging.read(since=high_water_mark - lookback))
            .isEmpty()
        ):
            staging.append(updates.filter(is_new), marks)
        else:
            staging.upsert(updates, marks)


def merge_versions(
    raw: DataFrame,
    staging: Table,
    marks: Marks | None = None,
    found: DataFrame | None = None,
) -> None:
    """Merge raw rows, including late and out-of-order ones, into staging, keeping each report's latest version.

    Pass `found` if you have already located these rows in the table, with their `consumed_at`.
    """
    if staging.has_reached(marks):
        return
    if staging.days():
        with cached(raw) as raw:
            found = _stored_versions(staging, raw) if found is None else found
            staging.merge(raw, restage, marks, found, matters=_may_supersede(raw))
        return
    staging.append_in_place(_build_initial_load(raw, staging), marks)


def _build_initial_load(raw: DataFrame, staging: Table) -> DataFrame:
    """Stage the initial load. It is the largest load, so deduplication and file layout share a single shuffle."""
    versions = staging.in_file_order(
        drop_null_keys(raw, REPORT_KEY).select(*RAW_COLUMNS)
    )
    latest_versions = deduplicate_by_key(versions, ("day", *REPORT_KEY), VERSION_ORDER)
    return latest_versions.select(
        *(_staging_column(name).alias(name) for name in STAGING.columns)
    )


def _may_supersede(raw: DataFrame) -> Column:
    """Return a predicate that is false for staged rows consumed before all of `raw`. Null timestamps sort first."""
    consumed_micros = F.coalesce(F.unix_micros("consumed_at"), F.lit(-(2**63)))
    return consumed_micros >= F.lit(raw.agg(F.min(consumed_micros)).collect()[0][0])


def merge_arrivals(
    raw: DataFrame, staging: Table, change_log: Table, run_no: int
) -> None:
    """Stage all rows consumed since the last run, however late, and log each insert and update under `run_no`.

    The change log acts as a write-ahead log: it is committed first and records how far the run read. A run
    interrupted before updating the staging table is recovered from that record, and reruns are idempotent.
    """
    _apply_logged_changes(raw, staging, change_log)
    if change_log.has_reached({"run": run_no}):
        return
    new_rows = _filter_consumed_between(raw, change_log.mark("consumed_until"), None)
    max_consumed_at = get_max_timestamp(new_rows, "consumed_at")
    if max_consumed_at is None:
        return
    new_rows = _filter_consumed_between(new_rows, None, to_micros(max_consumed_at))
    marks = {"consumed_until": to_micros(max_consumed_at)}

    def write_log(updates: DataFrame, existing: DataFrame) -> None:
        change_log.append_in_place(
            _build_log_entries(updates, existing, run_no), {"run": run_no} | marks
        )

    if staging.mark("consumed_until") != change_log.mark("consumed_until"):
        # Staging is ahead of this log, so not all logged rows need to be merged.
        write_log(
            stage(new_rows, "consumed_at", "sog"), _stored_versions(staging, new_rows)
        )
        _apply_logged_changes(raw, staging, change_log)
    elif staging.days():
        with cached(new_rows) as new_rows, cached(
            _stored_versions(staging, new_rows)
        ) as existing:
            write_log(stage(new_rows, "consumed_at", "sog"), existing)
            merge_versions(new_rows, staging, marks, existing)
    else:
        # Log the initial load from its written files to avoid deduplicating it twice.
        with staging.appending_in_place(
            _build_initial_load(new_rows, staging), marks
        ) as staged:
            write_log(staged, _stored_versions(staging, staged))


def _build_log_entries(
    updates: DataFrame, existing: DataFrame, run_no: int
) -> DataFrame:
    previous = existing.select(
        *REPORT_KEY, F.col("consumed_at").alias("previous_consumed_at")
    )
    entries = updates.select(*REPORT_KEY, "consumed_at", "sog").join(
        previous, list(REPORT_KEY), "left"
    )
    action = F.when(F.col("previous_consumed_at").isNull(), "insert").otherwise(
        "update"
    )
    return entries.withColumns({"run_no": F.lit(run_no), "action": action})


def _stored_versions(staging: Table, new_rows: DataFrame) -> DataFrame:
    """Locate the staged versions of `new_rows`, with their `consumed_at`. Small batches shuffle only matching rows."""
    if not staging.exists():
        return staging.read()
    return staging.locate(new_rows, "consumed_at")


def _apply_logged_changes(raw: DataFrame, staging: Table, change_log: Table) -> None:
    until = change_log.mark("consumed_until")
    if until is not None:
        merge_versions(
            _filter_consumed_between(raw, staging.mark("consumed_until"), until),
            staging,
            {"consumed_until": until},
        )


def _filter_consumed_between(
    raw: DataFrame, after: int | None, until: int | None
) -> DataFrame:
    if after is not None:
        raw = raw.filter(F.col("consumed_at") > timestamp_lit(from_micros(after)))
    return (
        raw
        if until is None
        else raw.filter(F.col("consumed_at") <= timestamp_lit(from_micros(until)))
    )
