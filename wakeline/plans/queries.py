"""Predefined warehouse queries. Each takes a Spark session and the directory of input tables.

They run their job end to end in a temporary warehouse and read the result back from its tables.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import defaults
from wakeline.functions.clock import timestamp_lit
from wakeline.functions.routines import Routine
from wakeline.plans import (
    activity,
    by_vessel,
    dashboard,
    history,
    last_position,
    overview,
    staging,
)
from wakeline.plans.models import Model, run_models
from wakeline.plans.refresh import (
    refresh,
    table_summary,
    ingest_arrivals,
    vessel_summary,
)
from wakeline.plans.snapshots import OPEN_VALID_TO
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import DISTRESS_STATUSES
from wakeline.session import clone_session
from wakeline.sources.inputs import read_input, read_raw
from wakeline.sources.scratch import cached, materialize
from wakeline.sources.table import Table


def _simulate_runs(
    raw: DataFrame, run_times: Sequence[datetime] = defaults.REFRESH_TIMES
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each run's time and the raw rows ingested by then. The last run gets all rows."""
    for as_of in run_times[:-1]:
        yield as_of, raw.filter(F.col("consumed_at") <= timestamp_lit(as_of))
    yield run_times[-1], raw


def _build_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(read_raw(spark, data_dir))
    return warehouse


def _build_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    staging.build_staging(read_raw(spark, data_dir), warehouse.staging)
    return warehouse


def _stored_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Warehouse.temporary(spark).last_position
    last_position.build_last_positions(
        staging.stage(read_raw(spark, data_dir), *last_position.STATE_COLUMNS), table
    )
    return table.read()


def _run_on_bucketed_history(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    warehouse = _build_staged_warehouse(spark, data_dir)
    skewed_ids = by_vessel.get_skewed_ids(by_vessel.update_history(warehouse))
    with warehouse.published() as database:
        return materialize(job(spark.table(f"{database}.{by_vessel.NAME}"), skewed_ids))


def _run_retention(
    table: Table, job: Callable[[Table, datetime], None], as_of: datetime
) -> DataFrame:
    before = materialize(history.month_sizes(table))
    job(table, as_of)
    return history.retention_report(before, history.month_sizes(table))


def clustered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history partitioned by month and sorted by vessel and time; return its catalogue."""
    return history.catalogue(_build_raw_warehouse(spark, data_dir).raw)


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored history to the latest version of each report; return the table."""
    raw = _build_raw_warehouse(spark, data_dir).raw
    history.compact(raw)
    return history.with_month(raw)


def raw_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RETENTION_AS_OF
) -> DataFrame:
    """Expire raw rows on the day they turn one year old; return monthly row counts before and after."""
    return _run_retention(
        _build_raw_warehouse(spark, data_dir).raw, history.expire_raw, as_of
    )


def fleet_track_extract(
    spark: SparkSession,
    data_dir: str,
    vessel_types: Sequence[str] = ("cargo", "tanker"),
    since: datetime = defaults.EXTRACT_FROM,
    until: datetime = defaults.EXTRACT_UNTIL,
) -> DataFrame:
    """Return the numbered position fixes for the given vessel types and time range."""
    registry = read_input(spark, data_dir, "vessel_registry")
    return history.fleet_tracks(
        read_raw(spark, data_dir), registry, vessel_types, since, until
    )


def staging_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from all raw history; return it."""
    return _build_staged_warehouse(spark, data_dir).staging.read()


def staging_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update staging incrementally from its high-water mark over three runs; return the table."""
    table = Warehouse.temporary(spark).staging
    for _, ingested in _simulate_runs(read_raw(spark, data_dir)):
        staging.update_staging(ingested, table)
    return table.read()


def staging_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows into staging by arrival time over three runs; return the change log."""
    warehouse = Warehouse.temporary(spark)
    for run_no, (_, ingested) in enumerate(
        _simulate_runs(read_raw(spark, data_dir)), 1
    ):
        staging.merge_arrivals(
            ingested, warehouse.staging, warehouse.staging_log, run_no
        )
    return warehouse.staging_log.read()


def staging_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RETENTION_AS_OF
) -> DataFrame:
    """Expire staged reports exactly a year after they were produced; return monthly row counts before and after."""
    return _run_retention(
        _build_staged_warehouse(spark, data_dir).staging, history.expire_staging, as_of
    )


def activity_full_build(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Build the hourly activity table from the staging table; return it."""
    warehouse = _build_staged_warehouse(spark, data_dir)
    activity.build_activity(warehouse.staging, warehouse.activity, as_of)
    return warehouse.activity.read()


def activity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly activity incrementally over three runs with an outage between them; return the table."""
    table = Warehouse.temporary(spark).activity
    for as_of, ingested in _simulate_runs(
        read_raw(spark, data_dir), defaults.REFRESH_TIMES_WITH_OUTAGE
    ):
        activity.update_activity(staging.stage(ingested, "sog"), table, as_of)
    return table.read()


def activity_backfill(
    spark: SparkSession, data_dir: str, built_at: datetime = defaults.ACTIVITY_BUILT_AT
) -> DataFrame:
    """Backfill an activity table with the rows that arrived after it was built; return the backfilled hours."""
    raw = read_raw(spark, data_dir)
    table = Warehouse.temporary(spark).activity
    is_late = F.col("consumed_at") > timestamp_lit(built_at)
    activity.build_activity(staging.stage(raw.filter(~is_late), "sog"), table, built_at)
    backfilled = activity.backfill_activity(
        raw.filter(is_late), raw, table, defaults.AS_OF, is_raw=True
    )
    return backfilled.drop("is_complete")


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by day and month, per vessel and for the whole fleet."""
    return activity.rollup(staging.stage(read_raw(spark, data_dir), "sog"))


def last_position_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last position table from the staging table; return it."""
    warehouse = _build_staged_warehouse(spark, data_dir)
    last_position.build_last_positions(warehouse.staging, warehouse.last_position)
    return warehouse.last_position.read()


def last_position_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update last positions incrementally from the table's high-water mark over three runs; return the table."""
    table = Warehouse.temporary(spark).last_position
    for _, ingested in _simulate_runs(read_raw(spark, data_dir)):
        last_position.update_last_positions(
            staging.stage(ingested, *last_position.STATE_COLUMNS), table
        )
    return table.read()


def last_position_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update last positions with running totals over three runs; return the table."""
    table = Warehouse.temporary(spark).last_position
    for _, ingested in _simulate_runs(read_raw(spark, data_dir)):
        last_position.accumulate_last_positions(ingested, table)
    return table.read()


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes, 15 minutes apart; return a per-vessel summary of the resulting tables."""
    warehouse = Warehouse.temporary(spark)
    for as_of, ingested in _simulate_runs(read_raw(spark, data_dir)):
        refresh(warehouse, as_of, raw=ingested)
    return vessel_summary(warehouse)


def published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four tables twice; return their summaries, queried by name from a second open session each time."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reader_session = clone_session(spark)
    first_run = defaults.REFRESH_TIMES[0]
    last_run = defaults.AS_OF
    in_first_batch = F.col("consumed_at") <= timestamp_lit(first_run)
    summaries = []
    with warehouse.published() as database:
        reader_session.sql(f"USE {database}")
        for as_of, arrivals in (
            (first_run, raw.filter(in_first_batch)),
            (last_run, raw.filter(~in_first_batch)),
        ):
            ingest_arrivals(arrivals, warehouse, as_of)
            summaries.append(materialize(table_summary(reader_session, as_of)))
    return reduce(DataFrame.union, summaries)


def vessel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vessel's last known position and motion from the last position table."""
    return dashboard.map_markers(_stored_last_positions(spark, data_dir))


def status_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Count the vessels that reported in the past hour by status, using the last position table."""
    return dashboard.status_chart(_stored_last_positions(spark, data_dir), as_of)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status chart as of every successful refresh."""
    staged = staging.stage(read_raw(spark, data_dir), "navigational_status")
    return dashboard.status_chart_history(
        staged, read_input(spark, data_dir, "refresh_runs")
    )


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 raw rows with the columns used by the map."""
    return dashboard.get_latest_raw_rows(read_raw(spark, data_dir))


def vessel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, register its SQL views, and run a model that summarizes each vessel's past day."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, defaults.AS_OF, raw=raw)
    warehouse.register_views(raw)
    return overview.vessel_day(spark, defaults.OVERVIEW_DAY)


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL model of each vessel's daily time and distance by status; return its table."""
    model = Model.load("fleet_utilisation")
    raw = read_raw(spark, data_dir)
    [table] = run_models(Warehouse.temporary(spark), [model], defaults.AS_OF, raw=raw)
    return table.read()


def hourly_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the incremental SQL model of vessels per hour and status over three runs; return its table."""
    model = Model.load("hourly_statuses")
    warehouse = Warehouse.temporary(spark)
    for as_of, ingested in _simulate_runs(read_raw(spark, data_dir)):
        [table] = run_models(warehouse, [model], as_of, raw=ingested)
    return table.read()


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SQL model of exact hourly traffic per sea area over three runs, recomputing only changed days."""
    model = Model.load("area_traffic")
    warehouse = Warehouse.temporary(spark)
    is_new = F.lit(True)
    for as_of, ingested in _simulate_runs(read_raw(spark, data_dir)):
        warehouse.raw.append(ingested.filter(is_new))
        [table] = run_models(warehouse, [model], as_of)
        is_new = F.col("consumed_at") > timestamp_lit(as_of)
    return table.read()


def vessel_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each vessel's map state over three runs; current rows have a null `valid_to`."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.define(Routine.load("motion_class"))
    is_new = F.lit(True)
    for as_of, ingested in _simulate_runs(raw):
        with cached(ingested.filter(is_new)) as arrivals:
            last_position.merge_last_positions(
                arrivals, warehouse.staging, warehouse.last_position
            )
            staging.merge_versions(arrivals, warehouse.staging)
        [table] = run_models(
            warehouse, [Model.load("vessel_states")], as_of, raw=ingested
        )
        is_new = F.col("consumed_at") > timestamp_lit(as_of)
    return table.read().withColumn(
        "valid_to", F.nullif("valid_to", timestamp_lit(OPEN_VALID_TO))
    )


def vessel_logbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the staged reports by vessel; aggregate each vessel's full history without shuffling the reports."""
    return _run_on_bucketed_history(spark, data_dir, by_vessel.logbooks)


def vessel_odometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's daily and cumulative distance from the bucketed history, without shuffling the fixes."""
    return _run_on_bucketed_history(spark, data_dir, by_vessel.odometers)


def distress_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full tracks of the vessels that have ever reported distress."""
    table = _build_staged_warehouse(spark, data_dir).staging
    return history.get_vessel_tracks(
        table,
        table.read().filter(F.col("navigational_status").isin(*DISTRESS_STATUSES)),
    )
