"""The periodic refresh of staging and the two marts."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.clock import MINUTE, timestamp_lit, to_micros
from wakeline.plans.activity import (
    build_activity,
    recompute_hours,
    reports_in_hours,
    update_activity,
)
from wakeline.plans.last_position import (
    STATE_COLUMNS,
    build_last_positions,
    hours_to_compare,
    merge_last_positions,
    update_last_positions,
)
from wakeline.plans.staging import (
    build_staging,
    merge_versions,
    restage,
    update_staging,
)
from wakeline.plans.warehouse import MAIN_TABLES, Warehouse
from wakeline.sources.scratch import cached, materialized

logger = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    as_of: datetime,
    *,
    raw: DataFrame | None = None,
    full: bool = False,
    retry_delay: timedelta = MINUTE,
) -> None:
    """Refresh staging, then both marts in parallel. Intended to run every 15 minutes.

    Missing tables are built and existing ones upserted; `full` rebuilds all three. Each call runs one refresh,
    however many were missed. A failed stage is retried once, and each table records its last completed `as_of`,
    so rerunning after an interruption does only the remaining work. Pass `raw` if the raw history
    is stored outside the warehouse.
    """
    source = warehouse.raw if raw is None else raw
    marks = None if full else {"refreshed_as_of": to_micros(as_of)}
    refresh_staging, refresh_activity, refresh_last_positions = (
        (build_staging, build_activity, build_last_positions)
        if full
        else (update_staging, update_activity, update_last_positions)
    )
    mart_jobs = {
        "activity": partial(
            refresh_activity, warehouse.staging, warehouse.activity, as_of, marks=marks
        ),
        "last position": partial(
            refresh_last_positions,
            warehouse.staging,
            warehouse.last_position,
            marks=marks,
        ),
    }

    _with_retry(
        "staging",
        partial(refresh_staging, source, warehouse.staging, marks=marks),
        retry_delay,
    )
    with ThreadPoolExecutor(len(mart_jobs)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(_with_retry),
                name,
                job,
                retry_delay,
            )
            for name, job in mart_jobs.items()
        ]
    for future in futures:
        future.result()
    for table in (warehouse.staging, warehouse.activity, warehouse.last_position):
        table.tidy()


def ingest_arrivals(arrivals: DataFrame, warehouse: Warehouse, as_of: datetime) -> None:
    """Append newly arrived raw rows and merge them into the other three tables, however late they are.

    Each table records its last completed `as_of`, so rerunning after an interruption does only the remaining work.
    """
    marks = {"taken_in_as_of": to_micros(as_of)}
    has_positions = warehouse.last_position.exists()
    is_initial_load = not (warehouse.staging.exists() or warehouse.activity.exists())
    with cached(arrivals) as batch, ExitStack() as stack:
        warehouse.raw.append(batch, marks)
        matches, after = None, warehouse.staging
        if has_positions and not warehouse.last_position.has_reached(marks):
            before, after = stack.enter_context(_affected_reports(batch, warehouse))
            merge_last_positions(
                batch,
                warehouse.staging,
                warehouse.last_position,
                marks,
                (before, after),
            )
            matches = warehouse.staging.locate(batch, "consumed_at", among=before)
        merge_versions(batch, warehouse.staging, marks, matches)
        # Build new marts from the staged rows to avoid deduplicating the versions a second time.
        if not has_positions:
            build_last_positions(warehouse.staging, warehouse.last_position, marks)
        if is_initial_load:
            build_activity(warehouse.staging, warehouse.activity, as_of, marks)
        else:
            recompute_hours(batch, after, warehouse.activity, as_of, marks)


@contextmanager
def _affected_reports(
    arrivals: DataFrame, warehouse: Warehouse
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the staged reports for the vessel hours affected by `arrivals`, before and after the merge.

    Staging and both marts are updated from these, so they are looked up in the staging table only once.
    """
    with (
        materialized(hours_to_compare(arrivals, warehouse.last_position)) as hours,
        materialized(
            reports_in_hours(warehouse.staging, hours, name_files=True)
        ) as before,
        materialized(restage(before, arrivals, *STATE_COLUMNS)) as after,
    ):
        yield before, after


def table_summary(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Return each main table's current row count, vessel count and latest time, using plain SQL in this session."""
    statement = " UNION ALL ".join(
        f"SELECT '{layout.name}' AS table_name, count(*) AS stored_rows, count(DISTINCT user_id) AS vessels, "
        f"max({layout.time or 'last_seen_at'}) AS newest_at FROM {layout.name}"
        for layout in MAIN_TABLES
    )
    return spark.sql(statement).select(timestamp_lit(as_of).alias("refreshed_at"), "*")


def _with_retry(name: str, job: Callable[[], None], delay: timedelta) -> None:
    try:
        job()
    except Exception:
        logger.warning(
            "Refreshing %s failed; trying once more in %s", name, delay, exc_info=True
        )
        time.sleep(delay.total_seconds())
        job()


def vessel_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize the three derived tables per staged vessel, for reconciling them with one another."""
    staged = (
        warehouse.staging.read()
        .groupBy("user_id")
        .agg(F.count("*").alias("staged_reports"))
    )
    activity = (
        warehouse.activity.read()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("activity_hours"),
            F.count_if("is_complete").alias("complete_hours"),
            F.sum("messages_count").alias("activity_messages"),
        )
    )
    positions = warehouse.last_position.read().select(
        "user_id", "last_seen_at", "total_messages"
    )
    return (
        staged.join(activity, "user_id", "left")
        .fillna(0, activity.columns[1:])
        .join(positions, "user_id", "left")
    )
