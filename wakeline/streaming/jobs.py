"""Registry of streaming jobs by name. Every job consumes topic records."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.ingest.topic import decode_records, get_valid_rows
from wakeline.plans.warehouse import Warehouse
from wakeline.streaming import alerts, coverage, live_map, tables

_RAW_STREAM_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "activity": tables.start_activity,
    "closed-hours": tables.start_closed_hours,
    "positions": tables.start_positions,
    "traffic": coverage.start_sliding_traffic,
    "sessions": coverage.start_sessions,
    "status-changes": alerts.start_status_changes,
    "close-approaches": alerts.start_close_approaches,
}
JOB_NAMES = ("staging", *_RAW_STREAM_JOBS, "zone-alerts", "live-map")

# Output tables that the jobs write in addition to the warehouse's main tables.
RESULT_TABLES = (
    tables.CLOSED_HOURS,
    tables.LIVE_POSITIONS,
    coverage.SLIDING_TRAFFIC,
    coverage.SESSIONS,
    alerts.STATUS_CHANGES,
    alerts.CLOSE_APPROACHES,
    alerts.ZONE_ALERTS,
)


def start_job(
    name: str,
    records_df: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    zones_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a job on a stream of topic records. It resumes from its own checkpoint in the warehouse."""
    checkpoint = warehouse.checkpoint(name)
    if name == "staging":
        return tables.start_staging(records_df, warehouse, checkpoint, every)
    if name == "live-map":
        return live_map.start_live_map(
            get_valid_rows(decode_records(records_df)), checkpoint, every
        )
    if name == "zone-alerts":
        if zones_df is None:
            raise ValueError("The zone-alerts job needs the zones to watch")
        return alerts.start_zone_alerts(
            records_df, zones_df, warehouse, checkpoint, every
        )
    return _RAW_STREAM_JOBS[name](
        get_valid_rows(decode_records(records_df)), warehouse, checkpoint, every
    )
