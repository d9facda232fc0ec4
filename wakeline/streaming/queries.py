"""Predefined streaming queries. Each takes a SparkSession and the input data directory.

Order-sensitive jobs replay their input table in arrival order and are stopped and resumed during the replay.
The others stream the table's files directly. Each query returns its job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.dashboard import map_markers
from wakeline.plans.warehouse import Warehouse
from wakeline.quality import monitor
from wakeline.sources.inputs import read_input, read_raw
from wakeline.sources.streams import input_stream, replay, await_queries
from wakeline.streaming import alerts, coverage, live_map, tables

_EVENT_TIME_COLUMNS = ("user_id", "produced_at", "consumed_at")


def _replay_history(
    history_df: DataFrame, start: Callable[[DataFrame, Warehouse, str], StreamingQuery]
) -> Warehouse:
    warehouse = Warehouse.temporary(history_df.sparkSession)
    replay(history_df, lambda stream, checkpoint: start(stream, warehouse, checkpoint))
    return warehouse


def _run_stream(
    stream: DataFrame, start: Callable[[DataFrame, Warehouse, str], StreamingQuery]
) -> Warehouse:
    warehouse = Warehouse.temporary(stream.sparkSession)
    await_queries(start(stream, warehouse, warehouse.checkpoint("stream")))
    return warehouse


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic records directly into the staging table and return it."""
    return _run_stream(
        input_stream(spark, data_dir, "topic_records"), tables.start_staging
    ).staging.read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity, applying corrections regardless of how late they arrive."""
    raw = input_stream(spark, data_dir, "position_reports")
    return _run_stream(raw, tables.start_activity).activity.read().drop("is_complete")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity, writing each hour once after the watermark passes it."""
    return (
        _replay_history(read_raw(spark, data_dir), tables.start_closed_hours)
        .table(tables.CLOSED_HOURS)
        .read()
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's last known position and motion for a live map."""
    raw = input_stream(spark, data_dir, "position_reports")
    return _run_stream(raw, tables.start_positions).table(tables.LIVE_POSITIONS).read()


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel traffic per sea area over a one-hour window that slides every 15 minutes."""
    warehouse = _replay_history(
        read_raw(spark, data_dir).select(*_EVENT_TIME_COLUMNS, "latitude", "longitude"),
        coverage.start_sliding_traffic,
    )
    return warehouse.table(coverage.SLIDING_TRAFFIC).read()


def stream_vessel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions showing when each vessel entered and left coverage."""
    return coverage.read_sessions(
        _replay_history(
            read_raw(spark, data_dir).select(*_EVENT_TIME_COLUMNS),
            coverage.start_sessions,
        )
    )


def stream_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hour for each vessel whose topic records place it inside a protected area."""
    zones_df = read_input(spark, data_dir, "sea_zones")
    warehouse = _run_stream(
        input_stream(spark, data_dir, "topic_records"),
        lambda records, *args: alerts.start_zone_alerts(records, zones_df, *args),
    )
    return warehouse.table(alerts.ZONE_ALERTS).read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for every change of navigational status."""
    warehouse = _replay_history(
        read_raw(spark, data_dir).select(*_EVENT_TIME_COLUMNS, "navigational_status"),
        alerts.start_status_changes,
    )
    return warehouse.table(alerts.STATUS_CHANGES).read()


def stream_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each pair of moving vessels that report nearby positions at nearly the same time."""
    history_df = read_raw(spark, data_dir).select(
        *_EVENT_TIME_COLUMNS, "latitude", "longitude", "sog"
    )
    return (
        _replay_history(history_df, alerts.start_close_approaches)
        .table(alerts.CLOSE_APPROACHES)
        .read()
    )


def stream_ingest_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 data quality tests during topic ingestion and return hourly counts of failed and stored records."""
    records = input_stream(spark, data_dir, "topic_records")
    return monitor.hourly_results(_run_stream(records, monitor.start_tested_ingest))


def live_vessel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers read directly from the vessel tracking query's state store."""
    checkpoint = Warehouse.temporary(spark).checkpoint("live-map")
    await_queries(
        live_map.start_live_map(
            input_stream(spark, data_dir, "position_reports"), checkpoint
        )
    )
    return map_markers(
        live_map.read_positions(spark, checkpoint), "last_seen_at", "rows_received"
    )
