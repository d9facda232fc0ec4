"""Tests that streaming results are unaffected by micro-batch boundaries or retries of failed batches."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import make_arrow_table, at, minutes, report
from wakeline.catalogue import QUERIES
from wakeline.ingest.topic import start_ingest
from wakeline.plans.history import with_month
from wakeline.plans.warehouse import Warehouse
from wakeline.quality import monitor
from wakeline.schemas import RAW_SCHEMA
from wakeline.sources.inputs import read_input
from wakeline.sources.streams import file_stream, replay, await_queries
from wakeline.sources.table import Layout, Table
from wakeline.streaming import alerts, coverage, tables

DELIVERIES = 4


class StreamingJob(NamedTuple):
    source: str
    start: Callable
    result: Callable[[Warehouse], DataFrame]


def make_jobs(zones_df: DataFrame) -> dict[str, StreamingJob]:
    def make_reader(layout: Layout) -> Callable[[Warehouse], DataFrame]:
        return lambda warehouse: warehouse.table(layout).read()

    def start_topic_ingest(stream_df, warehouse, checkpoint):
        return start_ingest(
            stream_df, warehouse.raw, warehouse.topic_quarantine, checkpoint
        )

    def start_zone_alerts(stream_df, warehouse, checkpoint):
        return alerts.start_zone_alerts(stream_df, zones_df, warehouse, checkpoint)

    raw, topic = "position_reports", "topic_records"
    return {
        "topic_ingest": StreamingJob(
            topic, start_topic_ingest, lambda warehouse: with_month(warehouse.raw)
        ),
        "stream_staging_upsert": StreamingJob(
            topic, tables.start_staging, lambda warehouse: warehouse.staging.read()
        ),
        "stream_hourly_activity": StreamingJob(
            raw,
            tables.start_activity,
            lambda warehouse: warehouse.activity.read().drop("is_complete"),
        ),
        "stream_closed_hours": StreamingJob(
            raw, tables.start_closed_hours, make_reader(tables.CLOSED_HOURS)
        ),
        "stream_last_position": StreamingJob(
            raw, tables.start_positions, make_reader(tables.LIVE_POSITIONS)
        ),
        "stream_sliding_traffic": StreamingJob(
            raw, coverage.start_sliding_traffic, make_reader(coverage.SLIDING_TRAFFIC)
        ),
        "stream_vessel_sessions": StreamingJob(
            raw, coverage.start_sessions, coverage.read_sessions
        ),
        "stream_zone_alerts": StreamingJob(
            topic, start_zone_alerts, make_reader(alerts.ZONE_ALERTS)
        ),
        "stream_status_changes": StreamingJob(
            raw, alerts.start_status_changes, make_reader(alerts.STATUS_CHANGES)
        ),
        "stream_close_approaches": StreamingJob(
            raw, alerts.start_close_approaches, make_reader(alerts.CLOSE_APPROACHES)
        ),
        "stream_ingest_tests": StreamingJob(
            topic, monitor.start_tested_ingest, monitor.hourly_results
        ),
    }


JOB_NAMES = ["topic_ingest", *(name for name in QUERIES if name.startswith("stream_"))]


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after a given number of table commits, before Spark can commit the micro-batch."""

    def __init__(self, spark, path, changes: int):
        super().__init__(spark, path)
        self.changes_left = changes

    def table(self, layout: Layout) -> Table:
        table = super().table(layout)

        def publish_and_crash(*args, **kwargs) -> None:
            Table._publish(table, *args, **kwargs)
            self.changes_left -= 1
            if not self.changes_left:
                raise OSError("made to fail")

        table._publish = publish_and_crash
        return table


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> Iterator[dict[str, Future]]:
    def run_job(job: StreamingJob) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        crash_schedule = iter((None, 1, 2, None))
        error_messages = []

        def start_with_fault_injection(stream_df: DataFrame, checkpoint: str):
            if commits := next(crash_schedule):
                try:
                    await_queries(
                        job.start(
                            stream_df,
                            CrashingWarehouse(spark, warehouse.path, commits),
                            checkpoint,
                        )
                    )
                except StreamingQueryException as error:
                    error_messages.append(str(error))
            return job.start(stream_df, Warehouse(spark, warehouse.path), checkpoint)

        replay(
            read_input(spark, odd_dir, job.source),
            start_with_fault_injection,
            deliveries=DELIVERIES,
        )
        assert error_messages and all(
            "made to fail" in message for message in error_messages
        )
        return job.result(warehouse)

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, job)
            for name, job in make_jobs(read_input(spark, odd_dir, "sea_zones")).items()
        }


def test_retried_batch_of_duplicates_is_not_double_counted(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint = warehouse.checkpoint("sessions")
    landing_dir.mkdir()
    early_report = report("1", at("2025-02-28 10:00"))
    future_report = report("2", at("2025-02-28 12:00"), early_report["consumed_at"])

    def run_sessions(target: Warehouse) -> None:
        await_queries(
            coverage.start_sessions(
                file_stream(spark, landing_dir, RAW_SCHEMA), target, checkpoint
            )
        )

    pq.write_table(
        make_arrow_table([early_report, future_report], RAW_SCHEMA),
        landing_dir / "0.parquet",
    )
    run_sessions(warehouse)
    # The second duplicate advances the watermark enough to evict the first report from the deduplication state.
    duplicates = [
        row | {"consumed_at": row["produced_at"] + minutes(5)}
        for row in (early_report, future_report)
    ]
    pq.write_table(make_arrow_table(duplicates, RAW_SCHEMA), landing_dir / "1.parquet")
    with pytest.raises(StreamingQueryException):
        run_sessions(CrashingWarehouse(spark, warehouse.path, changes=1))
    run_sessions(warehouse)
    assert [row.reports for row in coverage.read_sessions(warehouse).collect()] == [
        1,
        1,
    ]
