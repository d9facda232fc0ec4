"""Tests for querying published tables from a separate session using only SQL and the database name."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import SparkSession

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows, get_scan_metric
from wakeline.plans.warehouse import RAW, Warehouse
from wakeline.sources import catalog
from wakeline.sources.table import Table

NOON = at("2025-02-28 12:00")
ROWS = [
    report("1", at("2024-01-31 12:00")),
    report("1", NOON),
    report("2", NOON),
    report("3", NOON + minutes(1)),
]


@pytest.fixture
def reader(spark, warehouse) -> Iterator[SparkSession]:
    with warehouse.published() as database:
        session = spark.newSession()
        session.sql(f"USE {database}")
        yield session


def read_speeds(reader: SparkSession) -> list[tuple[str, float]]:
    return sorted(
        map(tuple, reader.sql("SELECT user_id, sog FROM position_reports").collect())
    )


def test_open_session_sees_appends_upserts_and_partition_drops(
    spark, warehouse, reader
):
    assert read_speeds(reader) == []
    # Each job creates its own Warehouse instance, without any catalog configuration.
    Warehouse(spark, warehouse.path).raw.append_batch(
        frame_of(spark, ROWS).repartition(4, "user_id")
    )
    snapshot_df = reader.table("position_reports")
    assert_same_rows(snapshot_df, warehouse.raw.read_partitioned())

    Warehouse(spark, warehouse.path).raw.upsert(
        frame_of(spark, [ROWS[2] | {"sog": 3.0}])
    )
    assert any(name.endswith(".parquet") for name in warehouse.raw.version().folders)
    assert read_speeds(reader) == [("1", 10), ("1", 10), ("2", 3), ("3", 10)]
    assert (
        get_scan_metric(
            reader.sql("SELECT * FROM position_reports WHERE day = '2024-01-31'"),
            "numFiles",
        )
        == 1
    )

    Warehouse(spark, warehouse.path).raw.drop([date(2024, 1, 31)])
    assert read_speeds(reader) == [("1", 10), ("2", 3), ("3", 10)]
    assert [row.sog for row in snapshot_df.select("sog").collect()] == [10] * 4
    assert (
        "knots"
        in {
            row.col_name: row.comment
            for row in reader.sql("DESCRIBE position_reports").collect()
        }["sog"]
    )


def test_reader_sees_consistent_snapshots_during_concurrent_writes(
    spark, warehouse, reader
):
    def append_reports(user_id: str) -> None:
        raw_table = Warehouse(spark, warehouse.path).raw
        for _ in range(2):
            raw_table.append(
                frame_of(spark, [row | {"user_id": user_id} for row in ROWS])
            )

    row_counts = []
    with ThreadPoolExecutor(3) as pool:
        futures = [pool.submit(append_reports, user_id) for user_id in "abc"]
        while not all(future.done() for future in futures):
            row_counts.append(len(read_speeds(reader)))
    assert not any(future.exception() for future in futures)
    assert all(count % len(ROWS) == 0 for count in row_counts) and len(
        read_speeds(reader)
    ) == 6 * len(ROWS)


def test_retry_refreshes_stale_view_after_interrupted_job(spark, warehouse, reader):
    Table(spark, warehouse.raw.path, RAW).append(frame_of(spark, ROWS), {"load": 1})
    assert read_speeds(reader) == []
    Warehouse(spark, warehouse.path).raw.append(frame_of(spark, ROWS), {"load": 1})
    assert len(read_speeds(reader)) == len(ROWS)


def test_catalog_drops_old_partitions_without_deleting_files(
    spark, warehouse, reader, monkeypatch
):
    monkeypatch.setattr(catalog, "CHANGES_KEPT_FOR_READERS", 2)
    for speed in range(4):
        warehouse.raw.replace(frame_of(spark, [ROWS[0] | {"sog": float(speed)}]))
    [backing_table] = [
        row.tableName
        for row in reader.sql("SHOW TABLES LIKE 'files_of_position_reports*'").collect()
    ]
    assert reader.sql(f"SHOW PARTITIONS {backing_table}").count() == 2 and read_speeds(
        reader
    ) == [("1", 3)]

    database = reader.catalog.currentDatabase()
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse.temporary(spark).publish(database)
    reader.sql(f"DROP DATABASE {database} CASCADE")
    warehouse.raw.append(frame_of(spark, ROWS))
    assert not spark.catalog.databaseExists(database)
    assert (
        warehouse.raw.read().count() == 5 and len(warehouse.raw.unused_folders()) == 3
    )


def test_publish_rejects_invalid_database_name(warehouse):
    with pytest.raises(ValueError):
        warehouse.publish("x; DROP TABLE y")
