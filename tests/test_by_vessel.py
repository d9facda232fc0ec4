"""Tests that queries on the bucketed history table match staging while avoiding shuffles and task skew."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows, get_physical_plan, get_scan_metric
from wakeline.plans import by_vessel
from wakeline.plans.activity import hourly_activity
from wakeline.plans.staging import build_staging, merge_versions
from wakeline.plans.warehouse import STAGING, Warehouse
from wakeline.session import changed_settings
from wakeline.sources.inputs import estimate_input_bytes

START = at("2025-02-27 00:00")
SHARED = "100000000"
BUCKETS = 6
ROWS = [
    report(str(vessel), START + minutes(200 * n + vessel), sog=n / 2)
    for vessel in range(60)
    for n in range(20)
]
ROWS += [
    report(SHARED, START + minutes(7 * n), sog=102.3 if n % 2 else 4.0)
    for n in range(600)
]


def build_warehouse(spark) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build_staging(frame_of(spark, ROWS), warehouse.staging)
    by_vessel.update_history(warehouse, BUCKETS)
    return warehouse


@pytest.fixture(scope="module")
def stored(spark) -> Warehouse:
    return build_warehouse(spark)


@pytest.fixture(scope="module")
def history(spark, stored) -> Iterator[DataFrame]:
    with stored.published() as database:
        yield spark.table(f"{database}.vessel_history")


def test_hourly_activity_avoids_shuffle(history, stored):
    hourly_df = by_vessel.vessel_hours(history, START)
    assert "Exchange" not in get_physical_plan(hourly_df)
    assert_same_rows(hourly_df, hourly_activity(stored.staging.read(), START))


def test_logbooks_shuffle_only_partial_aggregates_of_skewed_ids(history, stored):
    assert by_vessel.get_skewed_ids(by_vessel.update_history(stored)) == [SHARED]
    assert "Exchange" not in get_physical_plan(
        by_vessel.logbooks(history.where(F.col("user_id") != SHARED), [])
    )
    logbooks_df = by_vessel.logbooks(history, [SHARED])
    assert get_physical_plan(logbooks_df).count("Exchange") == 1
    assert_same_rows(
        logbooks_df,
        by_vessel.logbooks(stored.staging.read().withColumn("lane", F.lit("")), []),
    )


def test_odometers_shuffle_only_hourly_aggregates_of_skewed_ids(history):
    assert "Exchange" not in get_physical_plan(
        by_vessel.odometers(history.where(F.col("user_id") != SHARED), [])
    )
    odometers_df = by_vessel.odometers(history, [SHARED])
    assert get_physical_plan(odometers_df).count("Exchange") == 1
    vessel_totals = (
        odometers_df.toPandas()
        .groupby("user_id")[["fixes", "tracked_seconds", "silences"]]
        .sum()
    )
    assert vessel_totals.loc[SHARED].tolist() == [
        600,
        599 * 7 * 60,
        0,
    ] and vessel_totals.loc["17"].tolist() == [20, 0, 19]


def test_skewed_id_is_distributed_across_tasks(history):
    task_counts = (
        history.groupBy("lane", "user_id")
        .count()
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    shared_id_counts = (
        task_counts[task_counts.user_id == SHARED].groupby("task")["count"].sum()
    )
    assert (
        len(shared_id_counts) == BUCKETS
        and shared_id_counts.max() < shared_id_counts.sum() / 3
    )
    assert task_counts[task_counts.user_id != SHARED].user_id.is_unique


def test_vessel_lookup_prunes_to_one_bucket(history):
    # The plan only reports bucket pruning when it uses a bucketed scan.
    with changed_settings(
        history.sparkSession,
        {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
    ):
        vessel_df = by_vessel.vessel_reports(history, [SHARED], "17")
        assert (
            f"SelectedBucketsCount: 1 out of {BUCKETS}" in get_physical_plan(vessel_df)
            and vessel_df.count() == 20
        )
    assert (
        get_scan_metric(
            by_vessel.vessel_reports(history, [SHARED], SHARED, date(2025, 3, 1)),
            "numFiles",
        )
        == BUCKETS
    )
    assert by_vessel.vessel_reports(history, [SHARED], SHARED).count() == 600


def test_partition_size_estimate_matches_for_catalog_and_file_reads(history, stored):
    day = date(2025, 2, 28)
    file_scan_bytes = estimate_input_bytes(
        by_vessel.update_history(stored).read_days([day]).groupBy("lane").count()
    )
    assert (
        estimate_input_bytes(history.where(F.col("day") == day)) == file_scan_bytes > 0
    )


def test_incremental_update_handles_corrections_expiry_and_newly_skewed_ids(spark):
    warehouse = Warehouse(spark, build_warehouse(spark).path)
    unchanged_files = (
        by_vessel.update_history(warehouse).read_days([date(2025, 2, 28)]).inputFiles()
    )
    hot_key_rows = [
        report("5", at("2025-03-01 00:00") + minutes(n + 0.5)) for n in range(900)
    ]
    correction = ROWS[19] | {"consumed_at": at("2025-03-03"), "sog": 1.0}
    merge_versions(frame_of(spark, [*hot_key_rows, correction]), warehouse.staging)
    warehouse.staging.drop([date(2025, 2, 27)])

    table = by_vessel.update_history(warehouse, buckets=99)
    assert table.layout.buckets == BUCKETS and set(unchanged_files) < set(
        table.read().inputFiles()
    )
    assert_same_rows(table.read().select(STAGING.columns), warehouse.staging.read())
    skewed_ids = by_vessel.get_skewed_ids(table)
    assert sorted(skewed_ids) == [SHARED, "5"]
    with warehouse.published() as database:
        expected_df = by_vessel.logbooks(
            warehouse.staging.read().withColumn("lane", F.lit("")), []
        )
        assert_same_rows(
            by_vessel.logbooks(spark.table(f"{database}.vessel_history"), skewed_ids),
            expected_df,
        )
