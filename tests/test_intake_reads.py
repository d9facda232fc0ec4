"""Test that an incremental ingest does one staging lookup and a merge scans the files it rewrites once."""

import re

import pytest

from tests.builders import frame_of, minutes, report
from tests.compare import assert_same_rows
from tests.test_first_load import capture_write_plans
from tests.test_merge_cost import LATE, START, STORED
from wakeline.plans.activity import hourly_activity
from wakeline.plans.last_position import last_positions
from wakeline.plans.refresh import ingest_arrivals
from wakeline.plans.staging import build_staging, merge_versions, stage
from wakeline.sources.table import Table

AS_OF = START + minutes(120)
CORRECTION, NEWCOMER = LATE

# Synthetic edge cases: a null key, timestamp and speed, a duplicate, a tie, and versions older than the staged ones.
EDGE_CASE_ROWS = [
    CORRECTION,
    CORRECTION,
    NEWCOMER | {"sog": None},
    NEWCOMER | {"user_id": None},
    STORED[130] | {"sog": 11.0},
    STORED[131] | {"sog": 9.0},
    STORED[190] | {"consumed_at": START, "sog": 12.0},
    STORED[250] | {"consumed_at": None, "sog": 13.0},
]


def capture_searches(monkeypatch, table: Table) -> list:
    """Capture the periods requested by each subsequent lookup on the table."""
    lookups = []
    original_folders_during = table._folders_during
    monkeypatch.setattr(
        table,
        "_folders_during",
        lambda periods: lookups.append(periods) or original_folders_during(periods),
    )
    return lookups


def count_full_row_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^]]*utc_second", plan))


def test_incremental_ingest_shares_one_staging_lookup_across_three_tables(
    spark, warehouse, monkeypatch
):
    ingest_arrivals(frame_of(spark, STORED), warehouse, AS_OF)
    lookups = capture_searches(monkeypatch, warehouse.staging)
    plans = capture_write_plans(monkeypatch)
    ingest_arrivals(frame_of(spark, LATE), warehouse, AS_OF + minutes(15))
    assert len(lookups) == 1
    assert count_full_row_scans(plans["stg_position_reports"]) == 1


@pytest.mark.parametrize(
    "job", [merge_versions, lambda raw_df, table: table.upsert(stage(raw_df))]
)
def test_merge_skips_fetching_rows_known_to_be_superseded(
    spark, warehouse, monkeypatch, job
):
    build_staging(frame_of(spark, STORED), warehouse.staging)
    plans = capture_write_plans(monkeypatch)
    job(frame_of(spark, LATE), warehouse.staging)
    assert count_full_row_scans(plans["stg_position_reports"]) == 1
    assert_same_rows(warehouse.staging.read(), stage(frame_of(spark, STORED + LATE)))


@pytest.mark.parametrize(
    "staged_at, arrived_at",
    [(START, None), (None, START), (None, None), (START, START), (AS_OF, START)],
)
def test_merge_keeps_staged_version_when_it_takes_precedence(
    spark, warehouse, staged_at, arrived_at
):
    staged = [report("1", START, sog=5.0) | {"consumed_at": staged_at}]
    incoming = [report("1", START, sog=4.0) | {"consumed_at": arrived_at}, NEWCOMER]
    build_staging(frame_of(spark, staged), warehouse.staging)
    merge_versions(frame_of(spark, incoming), warehouse.staging)
    assert_same_rows(
        warehouse.staging.read(), stage(frame_of(spark, staged + incoming))
    )


def assert_equal_to_full_builds(warehouse, raw_df):
    assert_same_rows(warehouse.raw.read(), raw_df)
    assert_same_rows(warehouse.staging.read(), stage(raw_df))
    assert_same_rows(warehouse.activity.read(), hourly_activity(stage(raw_df), AS_OF))
    assert_same_rows(warehouse.last_position.read(), last_positions(stage(raw_df)))


@pytest.mark.parametrize(
    "first, later", [(STORED, EDGE_CASE_ROWS), (STORED, []), ([], EDGE_CASE_ROWS)]
)
def test_ingest_of_edge_case_and_empty_batches_matches_full_builds(
    spark, warehouse, first, later
):
    for run, rows in enumerate((first, later)):
        ingest_arrivals(frame_of(spark, rows), warehouse, AS_OF + minutes(run))
    assert_equal_to_full_builds(warehouse, frame_of(spark, first + later))


def test_ingest_above_broadcast_limit_matches_full_builds(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("wakeline.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    for run, rows in enumerate((STORED, LATE)):
        ingest_arrivals(frame_of(spark, rows), warehouse, AS_OF + minutes(run))
    assert_equal_to_full_builds(warehouse, frame_of(spark, STORED + LATE))


def test_retry_completes_ingest_that_failed_after_writing_last_positions(
    spark, warehouse, monkeypatch
):
    ingest_arrivals(frame_of(spark, STORED), warehouse, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.staging, "merge", None)
        ingest_arrivals(frame_of(spark, LATE), warehouse, AS_OF + minutes(1))
    ingest_arrivals(frame_of(spark, LATE), warehouse, AS_OF + minutes(1))
    assert_equal_to_full_builds(warehouse, frame_of(spark, STORED + LATE))
