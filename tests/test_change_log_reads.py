"""Tests that the change log and the staging table are written from shared reads."""

import pytest

from tests.builders import frame_of, minutes, report
from tests.compare import assert_same_rows
from tests.test_first_load import capture_write_plans
from tests.test_intake_reads import capture_searches
from tests.test_merge_cost import LATE, START, STORED
from wakeline.plans.staging import build_staging, merge_arrivals, stage
from wakeline.plans.warehouse import STAGING_LOG, Warehouse
from wakeline.sources.table import Table

FIRST, SECOND, THIRD = (START + minutes(offset) for offset in (1, 2, 3))


def run(spark, warehouse, rows: list[dict], run_no: int) -> None:
    merge_arrivals(
        frame_of(spark, rows), warehouse.staging, warehouse.staging_log, run_no
    )


def read_change_log(change_log: Table) -> list[tuple]:
    rows = (
        change_log.read()
        .drop("produced_at")
        .orderBy("run_no", "user_id")
        .toArrow()
        .to_pylist()
    )
    return [tuple(row.values()) for row in rows]


def test_initial_load_is_logged_without_shuffle(spark, warehouse, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    run(spark, warehouse, STORED, 1)
    assert (
        "Exchange" not in plans["staging_log"] and "Window" not in plans["staging_log"]
    )
    assert warehouse.staging_log.read().count() == len(STORED)


def test_incremental_run_shares_one_staging_lookup_for_log_and_merge(
    spark, warehouse, monkeypatch
):
    run(spark, warehouse, STORED, 1)
    lookups = capture_searches(monkeypatch, warehouse.staging)
    run(spark, warehouse, STORED + LATE, 2)
    assert len(lookups) == 1
    assert_same_rows(warehouse.staging.read(), stage(frame_of(spark, STORED + LATE)))


@pytest.mark.parametrize("stopped", ["staging_log", "staging"])
def test_initial_load_recovers_from_commit_failure_on_either_table(
    spark, warehouse, monkeypatch, stopped
):
    rows = [report("1", START, FIRST)]
    monkeypatch.setattr(getattr(warehouse, stopped), "_publish", None)
    with pytest.raises(TypeError):
        run(spark, warehouse, rows, 1)
    reopened_warehouse = Warehouse(spark, warehouse.path)
    assert not reopened_warehouse.staging.exists()
    for _ in range(2):
        run(spark, reopened_warehouse, rows, 1)
    assert read_change_log(reopened_warehouse.staging_log) == [
        (1, "1", "insert", FIRST, None, 10.0)
    ]
    assert_same_rows(reopened_warehouse.staging.read(), stage(frame_of(spark, rows)))


def test_change_log_skips_null_keys_duplicates_and_empty_runs(spark, warehouse):
    # Synthetic dirty data: missing keys, timestamps and speeds, duplicates, and a tie on consumed_at.
    invalid_rows = [
        report("1", START, START) | {name: None}
        for name in ("user_id", "produced_at", "consumed_at")
    ]
    first_batch = invalid_rows + 2 * [
        report("1", START, FIRST, sog=102.3),
        report("2", START, FIRST, sog=None),
    ]
    second_batch = (
        first_batch
        + [report("1", START, SECOND, sog=sog) for sog in (4.0, 3.0, 4.0)]
        + [report(None, START, SECOND)]
    )
    for run_no, rows in enumerate(
        ([], invalid_rows, first_batch, second_batch, second_batch), 1
    ):
        run(spark, warehouse, rows, run_no)
    assert read_change_log(warehouse.staging_log) == [
        (3, "1", "insert", FIRST, None, None),
        (3, "2", "insert", FIRST, None, None),
        (4, "1", "update", SECOND, FIRST, 4.0),
    ]
    assert_same_rows(warehouse.staging.read(), stage(frame_of(spark, second_batch)))


def test_merge_preserves_newer_version_staged_by_another_job(spark, warehouse):
    newer_df = frame_of(spark, [report("1", START, THIRD, sog=3.0)])
    build_staging(newer_df, warehouse.staging)
    run(spark, warehouse, [report("1", START, FIRST)], 1)
    assert read_change_log(warehouse.staging_log) == [
        (1, "1", "update", FIRST, THIRD, 10.0)
    ]
    assert_same_rows(warehouse.staging.read(), stage(newer_df))


def test_merge_with_new_change_log_respects_existing_staging_watermark(
    spark, warehouse, tmp_path
):
    run(spark, warehouse, [report("1", START, SECOND)], 1)
    change_log = Table(spark, tmp_path / "log", STAGING_LOG)
    merge_arrivals(
        frame_of(spark, [report("2", START, FIRST), report("3", START, THIRD)]),
        warehouse.staging,
        change_log,
        1,
    )
    assert [entry[1:3] for entry in read_change_log(change_log)] == [
        ("2", "insert"),
        ("3", "insert"),
    ]
    assert sorted(row.user_id for row in warehouse.staging.read().collect()) == [
        "1",
        "3",
    ]
