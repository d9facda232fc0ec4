"""Tests for staging, marts and table maintenance, using datasets small enough to verify by hand."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import NO_READINGS, at, frame_of, minutes, report
from tests.compare import assert_same_rows
from wakeline.functions.clock import timestamp_lit
from wakeline.plans import activity, dashboard, history, last_position, staging
from wakeline.plans.refresh import refresh, ingest_arrivals
from wakeline.plans.warehouse import Warehouse
from wakeline.quality import checks
from wakeline.schemas import INPUT_SCHEMAS
from wakeline.sources.table import Table

AS_OF = at("2024-02-01 00:30")
NO_DELAY = timedelta(0)
ROWS = [
    report("1", at("2024-01-31 23:10:00.000900"), at("2024-01-31 23:10:00.001100")),
    report("1", at("2024-01-31 23:50"), at("2024-01-31 23:50:00.2"), sog=12.0),
    report(
        "1",
        at("2024-01-31 23:50"),
        at("2024-01-31 23:50:05"),
        sog=14.0,
        cog=92.0,
        true_heading=92,
    ),
    report(
        "1",
        at("2024-02-01 00:00"),
        latitude=41.02,
        navigational_status=5,
        **NO_READINGS,
    ),
    report(
        "2",
        at("2024-01-31 23:30"),
        at("2024-01-31 23:29:59.9"),
        navigational_status=9,
        **NO_READINGS,
    ),
    report(
        "3",
        at("2024-02-01 00:20"),
        latitude=91.0,
        longitude=181.0,
        sog=0.0,
        navigational_status=15,
    ),
    report(
        "4",
        at("2024-01-31 23:29:59.999999"),
        at("2024-01-31 23:30"),
        sog=0.5,
        navigational_status=1,
    ),
]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]


def fail_once(monkeypatch, table: Table, method_name: str) -> None:
    """Patch a table method to fail on its next call only."""

    def fail(*_):
        monkeypatch.delattr(table, method_name)
        raise OSError("made to fail")

    monkeypatch.setattr(table, method_name, fail, raising=False)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    warehouse.raw.append(frame_of(spark, ROWS))
    refresh(warehouse, AS_OF)
    return warehouse


def test_staging_keeps_latest_version_and_counts_lag_in_millisecond_boundaries(built):
    assert collect_sorted(
        built.staging.read(), "user_id", "lag_ms", "sog", "rate_of_turn"
    ) == [
        ("1", 1, 10.0, 0),
        ("1", 300, None, None),
        ("1", 5000, 14.0, 0),
        ("2", -100, None, None),
        ("3", 300, 0.0, 0),
        ("4", 1, 0.5, 0),
    ]


def test_activity_includes_null_speeds_in_count_but_not_average(built):
    assert collect_sorted(
        built.activity.read(),
        "user_id",
        "is_complete",
        "messages_count",
        "avg_speed",
        "max_speed",
    ) == [
        ("1", False, 1, None, None),
        ("1", True, 2, 12.0, 14.0),
        ("2", True, 1, None, None),
        ("3", False, 1, 0.0, 0.0),
        ("4", True, 1, 0.5, 0.5),
    ]


def test_map_markers_combine_latest_position_with_latest_non_null_motion(built):
    markers_df = dashboard.map_markers(built.last_position.read())
    assert collect_sorted(
        markers_df, "ship_id", "latitude", "sog", "true_heading", "navigational_status"
    ) == [
        ("1", 41.02, 14.0, 92, "Moored"),
        ("2", 41.0, None, None, "Not defined"),
        ("3", 91.0, 0.0, 90, "Not defined"),
        ("4", 41.0, 0.5, 90, "At anchor"),
    ]


def test_status_chart_groups_undefined_codes_and_uses_inclusive_freshness_cutoff(built):
    chart_df = dashboard.status_chart(built.last_position.read(), AS_OF)
    assert collect_sorted(
        chart_df, "slice_no", "navigational_status", "vessel_cnt"
    ) == [(1, "Not defined", 2), (2, "Moored", 1)]


def test_tables_are_registered_as_sql_views(spark, built):
    built.register_views()
    view_names = (
        "position_reports",
        "stg_position_reports",
        "vessel_activity",
        "vessel_last_position",
    )
    assert [
        spark.sql(f"SELECT count(*) FROM {name}").first()[0] for name in view_names
    ] == [7, 6, 5, 4]


def test_extracts_fleet_tracks_from_stored_history(spark, built):
    registry_rows = [
        {"user_id": user_id, "vessel_type": vessel_type}
        for user_id, vessel_type in (("1", "tug"), ("2", "cargo"), ("3", "tug"))
    ]
    registry_df = frame_of(spark, registry_rows, INPUT_SCHEMAS["vessel_registry"])
    tracks_df = history.fleet_tracks(
        built.raw, registry_df, ["tug"], at("2024-01-31 23:30"), AS_OF
    )
    assert collect_sorted(tracks_df, "user_id", "fix_no", "sog") == [
        ("1", 1, 14.0),
        ("1", 2, None),
    ]


def test_source_tests_count_nulls_and_distinct_invalid_codes(spark):
    assert checks.all_passed(checks.run_source_tests(frame_of(spark, ROWS)))
    violations = [
        {"sog": None},
        {"message_id": None},
        {"message_id": 9},
        {"message_id": 9},
        {"message_id": 0},
    ]
    results_df = checks.run_source_tests(
        frame_of(spark, [ROWS[0] | violation for violation in violations])
    )
    assert not checks.all_passed(results_df)
    assert collect_sorted(
        results_df.filter(~F.col("passed")),
        "test_name",
        "column_name",
        "failures",
        "failing_rows",
    ) == [
        ("accepted_values", "message_id", 2, 3),
        ("not_null", "message_id", 1, 1),
        ("not_null", "sog", 1, 1),
    ]


def test_late_row_is_staged_only_within_lookback_window(spark, warehouse):
    staging.update_staging(frame_of(spark, ROWS), warehouse.staging)
    with_late_row_df = frame_of(
        spark, [*ROWS, report("late", at("2024-02-01 00:10"), AS_OF)]
    )
    staging.update_staging(with_late_row_df, warehouse.staging)
    assert warehouse.staging.read().count() == 6
    staging.update_staging(with_late_row_df, warehouse.staging, lookback=minutes(10))
    assert_same_rows(warehouse.staging.read(), staging.stage(with_late_row_df))


def test_incremental_refresh_matches_full_build_without_late_rows_or_missed_hours(
    spark, warehouse
):
    start = at("2024-01-31 22:10")
    raw_df = frame_of(
        spark, [report(str(n % 3), start + minutes(n), sog=n % 11) for n in range(140)]
    )
    for as_of in (at("2024-01-31 22:50"), at("2024-01-31 23:40"), AS_OF):
        refresh(
            warehouse,
            as_of,
            raw=raw_df.filter(F.col("consumed_at") <= timestamp_lit(as_of)),
        )
    staging.update_staging(raw_df, warehouse.staging)
    assert_same_rows(warehouse.staging.read(), staging.stage(raw_df))
    assert_same_rows(
        warehouse.activity.read(),
        activity.hourly_activity(staging.stage(raw_df), AS_OF),
    )


def test_correction_at_high_water_mark_replaces_staged_row(spark, warehouse):
    corrected_df = frame_of(
        spark, [*ROWS, ROWS[5] | {"consumed_at": AS_OF, "sog": 6.0}]
    )
    for raw_df in (frame_of(spark, ROWS), corrected_df):
        staging.update_staging(raw_df, warehouse.staging)
    assert_same_rows(warehouse.staging.read(), staging.stage(corrected_df))


def test_refresh_retries_failed_steps(spark, warehouse, built, monkeypatch):
    fail_once(monkeypatch, warehouse.staging, "replace")
    fail_once(monkeypatch, warehouse.activity, "replace")
    refresh(warehouse, AS_OF, raw=frame_of(spark, ROWS), retry_delay=NO_DELAY)
    assert_same_rows(warehouse.activity.read(), built.activity.read())


def test_refresh_skips_marts_on_persistent_staging_failure(spark, warehouse):
    failing_df = frame_of(spark, ROWS).withColumn(
        "sog", F.raise_error("made to fail").cast("float")
    )
    with pytest.raises(Exception, match="made to fail"):
        refresh(warehouse, AS_OF, raw=failing_df, retry_delay=NO_DELAY)
    assert not any(
        table.exists()
        for table in (warehouse.staging, warehouse.activity, warehouse.last_position)
    )


def test_refresh_is_idempotent(spark, built):
    before = built.last_position.read().toArrow()
    refresh(Warehouse(spark, built.path), AS_OF)
    assert_same_rows(built.last_position.read(), before)


def test_merge_recovers_from_failure_after_change_log_write(
    spark, warehouse, monkeypatch
):
    reports_df = frame_of(spark, [*ROWS, ROWS[0] | {"consumed_at": AS_OF, "sog": 1.0}])
    staging.merge_arrivals(
        frame_of(spark, ROWS[:2]), warehouse.staging, warehouse.staging_log, 1
    )
    original_append = warehouse.staging_log.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("made to fail")

    monkeypatch.setattr(warehouse.staging_log, "append", append_and_fail)
    with pytest.raises(OSError):
        staging.merge_arrivals(reports_df, warehouse.staging, warehouse.staging_log, 2)

    resumed = Warehouse(spark, warehouse.path)
    staging.merge_arrivals(reports_df, resumed.staging, resumed.staging_log, 2)
    in_order_df = reports_df.filter(~F.col("user_id").isin("2", "4"))
    assert_same_rows(resumed.staging.read(), staging.stage(in_order_df))
    expected_actions = [(1, "insert")] * 2 + [(2, "insert")] * 2 + [(2, "update")] * 2
    assert (
        collect_sorted(resumed.staging_log.read(), "run_no", "action")
        == expected_actions
    )


def test_cumulative_positions_count_each_report_once(spark, warehouse, built):
    for rows in (ROWS[:3], ROWS, ROWS):
        last_position.accumulate_last_positions(
            frame_of(spark, rows), warehouse.last_position
        )
    assert_same_rows(warehouse.last_position.read(), built.last_position.read())


def test_backfill_matches_full_build(spark, warehouse, built):
    activity.build_activity(
        staging.stage(frame_of(spark, [*ROWS[:2], *ROWS[3:6]])),
        warehouse.activity,
        AS_OF,
    )
    backfilled_df = activity.backfill_activity(
        frame_of(spark, [ROWS[2], ROWS[6]]), built.staging, warehouse.activity, AS_OF
    )
    assert collect_sorted(
        backfilled_df, "user_id", "messages_count", "previous_count"
    ) == [("1", 2, 2), ("4", 1, 0)]
    assert_same_rows(warehouse.activity.read(), built.activity.read())


def test_compaction_rewrites_only_partitions_with_new_rows(spark, warehouse):
    raw = warehouse.raw
    raw.append(frame_of(spark, ROWS))
    history.compact(raw)
    january_files = raw.read_days([date(2024, 1, 31)]).inputFiles()
    raw.append(frame_of(spark, [ROWS[3]]))
    history.compact(raw)
    assert raw.read().count() == 6
    assert set(january_files) < set(raw.read().inputFiles())
    assert raw.unused_folders() == []


def test_raw_rows_expire_by_date_and_staged_rows_by_timestamp(
    spark, warehouse, tmp_path
):
    times = (
        "01-31 12:00",
        "02-28 12:00",
        "02-28 12:00:00.000001",
        "02-29 11:00",
        "02-29 13:00",
        "03-01 00:00",
    )
    df = frame_of(
        spark, [report(str(n), at(f"2024-{time}")) for n, time in enumerate(times)]
    )
    warehouse.raw.append(df)
    staging.build_staging(df, warehouse.staging)
    for _ in range(2):
        history.expire_raw(warehouse.raw, at("2025-02-28 12:00"))
        history.expire_staging(warehouse.staging, at("2025-02-28 12:00"))
        assert collect_sorted(warehouse.raw.read(), "user_id") == [("5",)]
        assert collect_sorted(warehouse.staging.read(), "user_id") == [
            ("2",),
            ("4",),
            ("5",),
        ]
    assert not list(tmp_path.rglob("yyyymm=202401"))


def test_last_positions_match_full_build_after_ingesting_late_rows_and_corrections(
    spark, warehouse
):
    rng, start = Random(4), at("2025-02-27 20:00")
    for run in range(3):
        rows = [
            report(
                str(rng.randrange(40 + 10 * run)),
                start + minutes(50 * rng.randrange(6 + 2 * run)),
                start + minutes(rng.randrange(2000)),
                latitude=rng.random(),
                sog=rng.choice([102.3, rng.random()]),
                cog=rng.choice([360.0, rng.random()]),
            )
            for _ in range(120)
        ]
        ingest_arrivals(frame_of(spark, rows), warehouse, AS_OF + minutes(run))
        assert_same_rows(
            warehouse.last_position.read(),
            last_position.last_positions(warehouse.staging.read()),
        )


def test_incremental_ingest_does_not_scan_old_partitions(spark, warehouse, tmp_path):
    ingest_arrivals(
        frame_of(
            spark, [report("1", at("2023-06-01")), report("1", AS_OF - minutes(5))]
        ),
        warehouse,
        AS_OF,
    )
    # Corrupt the old partition's file so that any attempt to read it fails.
    [old_file] = tmp_path.glob(
        "warehouse/stg_position_reports/*/yyyymm=202306/*/part-*"
    )
    old_file.write_bytes(b"?" * old_file.stat().st_size)
    new_reports = [
        report("1", AS_OF - minutes(9)),
        report("1", AS_OF + minutes(5), sog=102.3, latitude=1.0),
    ]
    ingest_arrivals(frame_of(spark, new_reports), warehouse, AS_OF + minutes(15))
    assert collect_sorted(
        warehouse.last_position.read(), "latitude", "sog", "total_messages"
    ) == [(1.0, 10.0, 4)]
