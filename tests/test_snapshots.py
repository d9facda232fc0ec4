"""Tests for SCD Type 2 history: every snapshot is recoverable, and runs leave closed records untouched."""

from datetime import timedelta

import pytest

from tests.builders import at
from wakeline.plans.models import Model, run_models
from wakeline.plans.snapshots import (
    OPEN_VALID_TO,
    history_layout,
    record_snapshot,
    read_snapshot_as_of,
)

TIMES = [at("2025-02-25 12:00") + timedelta(days=day) for day in range(5)]
SNAPSHOTS = [
    {"steady": 1, "changing": 1, "returning": 1, "unknown": None, None: 1},
    {"steady": 1, "changing": None, "unknown": None, None: 1},
    {"steady": 1, "changing": 1, "returning": 1, "unknown": None, None: 2},
    {},
    {"steady": 1},
]
SCHEMA = "key string, old int"


def test_history_reconstructs_every_snapshot_and_stores_only_changes(spark, warehouse):
    history = warehouse.table(history_layout("states", SCHEMA, ["key"]))
    closed_folders = set()
    for as_of, snapshot in zip(TIMES, SNAPSHOTS, strict=True):
        record_snapshot(
            history,
            spark.createDataFrame(list(snapshot.items()), SCHEMA).coalesce(1),
            as_of,
        )
        closed_before = closed_folders
        closed_folders = {
            name
            for name in history.version().folders
            if str(OPEN_VALID_TO.date()) not in name
        }
        assert closed_before <= closed_folders
    for stale_as_of in TIMES[-2:]:
        record_snapshot(
            history, spark.createDataFrame([("late", 9)], SCHEMA), stale_as_of
        )

    assert history.read().count() == 10
    for as_of, previous_snapshot, snapshot in zip(TIMES, [{}, *SNAPSHOTS], SNAPSHOTS):
        actual = read_snapshot_as_of(history, as_of).collect()
        assert dict(actual) == snapshot and len(actual) == len(snapshot)
        assert (
            dict(
                read_snapshot_as_of(
                    history, as_of - timedelta(microseconds=1)
                ).collect()
            )
            == previous_snapshot
        )
    assert len(read_snapshot_as_of(history, TIMES[-1]).inputFiles()) == 1


def test_full_refresh_preserves_history_and_rejects_incompatible_models(warehouse):
    sql = "-- key: id\n-- update: history\nSELECT id, id * day(:as_of) AS value FROM range(2)"
    run_models(warehouse, [Model.of("kept", sql)], TIMES[0])
    [table] = run_models(warehouse, [Model.of("kept", sql)], TIMES[1], full=True)
    for changed_sql in (
        sql.replace("AS value", "AS other"),
        sql.replace("history", "replace"),
    ):
        with pytest.raises(ValueError, match="new name"):
            run_models(warehouse, [Model.of("kept", changed_sql)], TIMES[2], full=True)
    with pytest.raises(ValueError, match="valid_to"):
        run_models(
            warehouse,
            [Model.of("clashing", sql.replace("AS value", "AS valid_to"))],
            TIMES[2],
        )
    assert sorted(row.value for row in table.read().collect()) == [0, 25, 26]
