"""Tests for serving live positions from the streaming state store."""

import pyarrow.parquet as pq

from tests.builders import NO_READINGS, make_arrow_table, at, frame_of, minutes, report
from tests.compare import assert_same_rows
from wakeline.schemas import RAW_SCHEMA
from wakeline.sources.streams import file_stream, await_queries
from wakeline.streaming import live_map
from wakeline.streaming.tables import compute_live_positions

NOON = at("2025-02-28 12:00")


def test_state_store_serves_batch_snapshots_and_logs_only_changes(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    reader = spark.newSession()
    landing_dir.mkdir()
    assert live_map.read_positions(reader, checkpoint).isEmpty()
    batches = [
        [
            report(str(vessel), NOON + minutes(vessel / 100), latitude=vessel / 997)
            for vessel in range(5_000)
        ],
        [
            report("1", NOON + minutes(60), latitude=2.0, **NO_READINGS),
            report("2", NOON - minutes(60), latitude=9.0),
        ],
        [report("1", NOON + minutes(61), latitude=3.0, sog=102.3), report("new", NOON)],
    ]
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for batch_no, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, RAW_SCHEMA), landing_dir / f"{batch_no}.parquet"
        )
        await_queries(
            live_map.start_live_map(
                file_stream(spark, landing_dir, RAW_SCHEMA), checkpoint
            )
        )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )

    final_positions = compute_live_positions(frame_of(spark, sum(batches, [])))
    assert live_map.list_completed_batches(reader, checkpoint) == [0, 1, 2]
    assert_same_rows(live_map.read_positions(reader, checkpoint), final_positions)
    assert_same_rows(
        live_map.read_positions(reader, checkpoint, 0),
        compute_live_positions(frame_of(spark, batches[0])),
    )
    assert_same_rows(
        live_map.read_changes(reader, checkpoint, 0, 2),
        final_positions.filter("user_id IN ('1', '2', 'new')"),
    )
    assert live_map.read_changes(reader, checkpoint, 2, 2).isEmpty()

    changelog_sizes = [
        sum(file.stat().st_size for file in tmp_path.rglob(f"{version}.changelog"))
        for version in (1, 2, 3)
    ]
    assert 0 < 100 * max(changelog_sizes[1:]) < changelog_sizes[0]
