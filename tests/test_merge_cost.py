"""Tests that a merge shuffles only the changed reports."""

from tests.builders import at, frame_of, minutes, report
from wakeline.plans.staging import build_staging, merge_versions, stage, unstage

START = at("2025-02-27 23:30")
STORED = [
    report(str(vessel), START + minutes(step))
    for vessel in range(5)
    for step in range(60)
]
LATE = [
    report("1", START, START + minutes(90), sog=3.0),
    report("9", START, START + minutes(90)),
]


def test_merge_combines_only_stored_rows_matching_delta_keys(spark, warehouse):
    matched_rows = []

    def combine(stored_df, delta_df):
        matched_rows.extend((row.user_id, row.sog) for row in stored_df.collect())
        return stage(unstage(stored_df).unionByName(delta_df))

    build_staging(frame_of(spark, STORED), warehouse.staging)
    warehouse.staging.merge(frame_of(spark, LATE), combine)
    assert matched_rows == [("1", 10.0)]
    assert sorted(warehouse.staging.read().collect()) == sorted(
        stage(frame_of(spark, STORED + LATE)).collect()
    )


def test_merge_gives_same_result_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("wakeline.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    build_staging(frame_of(spark, STORED), warehouse.staging)
    merge_versions(frame_of(spark, LATE), warehouse.staging)
    assert sorted(warehouse.staging.read().collect()) == sorted(
        stage(frame_of(spark, STORED + LATE)).collect()
    )
