"""Test that the initial ingest builds the marts from staging."""

from tests.builders import frame_of, minutes
from tests.test_first_load import ROWS, START, capture_write_plans
from wakeline.plans.activity import hourly_activity
from wakeline.plans.last_position import last_positions
from wakeline.plans.refresh import ingest_arrivals
from wakeline.plans.staging import stage


def test_initial_ingest_deduplicates_once_and_builds_activity_without_join(
    spark, warehouse, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    raw_df = frame_of(spark, ROWS)
    as_of = START + minutes(120)
    ingest_arrivals(raw_df, warehouse, as_of)
    assert [name for name, plan in plans.items() if "Window" in plan] == [
        "stg_position_reports"
    ]
    assert "Join" not in plans["vessel_activity"]
    assert sorted(warehouse.last_position.read().collect()) == sorted(
        last_positions(stage(raw_df)).collect()
    )
    assert sorted(warehouse.activity.read().collect()) == sorted(
        hourly_activity(stage(raw_df), as_of).collect()
    )
