"""Test that `fix_steps` shuffles the reports once and prunes columns the query does not need."""

import re

from tests.builders import at, frame_of, minutes, report

START = at("2025-02-27 23:30")
LATER = START + minutes(200)
ROWS = [
    report("1", START, latitude=41.0),
    report("1", START + minutes(20), latitude=42.0),
    report("1", START + minutes(20), LATER, latitude=43.0, sog=3.0),
    report("1", START + minutes(20), LATER, latitude=43.0, sog=4.0),
    report("1", START + minutes(35), latitude=44.0),
    report("1", START + minutes(35), LATER, latitude=91.0),
    report("1", START + minutes(40), latitude=45.0),
    report("1", START + minutes(101), latitude=46.0),
    report("", START + minutes(45), latitude=47.0),
]


def test_fix_steps_links_latest_versions_across_hours_with_one_column_pruned_scan(
    spark, warehouse
):
    warehouse.raw.append(frame_of(spark, ROWS))
    steps_df = warehouse.sql("SELECT user_id, latitude, next_latitude FROM fix_steps()")
    expected = [
        ("", 47.0, None),
        ("1", 41.0, 43.0),
        ("1", 43.0, 45.0),
        ("1", 45.0, None),
        ("1", 46.0, None),
    ]
    assert sorted(steps_df.collect()) == expected

    plan = (
        steps_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and not re.search(r"\bcog#", plan)
    assert warehouse.sql(
        "SELECT sog FROM fix_steps() WHERE latitude = 43"
    ).collect() == [(4.0,)]
