"""Tests that versions are compared only for duplicated reports."""

from tests.builders import at, frame_of, minutes, report
from tests.test_plans import get_shuffle_row_counts
from wakeline.quality.health import daily_redeliveries
from wakeline.session import clone_session

START = at("2025-02-27 10:00")


def test_unique_reports_are_excluded_from_version_comparison(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    rows = [
        report(str(vessel), START + minutes(step))
        for vessel in range(10)
        for step in range(50)
    ]
    rows += [
        report("1", START),
        report("2", START, sog=3.0),
        report("2", START, START + minutes(1)),
    ]
    daily_stats = daily_redeliveries(frame_of(session, rows))
    assert max(get_shuffle_row_counts(daily_stats)) < 20
    assert [row[1:] for row in daily_stats.collect()] == [(503, 500, 2, 1, 3)]
