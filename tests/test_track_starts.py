"""Tests that track start detection scans and stages the reports only once."""

from tests.builders import at, minutes, report
from wakeline.learning import anomalies
from wakeline.plans.staging import fixes
from wakeline.session import clone_session
from wakeline.sources.inputs import read_raw


def test_count_observations_scans_reports_once(spark, tables):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    data_dir = tables(
        position_reports=[
            report("1", at("2025-02-27 10:00") + minutes(step)) for step in range(90)
        ]
    )
    counts_df = anomalies.count_observations(
        fixes(read_raw(session, data_dir), *anomalies.INPUT_COLUMNS)
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
