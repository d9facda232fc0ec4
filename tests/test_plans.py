"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows, get_physical_plan
from wakeline.analytics.tracks import with_steps
from wakeline.catalogue import QUERIES
from wakeline.operators import joins, proximity, sequence
from wakeline.plans.activity import reports_in_hours, get_affected_hours
from wakeline.plans.last_position import filter_after_watermarks
from wakeline.plans.staging import get_latest_versions
from wakeline.sources.inputs import read_raw
from wakeline.sources.scratch import materialize

# When no intermediate table is materialized, each of these queries has a single plan covering the whole job.
SINGLE_PLAN_QUERIES = (
    "activity_rollup",
    "fleet_track_extract",
    "ingest_lag_by_hour",
    "port_calls",
    "source_tests",
    "speed_anomalies",
    "status_history",
    "subscription_box_filter",
    "topic_null_checks",
    "track_segments",
    "zone_visits",
)


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(session, odd_dir, monkeypatch, name):
    monkeypatch.setattr("wakeline.analytics.places.materialize", lambda df: df)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](session, odd_dir)),
    )


def test_reports_are_partially_deduplicated_before_shuffle(session, odd_dir):
    plan = get_physical_plan(get_latest_versions(read_raw(session, odd_dir)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scan_prunes_unused_columns(session, odd_dir):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(QUERIES["position_jumps"](session, odd_dir)),
        )
    )
    expected_columns = [
        "produced_at",
        "consumed_at",
        "message_id",
        "user_id",
        "longitude",
        "latitude",
    ]
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [expected_columns]


def test_time_range_filter_is_pushed_down_to_scan(session, odd_dir):
    plan = get_physical_plan(QUERIES["fleet_track_extract"](session, odd_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(produced_at.*LessThan\(produced_at", plan
    )


def test_month_filter_prunes_partitions(spark, odd_dir, warehouse):
    warehouse.raw.append(read_raw(spark, odd_dir))
    assert re.search(
        r"PartitionFilters: \[[^]]*yyyymm",
        get_physical_plan(
            warehouse.raw.read_partitioned().where(F.col("yyyymm") == 202401)
        ),
    )


@pytest.mark.parametrize("name", ["track_segments", "zone_visits"])
def test_chained_sequence_operators_share_their_shuffle(session, odd_dir, name):
    # Shuffles in top-down plan order: partial runs, input rows, then the source of the block boundary rows.
    block_shuffles = re.findall(
        r"Exchange hashpartitioning\(user_id[^)]*_block",
        get_physical_plan(QUERIES[name](session, odd_dir)),
    )
    assert len(block_shuffles) == 3


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skewed_vessel_and_location_are_distributed_across_partitions(
    session, monkeypatch
):
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(proximity, "CROWD", 20)
    start = at("2025-02-28 00:00")

    hot_vessel_df = frame_of(
        session, [report("hot", start + minutes(5 * n)) for n in range(2000)]
    )
    assert (
        largest_partition_share(with_steps(hot_vessel_df).where("step_m IS NOT NULL"))
        < 0.25
    )

    hot_location_df = frame_of(
        session,
        [report("hot" if n else "other", start, message_id=n) for n in range(2000)],
    )
    assert (
        largest_partition_share(
            proximity.proximity_join(
                hot_location_df, hot_location_df, 100, different="user_id"
            ).where("a_message_id = 0")
        )
        < 0.25
    )


def test_skewed_vessel_hour_is_split_without_changing_results(
    session, tables, monkeypatch
):
    start = at("2025-02-28 10:00")
    rows = [
        report("hot", start + minutes(n / 20), latitude=41 + n / 1e5)
        for n in range(1200)
    ]
    rows += [report(str(n % 30), start + minutes(n // 10)) for n in range(2400)]
    data_dir = tables(position_reports=rows)
    raw = read_raw(session, data_dir)
    expected = (
        with_steps(raw).toArrow(),
        QUERIES["track_segments"](session, data_dir).toArrow(),
    )

    monkeypatch.setattr(sequence, "MEASURE_FROM_BYTES", 0)
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 100)
    assert_same_rows(QUERIES["track_segments"](session, data_dir), expected[1])
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    steps = with_steps(raw)
    assert_same_rows(steps, expected[0])
    assert largest_partition_share(steps.where("step_m IS NOT NULL")) < 0.2


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle. Adaptive query execution must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(counts)


@pytest.fixture
def shuffling_session(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(
    shuffling_session, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = shuffling_session.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = shuffling_session.range(500).toDF("key")
    assert get_shuffle_row_counts(
        joins.salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
    ) == [499 + 10, 3000]


def test_old_raw_rows_are_not_shuffled_when_watermarks_exceed_broadcast_limit(
    shuffling_session, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    start = at("2025-02-01 00:00")
    raw = [report(str(n % 2), start + minutes(10 * n)) for n in range(600)] + [
        report("new", start)
    ]
    watermarks = [
        {"user_id": user_id, "last_seen_at": start + minutes(5965)} for user_id in "01"
    ]
    watermarks = frame_of(
        shuffling_session, watermarks, "user_id string, last_seen_at timestamp"
    )
    new_reports = filter_after_watermarks(frame_of(shuffling_session, raw), watermarks)
    assert max(get_shuffle_row_counts(new_reports)) <= 13
    assert sorted(row.user_id for row in new_reports.collect()) == [
        "0",
        "1",
        "1",
        "new",
    ]


def test_hourly_recompute_uses_only_reports_in_affected_hours(session, odd_dir):
    raw = read_raw(session, odd_dir)
    affected_hours = materialize(
        get_affected_hours(raw.orderBy("produced_at", "user_id").limit(1))
    )
    plan = get_physical_plan(reports_in_hours(raw, affected_hours, is_raw=True))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(produced_at.*LessThan\(produced_at", plan
    )
    # The plan is printed top-down, so this checks that the semi join runs before deduplication.
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")
