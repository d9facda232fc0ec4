"""Tests for data skipping with Bloom filters and aggregate pushdown to Parquet footers."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows, get_scan_metric
from wakeline.operators import lookup
from wakeline.plans.warehouse import LAST_POSITION, Warehouse
from wakeline.quality import footers
from wakeline.quality.checks import run_source_tests

VESSEL_COUNT = 200_000


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Return a table of 200 row groups that each span the full ID range, and a copy without Bloom filters."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Warehouse.temporary(session).last_position
    no_bloom_dir = tmp_path_factory.mktemp("plain")
    ids_df = session.range(VESSEL_COUNT).select(
        (200_000_000 + 2 * F.col("id")).cast("string").alias("user_id")
    )
    table.replace(ids_df.to(LAST_POSITION.struct))
    for index, file in enumerate(table.read().inputFiles()):
        pq.write_table(
            pq.ParquetFile(file).read(),
            no_bloom_dir / f"{index}.parquet",
            use_dictionary=False,
        )
    return table.read(), session.read.parquet(str(no_bloom_dir))


@pytest.mark.parametrize("count", [3, 30])
def test_lookup_skips_row_groups_using_bloom_filters(fleet, count):
    ids = [(str(200_100_000 + 1_001 * n),) for n in range(2 * count)] + [(None,)]
    keys_df = fleet[0].sparkSession.createDataFrame(ids, "user_id string")
    bloom_df, no_bloom_df = (
        lookup.filter_by_keys(df, "user_id", keys_df, spread_by=["sog"]) for df in fleet
    )
    assert get_scan_metric(no_bloom_df, "numOutputRows") == VESSEL_COUNT
    assert (
        get_scan_metric(bloom_df, "numOutputRows")
        <= 1.2 * (count + 1) * VESSEL_COUNT / 200
    )
    assert bloom_df.count() == count
    assert_same_rows(bloom_df, no_bloom_df)


def test_lookup_matches_semi_join_for_large_and_empty_key_sets(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_LITERALS", 2)
    df = frame_of(
        spark, [report(str(n % 7), at("2025-02-28") + minutes(n)) for n in range(30)]
    )
    for keys_df in (df.filter("user_id < '4'"), df.limit(0)):
        expected_df = df.join(keys_df, "user_id", "left_semi").select(df.columns)
        assert_same_rows(
            lookup.filter_by_keys(df, "user_id", keys_df, spread_by=["produced_at"]),
            expected_df,
        )


def test_footer_statistics_match_full_scan(spark, warehouse, capsys):
    raw = warehouse.raw
    days = [at(f"2025-02-{day} 12:00") for day in (25, 26, 27, 28)]
    assert footers.row_count(raw).first()[0] == 0
    raw.append_batch(
        frame_of(
            spark, [report(user_id, day) for user_id in "1234" for day in days]
        ).repartition(4)
    )
    raw.append(
        frame_of(
            spark,
            [
                report("5", days[1], sog=None, raim=None),
                report("5", days[2], message_id=18),
            ],
        )
    )
    raw.upsert(frame_of(spark, [report("1", days[3], navigational_status=15)]))

    for aggregate_df in (footers.row_count(raw), footers.daily_inventory(raw)):
        aggregate_df.explain("formatted")
        assert "PushedAggregation: [COUNT(*)" in capsys.readouterr().out
    assert footers.row_count(raw).first()[0] == raw.read().count() == 18
    inventory = sorted(footers.daily_inventory(raw).collect())
    assert [
        (day.stored_rows, day.null_values, day.max_message_id) for day in inventory
    ] == [
        (4, 0, 1),
        (5, 2, 1),
        (5, 0, 18),
        (4, 0, 1),
    ]
    assert footers.failing_days(raw) == [date(2025, 2, 26), date(2025, 2, 27)]
    assert_same_rows(footers.run_stored_tests(raw), run_source_tests(raw.read()))
