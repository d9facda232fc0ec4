"""Test that the initial load shuffles reports once and incremental loads shuffle few existing rows."""

from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes, report
from wakeline.operators import joins
from wakeline.plans.staging import merge_arrivals, stage
from wakeline.sources.table import Table

START = at("2025-02-27 23:30")
ROWS = [
    report(str(vessel), START + minutes(minute))
    for vessel in range(5)
    for minute in range(60)
]
ROWS += [
    ROWS[0],
    report("1", START, START + minutes(90), sog=3.0),
    report("1", START, START + minutes(90), sog=4.0),
]


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write, keyed by table name."""
    plans, original_save = {}, Table._save

    def save_spy(table, writer, path):
        plans[table.layout.name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_save(table, writer, path)

    monkeypatch.setattr(Table, "_save", save_spy)
    return plans


def test_initial_load_shuffles_once_each_for_staging_and_log(
    spark, warehouse, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    raw_df = frame_of(spark, ROWS)
    monkeypatch.setattr("wakeline.sources.table._BYTES_PER_RANGE", 4000)
    merge_arrivals(raw_df, warehouse.staging, warehouse.staging_log, 1)
    assert plans["stg_position_reports"].count("Exchange ") == 1
    assert "REBALANCE" not in plans["staging_log"]
    assert sorted(warehouse.staging.read().collect()) == sorted(stage(raw_df).collect())
    assert warehouse.staging_log.read().filter("action = 'insert'").count() == 300


def test_semi_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    shuffled_counts = []
    original_salted_join = joins.salted_join

    def salted_join_spy(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return original_salted_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 32)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    df = spark.range(10_000).withColumn("key", F.nullif("id", F.lit(7)))
    matched_df = joins.lookup_join(
        df,
        df.filter("id % 100 = 7").select("key"),
        ["key"],
        "left_semi",
        spread_by=["id"],
    )
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(107, 10_000, 100)
    )
    assert shuffled_counts[0] < 500
