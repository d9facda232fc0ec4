"""Tests that block-wise sequence operators match reference implementations using window functions or Python loops."""

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes
from tests.compare import assert_same_rows
from wakeline.functions.clock import DAY, slot_no
from wakeline.operators.quantiles import cumulative_distribution, percentile
from wakeline.operators.sequence import (
    asof_join_forward,
    runs,
    with_next,
    with_previous,
    with_running_aggregate,
)

SCHEMA = "key string, time timestamp, state int, value bigint"
MAX_GAP = minutes(30)


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Generate event sequences with nulls, gaps at and above MAX_GAP, empty blocks and pre-epoch timestamps."""
    rng, rows = Random(3), []
    for key, length in (("busy", 600), ("quiet", 40), ("lone", 1)):
        time, state = at("1969-12-31 20:00"), 0
        for _ in range(length):
            time += rng.choice(
                (
                    minutes(1),
                    minutes(5),
                    minutes(5),
                    MAX_GAP,
                    MAX_GAP + timedelta(microseconds=1),
                    minutes(400),
                )
            )
            state = state if rng.random() < 0.85 else rng.choice((0, 1, None))
            rows.append(
                {
                    "key": key,
                    "time": time,
                    "state": state,
                    "value": rng.choice((None, -3, 0, 5, 8, 1000)),
                }
            )
    return rows


@pytest.fixture
def rows(spark, events):
    return frame_of(spark, events, SCHEMA).repartition(3)


@pytest.mark.parametrize(
    ("operator", "plain", "prefix"),
    [(with_previous, F.lag, "previous_"), (with_next, F.lead, "next_")],
)
def test_previous_and_next_match_lag_and_lead(rows, operator, plain, prefix):
    window = Window.partitionBy("key").orderBy("time")
    expected = rows.withColumns(
        {prefix + name: plain(name).over(window) for name in ("time", "value")}
    )
    assert_same_rows(operator(rows, ["key"], "time", ["value"]), expected)
    rows_with_day = rows.withColumn("day", slot_no("time", DAY))
    assert_same_rows(
        operator(rows_with_day, ["key"], "time", ["value"], block="day").drop("day"),
        expected,
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregates(rows, aggregate, backwards):
    window = Window.partitionBy("key").orderBy(F.desc("time") if backwards else "time")
    expected = rows.withColumns(
        {
            "so_far": aggregate("value").over(window),
            "all": aggregate("value").over(Window.partitionBy("key")),
        }
    )
    actual = with_running_aggregate(
        rows,
        ["key"],
        "time",
        "so_far",
        aggregate,
        F.col("value"),
        backwards=backwards,
        overall="all",
    )
    assert_same_rows(actual, expected)


def test_runs_split_on_state_change_or_time_gap(spark, rows, events):
    expected = []
    for (key, state), group in groupby(events, itemgetter("key", "state")):
        run = None
        for event in group:
            if run is None or event["time"] - run["ended_at"] > MAX_GAP:
                expected.append(
                    run := {
                        "key": key,
                        "state": state,
                        "started_at": event["time"],
                        "rows": 0,
                        "total": 0,
                    }
                )
            run |= {
                "ended_at": event["time"],
                "rows": run["rows"] + 1,
                "total": run["total"] + (event["value"] or 0),
            }
    actual = runs(
        rows,
        ["key"],
        "time",
        MAX_GAP,
        same=["state"],
        totals={"total": (F.sum, F.coalesce("value", F.lit(0)))},
    )
    schema = "key string, state int, started_at timestamp, ended_at timestamp, rows bigint, total bigint"
    assert_same_rows(actual, frame_of(spark, expected, schema))


def test_runs_split_at_filtered_out_rows(rows):
    filtered_df = with_previous(rows, ["key"], "time").filter(F.col("state") == 1)
    expected = (
        runs(rows, ["key"], "time", MAX_GAP, same=["state"])
        .filter(F.col("state") == 1)
        .drop("state")
    )
    assert_same_rows(
        runs(filtered_df, ["key"], "time", MAX_GAP, follows="previous_time"), expected
    )


def test_as_of_join(spark, rows, events):
    targets = [event for event in events if event["value"] == 5]
    expected = []
    for event in events:
        candidate_times = [
            t["time"]
            for t in targets
            if t["key"] == event["key"] and t["time"] >= event["time"]
        ]
        if candidate_times and candidate_times[0] - event["time"] <= MAX_GAP:
            expected.append(event | {"found_at": candidate_times[0]})
    targets_df = frame_of(spark, targets, SCHEMA).select(
        "key", F.col("time").alias("found_at")
    )
    actual = asof_join_forward(rows, targets_df, ["key"], "time", "found_at", MAX_GAP)
    assert_same_rows(actual, frame_of(spark, expected, f"{SCHEMA}, found_at timestamp"))


def test_exact_percentiles(rows):
    percents = (1, 50, 95, 100)
    actual = (
        cumulative_distribution(rows, ["key"], "value")
        .groupBy("key")
        .agg(*(percentile("value", p).alias(f"p{p}") for p in percents))
    )
    builtin_percentiles = [
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY value)")
        .cast("bigint")
        .alias(f"p{p}")
        for p in percents
    ]
    assert_same_rows(
        actual,
        rows.filter(F.col("value").isNotNull())
        .groupBy("key")
        .agg(*builtin_percentiles),
    )
