"""Tests that both grid join strategies match a brute-force comparison of all pairs."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_fix,
    frame_of,
    metres,
    minutes,
    destination_point,
    make_port,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.catalogue import QUERIES
from wakeline.operators import areas, joins, neighbours, proximity
from wakeline.schemas import INPUT_SCHEMAS
from wakeline.statements import get_query_sql

CENTRES = (
    (41.0, 28.9),
    (0.0, 0.0),
    (-17.0, 180.0),
    (90.0, 0.0),
    (-89.995, -120.0),
    (75.0, -179.999),
)


@pytest.fixture(scope="module")
def scattered() -> list[dict]:
    """Return fixes near coordinate boundaries, with duplicate positions and a hot key on a third of the rows."""
    rng = Random(5)
    positions = [
        destination_point(centre, rng.uniform(0, 360), rng.expovariate(1 / 900))
        for centre in CENTRES
        for _ in range(50)
    ]
    positions += [*CENTRES, *CENTRES, *[positions[0]] * 8, (-17.0, -180.0)]
    start = at("2025-02-28 23:58")
    return [
        make_fix(
            "hot" if n % 3 == 0 else f"v{n}",
            start + minutes(rng.randrange(16) / 4),
            position,
            message_id=n,
        )
        for n, position in enumerate(positions)
    ]


def get_coordinates(row: dict) -> tuple[float, float]:
    return row["latitude"], row["longitude"]


@pytest.mark.parametrize("crowd", [proximity.CROWD, 4])
def test_proximity_join_matches_brute_force(spark, scattered, monkeypatch, crowd):
    monkeypatch.setattr(proximity, "CROWD", crowd)
    df = frame_of(spark, scattered)
    pairs_df = proximity.proximity_join(
        df, df, 500, within=minutes(1), different="user_id"
    )
    expected = [
        (a["message_id"], b["message_id"])
        for a, b in product(scattered, repeat=2)
        if a["user_id"] != b["user_id"]
        and minutes(0) <= b["produced_at"] - a["produced_at"] <= minutes(1)
        and metres(get_coordinates(a), get_coordinates(b)) <= 500
    ]
    assert (
        sorted(map(tuple, pairs_df.select("a_message_id", "b_message_id").collect()))
        == expected
    )


def test_nearest_neighbours_match_brute_force(spark, scattered):
    actual = neighbours.nearest_neighbours(
        frame_of(spark, scattered), "message_id", 3, 700
    ).collect()
    distances = {(row.message_id, row.place): row.distance_m for row in actual}
    expected = {}
    for a in scattered:
        sorted_distances = sorted(
            metres(get_coordinates(a), get_coordinates(b))
            for b in scattered
            if b is not a
        )
        expected |= {
            (a["message_id"], n): dist
            for n, dist in enumerate(sorted_distances[:3], 1)
            if dist <= 700
        }
    assert len(actual) == len(expected) and distances == pytest.approx(
        expected, abs=1e-6
    )


def test_nearest_disc_matches_brute_force(spark, scattered):
    rng = Random(8)
    discs = [
        make_port(n, get_coordinates(row), rng.choice((0.5, 150.0, 600.0)))
        for n, row in enumerate(scattered[::7])
    ]
    discs += [discs[1] | {"port_id": -1}, make_port(900, (1.0, 1.0), 160_000.0)]
    actual_df = areas.with_nearest_disc(
        frame_of(spark, scattered),
        frame_of(spark, discs, INPUT_SCHEMAS["ports"]),
        "port_id",
    )

    def find_nearest_port_id(row: dict) -> int | None:
        candidates = [
            (
                metres(get_coordinates(row), get_coordinates(disc)),
                disc["port_id"],
                disc["radius_m"],
            )
            for disc in discs
        ]
        return min(
            (entry for entry in candidates if entry[0] <= entry[2]),
            default=(None, None),
        )[1]

    assert sorted(map(tuple, actual_df.select("message_id", "port_id").collect())) == [
        (row["message_id"], find_nearest_port_id(row)) for row in scattered
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows_per_salt", [20, 1000])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, rows_per_salt):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20).alias("key")
    )
    lookup_df = spark.range(30).select(
        (F.col("id") % 15).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], how, spread_by=["id"]),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "name",
    [
        "subscription_box_filter",
        "port_throughput",
        "protected_area_fishing",
        "status_history",
        "speed_anomalies",
    ],
)
def test_query_matches_sql_when_lookup_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(areas, "BROADCAST_ENTRIES", 0)
    actual_df = QUERIES[name](spark, odd_dir)
    assert (
        "strategy=broadcast"
        not in actual_df._jdf.queryExecution().analyzed().toString()
    )
    assert_same_rows(actual_df, run_sql(odd_dir, get_query_sql(QUERIES[name])))
