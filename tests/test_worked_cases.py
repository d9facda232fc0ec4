"""Boundary tests for each query's rules, with hand-calculated expected results."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    KNOT,
    RADIUS_M,
    at,
    make_fix,
    minutes,
    destination_point,
    make_port,
    report,
    make_stationary_reports,
)
from tests.compare import to_normalized_arrow
from wakeline.catalogue import QUERIES

START = at("2025-02-28 10:00")
TICK = timedelta(microseconds=1)
A = (10.0, 10.0)
B = (11.0, 10.0)
SEA = (20.0, 20.0)
PORTS = [make_port(1, A), make_port(2, B), make_port(3, (12.0, 10.0))]
DAY = date(2025, 2, 28)


def minutes_after_start(offset_minutes: float) -> datetime:
    return START + minutes(offset_minutes)


def shown(offset_minutes: float) -> datetime:
    return minutes_after_start(offset_minutes).replace(tzinfo=None)


def make_port_call_reports(
    user_id: str, position, start_minute: float, duration_minutes: int = 10
) -> list[dict]:
    return make_stationary_reports(
        user_id,
        minutes_after_start(start_minute),
        position,
        duration_minutes // 10 + 1,
        minutes(10),
    )


def run(run_id: int, start_minute: float, succeeded: bool = True) -> dict:
    return {
        "run_id": run_id,
        "started_at": minutes_after_start(start_minute),
        "succeeded": succeeded,
    }


def make_idle_fixes(
    user_id: str, y: int, x: int, count: int, start_minute: int, sog: float = 0.4
) -> list[dict]:
    return [
        make_fix(
            user_id,
            minutes_after_start(start_minute + n),
            ((y + 0.5) / 256, (x + 0.5) / 256),
            sog=sog,
        )
        for n in range(count)
    ]


def metres_to_latitude(metres: float) -> float:
    return math.degrees(metres / RADIUS_M)


CASES = {
    # The first port call ends exactly on the hour, as the second begins. The third is a microsecond too short.
    "port_congestion": (
        {
            "position_reports": make_port_call_reports("1", A, 40, 20)
            + make_port_call_reports("2", A, 60)
            + [
                make_fix("3", minutes_after_start(0), A),
                make_fix("3", minutes_after_start(10) - TICK, A),
            ]
        },
        [(1, shown(0), 1, 1, 1, 1200.0), (1, shown(60), 1, 2, 2, 600.0)],
    ),
    # The median of two voyages is the shorter one. A voyage of exactly 24 hours counts; one a minute longer doesn't.
    "port_flows": (
        {
            "position_reports": make_port_call_reports("1", A, 0)
            + make_port_call_reports("1", B, 70)
            + make_port_call_reports("1", A, 80 + 1441)
            + make_port_call_reports("2", A, 0)
            + make_port_call_reports("2", B, 10 + 1440)
        },
        [(1, 2, 2, 2, 3600.0)],
    ),
    # Ports 1 and 2 link to each other. Port 3 is isolated, so its PageRank satisfies s = 0.05 + 0.85 s / 3.
    "port_rank": (
        {
            "position_reports": make_port_call_reports("1", A, 0)
            + make_port_call_reports("1", B, 60)
            + make_port_call_reports("1", A, 9000)
        },
        [(1, 20 / 43), (2, 20 / 43), (3, 3 / 43)],
    ),
    # A 30-minute gap between fixes counts as waiting; a 31-minute gap doesn't. The wait resets after each port call.
    "anchorage_waits": (
        {
            "position_reports": [
                make_fix("1", minutes_after_start(minute), SEA, navigational_status=1)
                for minute in (0, 30, 61)
            ]
            + make_port_call_reports("1", A, 66)
            + make_port_call_reports("1", B, 200)
        },
        [("1", shown(66), 1, 1800.0 + 300.0), ("1", shown(200), 2, 0.0)],
    ),
    # Head-on approach at 10 knots each, 300 m abeam. Both report a minute before the window ends, 2,400 m apart.
    "collision_risk": (
        {
            "position_reports": [
                make_fix("1", minutes_after_start(9), (0.0, 0.0), sog=10.0, cog=0.0),
                make_fix(
                    "2",
                    minutes_after_start(9),
                    (metres_to_latitude(2400), metres_to_latitude(300)),
                    sog=10.0,
                    cog=180.0,
                ),
                make_fix(
                    "3",
                    minutes_after_start(9),
                    (metres_to_latitude(1000), 0.0),
                    sog=1.9,
                    cog=180.0,
                ),
                make_fix(
                    "4",
                    minutes_after_start(10),
                    (metres_to_latitude(1000), 0.0),
                    sog=10.0,
                    cog=180.0,
                ),
            ]
        },
        [(shown(10), "1", "2", 300.0, 2400 / (20 * KNOT) - 60)],
    ),
    # Two linked encounters, the second spanning exactly 60 seconds. The rest fail the time, speed or distance check.
    "encounter_groups": (
        {
            "position_reports": [
                make_fix("10", minutes_after_start(0), SEA, sog=2.0),
                make_fix("9", minutes_after_start(0), destination_point(SEA, 0, 499)),
                make_fix("8", minutes_after_start(1), destination_point(SEA, 0, 998)),
                make_fix(
                    "7", minutes_after_start(2) + TICK, destination_point(SEA, 0, 998)
                ),
                make_fix("6", minutes_after_start(0), SEA, sog=102.3),
                make_fix("5", minutes_after_start(0), destination_point(SEA, 180, 501)),
            ]
        },
        [(DAY, "10", "10", 3, 1), (DAY, "8", "10", 3, 1), (DAY, "9", "10", 3, 2)],
    ),
    # Diagonally adjacent dense cells merge. Cells with only four idle fixes, or moving fixes, don't connect clusters.
    "anchorage_discovery": (
        {
            "position_reports": make_idle_fixes("1", 0, 1, 5, 0)
            + make_idle_fixes("2", 1, 0, 5, 0)
            + make_idle_fixes("3", 2, 0, 4, 0)
            + make_idle_fixes("4", 2, 1, 5, 0, sog=0.5)
            + make_idle_fixes("1", 3, 0, 5, 10)
        },
        [(0, 1, 2, 10, 2, 1 / 256, 1 / 256), (3, 0, 1, 5, 1, 3.5 / 256, 0.5 / 256)],
    ),
    # The track takes the shorter path across the antimeridian. The gap before the last fix is too long to interpolate.
    "track_resampling": (
        {
            "position_reports": [
                make_fix("1", minutes_after_start(0), (0.0, 179.0)),
                make_fix("1", minutes_after_start(8), (8.0, -173.0)),
                make_fix("1", minutes_after_start(39), (9.0, -173.0)),
            ]
        },
        [("1", shown(0), 0.0, 179.0, False), ("1", shown(5), 5.0, -176.0, True)],
    ),
    # Engine load is 1/8 for 30 minutes at half design speed, then capped at 100% for 15 minutes above design speed.
    "vessel_emissions": (
        {
            "position_reports": [
                report("1", minutes_after_start(minute), sog=sog)
                for minute, sog in (
                    (0, 5.0),
                    (30, 20.0),
                    (45, 102.3),
                    (50, 10.0),
                    (81, 1.0),
                )
            ],
            "vessel_registry": [
                {"user_id": "1", "engine_kw": 1600, "design_speed_kn": 10.0}
            ],
        },
        [("1", 202502, 0.75, 100.0 + 400.0, 300.0)],
    ),
    # A late report at the high-water mark is staged and an older one is missed. Reports no run has seen are omitted.
    "missed_reports_audit": (
        {
            "position_reports": [
                report("1", minutes_after_start(10), minutes_after_start(15)),
                report("2", minutes_after_start(10), minutes_after_start(20)),
                report("3", minutes_after_start(10) - TICK, minutes_after_start(20)),
                report("4", minutes_after_start(0), minutes_after_start(30) + TICK),
            ],
            "refresh_runs": [run(1, 15), run(2, 25, succeeded=False), run(3, 30)],
        },
        [("3", shown(10) - TICK, shown(20), 3, shown(10))],
    ),
    # A run exactly two hours after an hourly window starts doesn't refresh it. A run at its end treats it as closed.
    "stale_activity_hours": (
        {
            "position_reports": [
                report("1", minutes_after_start(5), minutes_after_start(60)),
                report("2", minutes_after_start(5), minutes_after_start(61)),
                report("1", minutes_after_start(65)),
                report("1", minutes_after_start(120), minutes_after_start(120)),
                report("1", minutes_after_start(185)),
            ],
            "refresh_runs": [run(1, 60), run(2, 120), run(3, 190, succeeded=False)],
        },
        [
            (shown(0), 2, 1, 1, "short"),
            (shown(60), 1, 2, 1, "whole"),
            (shown(120), 1, 2, 1, "open"),
            (shown(180), 1, None, 0, "missing"),
        ],
    ),
    # At port 1 a wait of exactly 15 minutes is acceptable. At port 2 one berth would delay two calls; two delay none.
    "berth_capacity_plan": (
        {
            "position_reports": make_port_call_reports("1", A, 0, 20)
            + make_port_call_reports("2", A, 5)
            + make_port_call_reports("3", B, 0, 60)
            + make_port_call_reports("4", B, 0, 10)
            + make_port_call_reports("5", B, 4, 20)
        },
        [(1, 2, 1, 0, 900.0), (2, 3, 2, 0, 360.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tables) -> Iterator[dict[str, Future]]:
    def run_query(name: str, data_dir: str) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in to_normalized_arrow(QUERIES[name](spark, data_dir)).to_pylist()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name, tables(ports=PORTS, **inputs))
            for name, (inputs, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            (
                pytest.approx(value, rel=1e-6, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in CASES[name][1]
    ]
    assert results[name].result() == expected
