"""Small edge-case input tables. All data, including the malformed payloads, is synthetic."""

import json
from datetime import timedelta
from itertools import takewhile
from random import Random

from tests.builders import (
    NO_READINGS,
    at,
    make_fix,
    make_message_payload,
    minutes,
    destination_point,
    make_port,
    make_record_payload,
    report,
    generate_shuttle_reports,
    make_topic_record,
    make_zone,
)

# The default area, the antimeridian, the North Pole, and the intersection of the equator and the prime meridian.
SEA_CENTRES = ((41.0, 28.9), (-17.0, 179.99), (89.99, 10.0), (0.001, -0.001))
SHARED_ID = "100000000"

_TRAFFIC_PERIODS = (
    (at("2024-01-31 23:00"), minutes(120)),
    (at("2024-02-28 11:00"), minutes(120)),
    (at("2024-02-29 11:00"), minutes(120)),
    (at("2025-02-27 22:30"), minutes(180)),
    (at("2025-02-28 21:00"), minutes(210)),
)
_VESSEL_TYPES = ("cargo", "tanker", "fishing", None, "unknown", "Cargo")
_MICROSECOND = timedelta(microseconds=1)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(11)
    clean_reports = _make_traffic_reports(rng)
    reports = _inject_dirty_data(rng, clean_reports) + _make_boundary_reports()
    rng.shuffle(reports)
    recent_reports = [
        row for row in clean_reports if row["produced_at"] > at("2025-02-28 22:30")
    ]
    return {
        "position_reports": reports,
        "topic_records": _make_topic_records(rng, recent_reports),
        "feed_messages": _make_feed_messages(rng, recent_reports),
        "vessel_registry": _make_registry(
            rng, sorted({row["user_id"] for row in clean_reports} - {SHARED_ID})
        ),
        "ports": _make_ports(),
        "sea_zones": _make_zones(),
        "subscription_boxes": _make_boxes(),
        "refresh_runs": _make_runs(rng),
    }


def _get_port_positions(centre):
    return destination_point(centre, 80, 4000), destination_point(centre, 260, 4000)


def _make_traffic_reports(rng: Random) -> list[dict]:
    """Generate ferry reports for each area. One ferry per area uses the shared ID, which gets a third of all rows."""
    rows = []
    for area_index, centre in enumerate(SEA_CENTRES):
        for vessel_index in range(4):
            user_id = (
                f"27{area_index}00{vessel_index}{rng.randrange(10)}"
                if vessel_index
                else SHARED_ID
            )
            for start, duration in _TRAFFIC_PERIODS:
                route = [
                    destination_point(position, rng.uniform(0, 360), 150)
                    for position in _get_port_positions(centre)
                ][:: rng.choice((1, -1))]
                interval = timedelta(
                    seconds=(
                        rng.uniform(170, 260) if vessel_index else rng.uniform(110, 150)
                    )
                )
                status = 7 if vessel_index == 3 and area_index % 2 else 0
                knots = 4.0 if vessel_index == 3 else round(rng.uniform(8, 16), 1)
                vessel_reports = generate_shuttle_reports(
                    user_id,
                    start + minutes(rng.random()),
                    route,
                    knots,
                    interval,
                    navigational_status=status,
                )
                rows += takewhile(
                    lambda row, end=start + duration: row["produced_at"] < end,
                    vessel_reports,
                )
    return rows


def _inject_dirty_data(rng: Random, rows: list[dict]) -> list[dict]:
    dirty_rows = []
    for row in rows:
        produced_at, consumed_at, random_value = (
            row["produced_at"],
            row["consumed_at"],
            rng.random(),
        )
        row = row | {
            name: sentinel
            for name, sentinel in NO_READINGS.items()
            if rng.random() < 0.05
        }
        if random_value < 0.03:
            row |= {"consumed_at": consumed_at + minutes(rng.choice((3, 12, 70, 3000)))}
        elif random_value < 0.04:
            row |= {
                "consumed_at": max(
                    consumed_at, at("2025-03-01 00:00") + minutes(rng.uniform(-40, 30))
                )
            }
        elif random_value < 0.05:
            row |= {"consumed_at": produced_at - minutes(rng.choice((0.01, 4, 200)))}
        elif random_value < 0.07:
            row |= dict(
                zip(
                    ("latitude", "longitude"),
                    rng.choice(((91.0, 181.0), (0.0, 0.0), (95.0, 3.0))),
                )
            )
        elif random_value < 0.10:
            row |= {"navigational_status": rng.choice((1, 1, 1, 2, 6, 9, 14, 15, 200))}
        elif random_value < 0.11:
            row |= {
                "message_id": 18,
                "special_manoeuvre_indicator": 3,
                "timestamp": 62,
                "cog": 400.0,
            }
        dirty_rows.append(row)

        random_value = rng.random()
        if random_value < 0.02:
            dirty_rows.append(row)
        elif random_value < 0.04:
            dirty_rows.append(row | {"sog": 31.5, "raim": rng.random() < 0.5})
        elif random_value < 0.07:
            redelivered_at = row["consumed_at"] + minutes(rng.choice((0.1, 9, 20, 50)))
            dirty_rows.append(
                row
                | rng.choice(({"sog": 102.3}, {"sog": 0.2}, {"latitude": 91.0}))
                | {"consumed_at": redelivered_at}
            )
        elif random_value < 0.09:
            dirty_rows += [
                row | {"produced_at": produced_at + timedelta(seconds=seconds)}
                for seconds in (2, 3.5, 5.500001)
            ]
    return dirty_rows


def _make_boundary_reports() -> list[dict]:
    """Build reports with boundary values and unusual IDs, plus one report with hundreds of duplicates."""
    start = at("2025-02-28 22:00")
    port_position = _get_port_positions(SEA_CENTRES[0])[0]
    minute_offsets = (0, 10, 40, 70, 85, 100)
    rows = [
        make_fix(
            "2710001",
            start + minutes(offset),
            port_position,
            sog=2.0,
            navigational_status=1,
        )
        for offset in minute_offsets
    ]
    rows += [
        make_fix("", start + minutes(offset) + n * _MICROSECOND, port_position, sog=2.0)
        for n, offset in enumerate(minute_offsets)
    ]
    rows += [
        make_fix(user_id, at("2025-02-28 23:30"), (41.05, 28.95))
        for user_id in ("a", "A", "a ", "Å", "𝄞", "￮")
    ]
    rows += [
        make_fix(
            "stale",
            at("2025-02-28 23:30") - _MICROSECOND,
            (41.05, 28.95),
            **NO_READINGS,
        )
    ]
    rows += [
        make_fix("corner", start + minutes(5 * n), position)
        for n, position in enumerate(((90, 180), (-90, -180), (-90, 0)))
    ]
    rows += [
        make_fix("edge", start + minutes(n), (10.0, lon))
        for n, lon in ((2, 180.0), (7, -180.0), (12, 0.0))
    ]
    rows += [
        report("expiring", at("2024-02-28 12:00") + n * _MICROSECOND)
        for n in (-1, 0, 1)
    ]
    rows += [
        report(
            "punctual",
            at("2025-03-01 00:00"),
            at("2025-03-01 00:00") + minutes(n),
            sog=n,
        )
        for n in (0, 15)
    ]
    return rows + [
        report("echo", start, start + minutes(n % 3), sog=n % 7) for n in range(600)
    ]


def _make_topic_records(rng: Random, rows: list[dict]) -> list[dict]:
    valid_row = rows[0]
    payloads = [make_record_payload(row) for row in rows] + [
        make_record_payload(row, sog=3) for row in rows[::9]
    ]
    payloads += [
        None,
        "",
        " ",
        "[]",
        "7",
        "null",
        "{}",
        '"text"',
        make_record_payload(valid_row)[:-9],
        f"[{make_record_payload(valid_row)}]",
    ]
    payloads += [
        f"{make_record_payload(valid_row)} trailing",
        f"\n {make_record_payload(valid_row, note='é' * 5000, Sog='x')}\t",
    ]
    payloads += [
        make_record_payload(valid_row, without=[name])
        for name in ("sog", "user_id", "produced_at")
    ]
    payloads += [
        make_record_payload(valid_row, without=["cog"], message_id="1"),
        make_record_payload(valid_row, without=["sog"], SOG=1.0),
    ]
    edge_case_values = {
        "message_id": (None, 256, -1, 1.0, "1", True, 2**70),
        "user_id": (None, 271000001, "", ["a"], {"a": 1}),
        "latitude": ("41.0", "NaN", 41, [], False),
        "raim": (0, "true"),
        "true_heading": (65535, 65536),
        "rate_of_turn": (-32768, -32769),
        "produced_at": (
            0,
            "",
            "2025-02-30 00:00:00.000000",
            "2025-02-28 23:00:00",
            "2025-02-28T23:00:00.000000",
        ),
    }
    payloads += [
        make_record_payload(valid_row, **{name: value})
        for name, values in edge_case_values.items()
        for value in values
    ]
    rng.shuffle(payloads)
    consumed_at = at("2025-03-01 00:30")
    records = [
        make_topic_record(
            n + n // 50 * 7,
            consumed_at + timedelta(seconds=n // 3),
            payload,
            partition=n // 200,
        )
        for n, payload in enumerate(payloads)
    ]
    return (
        records
        + records[::20]
        + [
            record | {"consumed_at": consumed_at + minutes(90)}
            for record in records[::30]
        ]
    )


def _make_feed_messages(rng: Random, rows: list[dict]) -> list[dict]:
    valid_row = report("2710001", at("2025-02-28 23:00"))
    edge_case_payloads = [
        None,
        "",
        "[1]",
        "{",
        '{"error": "no key"}',
        '{"MessageType": null}',
        '{"MessageType": 5}',
    ]
    edge_case_payloads += [
        json.dumps({"MessageType": "PositionReport", "Message": body})
        for body in (None, {}, [], "x")
    ]
    edge_case_payloads += [
        json.dumps(
            {
                "MessageType": "ShipStaticData",
                "Message": {"ShipStaticData": {"Name": "ÇAĞRI"}},
            }
        )
    ]
    edge_case_payloads += [
        make_message_payload(valid_row).replace(
            '"PositionReport", "Meta', '"positionreport", "Meta'
        )
    ]
    edge_case_payloads += [
        make_message_payload(valid_row, without=["Sog"]),
        make_message_payload(valid_row, without=["Raim"], MessageID="1"),
    ]
    edge_case_values = {
        "UserID": ("2710001", 1.5, 2**63, -5),
        "Timestamp": (256, None),
        "Cog": ("90", 90),
        "Raim": (1,),
    }
    edge_case_payloads += [
        make_message_payload(valid_row, **{key: value})
        for key, values in edge_case_values.items()
        for value in values
    ]
    corners = ((40.87, 28.69), (41.11, 29.14), (41.110001, 29.0), (28.9, 41.0))
    edge_case_payloads += [
        make_message_payload(valid_row, Latitude=latitude, Longitude=longitude)
        for latitude, longitude in corners
    ]

    rows_with_sentinels = [
        row
        | {
            name: sentinel
            for name, sentinel in NO_READINGS.items()
            if rng.random() < 0.3
        }
        for row in rows
    ]
    messages = [
        {"received_at": row["produced_at"], "payload": make_message_payload(row)}
        for row in rows_with_sentinels
    ]
    messages += [
        {
            "received_at": row["produced_at"],
            "payload": make_message_payload(row, Sog=77.7),
        }
        for row in rows[::15]
    ]
    messages += [
        {"received_at": valid_row["produced_at"] + minutes(n), "payload": payload}
        for n, payload in enumerate(edge_case_payloads)
    ]
    return messages + messages[::10]


def _make_registry(rng: Random, user_ids: list[str]) -> list[dict]:
    design_speeds = (14.0, 9.5, 20.0, 0.0, None, float("nan"), float("inf"))
    return [
        {
            "user_id": user_id,
            "vessel_name": rng.choice(("ÖZGÜR ", None, "Twin")),
            "vessel_type": _VESSEL_TYPES[n % len(_VESSEL_TYPES)],
            "length_m": None,
            "engine_kw": rng.choice((900, 4000, 4000, 0, None)),
            "design_speed_kn": design_speeds[n % len(design_speeds)],
        }
        for n, user_id in enumerate([*user_ids[:-1], "never heard", "2710001", "A"])
    ]


def _make_ports() -> list[dict]:
    positions = [
        position for centre in SEA_CENTRES for position in _get_port_positions(centre)
    ]
    ports = [make_port(n, position) for n, position in enumerate(positions, 10)]
    colocated_port = make_port(3, positions[0])
    overlapping_port = make_port(4, destination_point(positions[1], 80, 700), 900.0)
    return [
        *ports,
        colocated_port,
        overlapping_port,
        make_port(5, (-17.0, -179.999), 500.0),
        make_port(6, (-60.0, 0.0), 0.0),
        make_port(7, SEA_CENTRES[0], -1),
    ]


def _make_zones() -> list[dict]:
    def make_star_polygon(centre, num_vertices: int) -> list:
        return [
            destination_point(
                centre, 360 * n / num_vertices + 1, 2500 if n % 2 else 900
            )
            for n in range(num_vertices)
        ]

    base_polygon = make_star_polygon(SEA_CENTRES[0], 10)
    return [
        make_zone(1, "protected", base_polygon),
        make_zone(2, "slow", [*base_polygon[::-1], base_polygon[-1]], limit=10.0),
        make_zone(3, "protected", make_star_polygon(SEA_CENTRES[3], 300), limit=4.0),
        make_zone(
            4,
            "slow",
            [(-17.1, 179.9), (-16.9, 179.9), (-16.9, 179.9999), (-17.1, 179.9999)],
            limit=float("nan"),
        ),
        make_zone(
            5, "anchorage", [(89.9, -170.0), (89.9, 170.0), (89.9999, 0.0)], limit=0.0
        ),
        make_zone(
            6,
            "protected",
            [
                (-17.05, -179.9999),
                (-16.95, -179.9),
                (-17.05, -179.9),
                (-16.95, -179.9999),
            ],
        ),
        make_zone(
            7,
            "Protected",
            [(-45.5, -100.5), (60.5, -100.5), (60.5, 100.5), (-45.5, 100.5)],
        ),
    ]


def _make_boxes() -> list[dict]:
    corners = [
        (40.87, 28.69, 41.11, 29.14),
        (41.11, 28.69, 40.87, 29.14),
        (0, 0, 0, 0),
        (-20, 179.98, -10, -179.98),
    ]
    corners += [(89, 0, 1000, 1000), (41.05, 28.95, 50, 50), (-90, -180, -89, 180)]
    return [
        dict(zip(("box_id", "lat_1", "lon_1", "lat_2", "lon_2"), (9 - n, *box)))
        for n, box in enumerate(corners)
    ]


def _make_runs(rng: Random) -> list[dict]:
    start_times = [
        start + minutes(15 * n)
        for start, duration in _TRAFFIC_PERIODS[1:]
        for n in range(duration // minutes(15) + 1)
    ]
    start_times = [
        start
        for start in start_times
        if not at("2025-02-28 21:20") < start < at("2025-02-28 23:10")
    ]
    start_times += start_times[::7]
    rng.shuffle(start_times)
    return [
        {"run_id": n, "started_at": start, "succeeded": rng.random() < 0.85}
        for n, start in enumerate(start_times)
    ]
