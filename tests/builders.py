"""Builders for test input rows. All vessels, ports and payloads in the tests are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schemas import INPUT_SCHEMAS, RAW_SCHEMA, REPORT_FIELDS

Place = tuple[float, float]

RADIUS_M = 6_371_000
KNOT = 1852 / 3600
NO_READINGS = {"sog": 102.3, "cog": 360.0, "true_heading": 511, "rate_of_turn": -128}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def report(
    user_id: str, produced_at: datetime, consumed_at: datetime | None = None, **fields
) -> dict:
    """Build a raw position report with default values, overridden by `fields`."""
    return {
        "produced_at": produced_at,
        "consumed_at": consumed_at or produced_at + timedelta(milliseconds=300),
        "message_id": 1,
        "user_id": user_id,
        "longitude": 28.9,
        "latitude": 41.0,
        "position_accuracy": True,
        "raim": False,
        "timestamp": 59,
        "cog": 90.0,
        "sog": 10.0,
        "true_heading": 90,
        "rate_of_turn": 0,
        "navigational_status": 0,
        "special_manoeuvre_indicator": 0,
    } | fields


def make_fix(user_id: str, produced_at: datetime, place: Place, **fields) -> dict:
    return report(user_id, produced_at, latitude=place[0], longitude=place[1], **fields)


def make_port(port_id: int, place: Place, radius_m: float = 1000.0) -> dict:
    return {
        "port_id": port_id,
        "port_name": None,
        "latitude": place[0],
        "longitude": place[1],
        "radius_m": radius_m,
    }


def make_zone(
    zone_id: int, kind: str, vertices: Iterable[Place], limit: float | None = None
) -> dict:
    ring = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in vertices
    ]
    return {
        "zone_id": zone_id,
        "zone_name": None,
        "zone_kind": kind,
        "speed_limit_kn": limit,
        "ring": ring,
    }


def make_record_payload(row: dict, without: Sequence[str] = (), **changes) -> str:
    """Serialize a report as the JSON payload of a topic record."""
    fields = {field.name: row[field.name] for field in REPORT_FIELDS}
    fields |= {
        "produced_at": row["produced_at"].strftime("%Y-%m-%d %H:%M:%S.%f")
    } | changes
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def make_message_payload(row: dict, without: Sequence[str] = (), **changes) -> str:
    """Serialize a report as the JSON payload of a feed message."""
    fields = (
        {field.feed_key: row[field.name] for field in REPORT_FIELDS}
        | {"UserID": int(row["user_id"])}
        | changes
    )
    body = {key: value for key, value in fields.items() if key not in without}
    return json.dumps(
        {
            "Message": {"PositionReport": body},
            "MessageType": "PositionReport",
            "MetaData": {},
        }
    )


def make_topic_record(
    offset: int, consumed_at: datetime, payload: str | None, partition: int = 0
) -> dict:
    return {
        "record_offset": offset,
        "topic_partition": partition,
        "consumed_at": consumed_at,
        "payload": payload,
    }


def make_arrow_table(rows: Sequence[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame_of(
    spark: SparkSession, rows: Sequence[dict], schema: str = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def metres(a: Place, b: Place) -> float:
    """Return the great-circle (haversine) distance in metres."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lat_term = math.sin((lat_b - lat_a) / 2)
    lon_term = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * RADIUS_M
        * math.asin(
            min(
                1.0,
                math.sqrt(
                    lat_term**2 + math.cos(lat_a) * math.cos(lat_b) * lon_term**2
                ),
            )
        )
    )


def course_to(a: Place, b: Place) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    east = math.sin(lon_b - lon_a) * math.cos(lat_b)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    return math.degrees(math.atan2(east, north)) % 360


def destination_point(place: Place, course: float, distance_m: float) -> Place:
    """Return the point `distance_m` from `place` along the great circle with initial bearing `course`."""
    (lat, lon), bearing, arc = (
        map(math.radians, place),
        math.radians(course),
        distance_m / RADIUS_M,
    )
    sin_dest_lat = math.sin(lat) * math.cos(arc) + math.cos(lat) * math.sin(
        arc
    ) * math.cos(bearing)
    dlon = math.atan2(
        math.sin(bearing) * math.sin(arc) * math.cos(lat),
        math.cos(arc) - math.sin(lat) * sin_dest_lat,
    )
    return (
        math.degrees(math.asin(max(-1.0, min(1.0, sin_dest_lat)))),
        (math.degrees(lon + dlon) + 180) % 360 - 180,
    )


def make_passage_reports(
    user_id: str,
    start: datetime,
    route: Sequence[Place],
    knots: float,
    every: timedelta,
    **fields,
) -> list:
    """Build reports for a vessel sailing along `route` at a constant speed."""
    rows = []
    position = route[0]
    step_m = knots * KNOT * every.total_seconds()
    for waypoint in route[1:]:
        while metres(position, waypoint) > step_m:
            course = course_to(position, waypoint)
            rows.append(
                make_fix(
                    user_id,
                    start + len(rows) * every,
                    position,
                    sog=knots,
                    cog=round(course, 1) % 360,
                    **fields,
                )
            )
            position = destination_point(position, course, step_m)
    return rows


def make_stationary_reports(
    user_id: str,
    start: datetime,
    place: Place,
    count: int,
    every: timedelta,
    status: int = 5,
) -> list[dict]:
    """Build reports for a stationary vessel."""
    return [
        make_fix(user_id, start + n * every, place, sog=0.0, navigational_status=status)
        for n in range(count)
    ]


def generate_shuttle_reports(
    user_id: str,
    start: datetime,
    route: Sequence[Place],
    knots: float,
    every: timedelta,
    **fields,
) -> Iterator[dict]:
    """Yield reports indefinitely for a vessel that shuttles along `route`, mooring for 15 minutes at each end."""
    while True:
        moored = make_stationary_reports(
            user_id, start, route[0], math.ceil(minutes(15) / every) + 1, every
        )
        rows = moored + make_passage_reports(
            user_id, start + len(moored) * every, route, knots, every, **fields
        )
        yield from rows
        start = start + len(rows) * every
        route = route[::-1]
