"""Boundary-case tests for time and geospatial expressions."""

from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.builders import at, metres
from wakeline.functions import clock, geo
from wakeline.functions.codes import status_label


@pytest.fixture(scope="module")
def value_of(spark):
    """Evaluate an expression in a session whose time zone has a large UTC offset and observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return (
        lambda expression: session.range(1).select(expression).toArrow()[0][0].as_py()
    )


def timestamp_literal(text: str) -> Column:
    return clock.timestamp_lit(at(text))


def place(latitude: float, longitude: float) -> geo.Point:
    return geo.Point(F.lit(latitude), F.lit(longitude))


def test_hour_day_and_month_use_utc(value_of):
    month_end = timestamp_literal("2024-01-31 23:59:59.999999")
    assert value_of(clock.floor_to(month_end, clock.HOUR)) == at("2024-01-31 23:00")
    assert value_of(clock.utc_day(month_end)) == date(2024, 1, 31)
    assert value_of(clock.yyyymm(month_end)) == 202401
    assert value_of(
        clock.floor_to(timestamp_literal("1969-12-31 23:59:59.5"), clock.HOUR)
    ) == at("1969-12-31 23:00")


def test_add_one_year_handles_leap_day(value_of):
    assert value_of(clock.add_one_year(timestamp_literal("2024-02-29 23:30"))) == at(
        "2025-02-28 23:30"
    )


def test_record_time_is_parsed_as_utc_in_local_dst_gap(value_of):
    assert value_of(clock.parse_record_time(F.lit("2024-10-06 02:15:00.000001"))) == at(
        "2024-10-06 02:15:00.000001"
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [((0, 179.9), (0, -179.9)), ((89.9, 0), (89.9, 180)), ((10, 20), (-10, -160))],
)
def test_distance_handles_antimeridian_pole_and_antipodes(value_of, a, b):
    assert value_of(geo.distance_m(place(*a), place(*b))) == pytest.approx(metres(a, b))


def test_interpolation_takes_shortest_path_across_antimeridian(value_of):
    assert value_of(
        geo.between(place(0, 179), place(0, -179), F.lit(0.75)).longitude
    ) == pytest.approx(-179.5)


def test_apply_offset_inverts_offset_m(value_of):
    origin = place(60, 179.99)
    restored_point = geo.apply_offset(
        origin, *geo.offset_m(origin, place(60.01, -179.98))
    )
    assert [value_of(degrees) for degrees in restored_point] == pytest.approx(
        [60.01, -179.98]
    )


def test_unknown_status_codes_get_default_label(value_of):
    labels = [value_of(status_label(F.lit(code))) for code in (14, 9, 15, 255)]
    assert labels == ["AIS-SART is active", *["Not defined"] * 3]
