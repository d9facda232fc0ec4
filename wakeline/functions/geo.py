"""Geospatial expressions for coordinates in degrees, using a spherical Earth model."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
KNOT_M_PER_S = 1852 / 3600

# Maximum speed a transponder can report, used as an upper bound on vessel speed.
TOP_SPEED_KN = 102.2


class Point(NamedTuple):
    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the `<prefix>latitude` and `<prefix>longitude` columns."""
    return Point(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


class Box(NamedTuple):
    """A bounding box defined by two opposite corners in any order. Bounds are inclusive."""

    lat_1: float
    lon_1: float
    lat_2: float
    lon_2: float

    def contains(self, point: Point) -> Column:
        return point.latitude.between(
            *sorted((self.lat_1, self.lat_2))
        ) & point.longitude.between(*sorted((self.lon_1, self.lon_2)))


def has_position() -> Column:
    """Check whether a row's latitude and longitude are within their valid ranges."""
    return Box(-90, -180, 90, 180).contains(point_from_columns())


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(b.latitude - a.latitude) / 2)
    lon_term = F.sin(F.radians(b.longitude - a.longitude) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(a.latitude))
        * F.cos(F.radians(b.latitude))
        * lon_term
        * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def radius_to_degrees(latitude: Column, radius_m: Column) -> tuple[Column, Column]:
    """Return the half-height and half-width of a circle's bounding box, in degrees.

    A circle that contains a pole spans all longitudes.
    """
    # Add a tolerance so that rounding errors can't exclude points on the circle's boundary.
    delta_lat = F.least(F.degrees(radius_m / EARTH_RADIUS_M) + 1e-7, F.lit(180.0))
    delta_lon = F.degrees(
        F.asin(
            F.least(
                F.sin(F.radians(delta_lat)) / F.cos(F.radians(latitude)), F.lit(1.0)
            )
        )
    )
    return delta_lat, F.when(F.abs(latitude) + delta_lat >= 90, 180.0).otherwise(
        delta_lon
    )


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle from [-540, 540] to [-180, 180], leaving -180 and 180 unchanged."""
    return (
        F.when(angle > 180, angle - 360)
        .when(angle < -180, angle + 360)
        .otherwise(angle)
    )


def offset_m(origin: Point, target: Point) -> tuple[Column, Column]:
    """Return the (north, east) offset in metres on the local plane at `origin`, wrapping at the antimeridian."""
    north = EARTH_RADIUS_M * F.radians(target.latitude - origin.latitude)
    east = EARTH_RADIUS_M * F.radians(wrap_degrees(target.longitude - origin.longitude))
    return north, east * F.cos(F.radians(origin.latitude))


def apply_offset(origin: Point, north_m: Column, east_m: Column) -> Point:
    """Shift `origin` by an offset in metres, keeping coordinates in range. Inverse of `offset_m`."""
    latitude = origin.latitude + F.degrees(north_m / EARTH_RADIUS_M)
    longitude = origin.longitude + F.degrees(
        east_m / (EARTH_RADIUS_M * F.cos(F.radians(origin.latitude)))
    )
    return Point(clamp(latitude, -90, 90), F.pmod(longitude + 180, F.lit(360)) - 180)


def bearing(origin: Point, target: Point) -> Column:
    """Return the bearing to a nearby `target` in degrees clockwise from north, in [-180, 180]."""
    north, east = offset_m(origin, target)
    return F.degrees(F.atan2(east, north))


def velocity_m_per_s(speed_kn: Column, course: Column) -> tuple[Column, Column]:
    """Return the (north, east) velocity components in metres per second."""
    speed = speed_kn.cast("double") * KNOT_M_PER_S
    angle = F.radians(course.cast("double"))
    return speed * F.cos(angle), speed * F.sin(angle)


def between(a: Point, b: Point, fraction: Column) -> Point:
    """Linearly interpolate coordinates from `a` to `b` by `fraction`, crossing the antimeridian if shorter."""
    longitude = a.longitude + wrap_degrees(b.longitude - a.longitude) * fraction
    return Point(
        a.latitude + (b.latitude - a.latitude) * fraction, wrap_degrees(longitude)
    )


def to_ecef(point: Point) -> list[Column]:
    """Convert to Earth-centred (ECEF) coordinates in metres, which are continuous at the poles and antimeridian."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the `cell_y` and `cell_x` grid indices of a row's position."""
    return [
        F.floor(degrees * cells_per_degree).cast("int").alias(name)
        for name, degrees in zip(
            ("cell_y", "cell_x"), point_from_columns(), strict=True
        )
    ]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high], preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
