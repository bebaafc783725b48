"""Distances and directions on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The Earth's radius behind every published distance.
EARTH_RADIUS_KM = 6373.0

# The names of the columns that hold a latitude and a longitude in degrees.
Point = tuple[str, str]

# Where a flight record keeps the aircraft's position.
POSITION: Point = ("latitude", "longitude")

# Where a lookup keeps an airport's position.
AIRPORT_POINT: Point = ("latitude_deg", "longitude_deg")


def great_circle_km(
    start: Point, end: Point, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """The haversine distance as a double; null if a coordinate is null.

    Floating-point error can push the haversine just outside [0, 1], for antipodes above all.
    Both roots are guarded, because a NaN would win every maximum.
    """
    (lat_a, lon_a), (lat_b, lon_b) = _radians(start), _radians(end)
    haversine = (
        f"pow(sin(({lat_b} - {lat_a}) / 2), 2)"
        f" + cos({lat_a}) * cos({lat_b}) * pow(sin(({lon_b} - {lon_a}) / 2), 2)"
    )
    half_angle = f"atan2(sqrt(abs({haversine})), sqrt(greatest(1 - ({haversine}), 0)))"
    return expr(f"{half_angle} * {2 * radius_km}")


def bearing(start: Point, end: Point) -> Column:
    """The initial course from ``start`` to ``end``, in radians clockwise from north."""
    (lat_a, lon_a), (lat_b, lon_b) = _radians(start), _radians(end)
    east = f"cos({lat_b}) * sin({lon_b} - {lon_a})"
    north = f"cos({lat_a}) * sin({lat_b}) - sin({lat_a}) * cos({lat_b}) * cos({lon_b} - {lon_a})"
    return expr(f"atan2({east}, {north})")


def cartesian_km(point: Point) -> list[Column]:
    """Earth-centred x, y and z, in which neither the poles nor the 180th meridian are special."""
    lat, lon = _radians(point)
    directions = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return [expr(f"{direction} * {EARTH_RADIUS_KM}") for direction in directions]


def is_valid_coordinate(point: Point = POSITION) -> Column:
    """Whether both coordinates are in range: false for NaN, and never true for null."""
    latitude, longitude = point
    return expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def has_valid_position() -> Column:
    """Whether a record has a real position. The feed writes (0, 0) where it has none."""
    return is_valid_coordinate() & expr("latitude != 0 OR longitude != 0")


def _radians(point: Point) -> list[str]:
    return [f"radians({name})" for name in point]
