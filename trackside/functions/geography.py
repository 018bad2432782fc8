"""Column expressions for distances, border crossings and the target's distance bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.domain import (
    DIFFICULT,
    DIFFICULT_MIN_KM,
    NOT_RELEVANT,
    POSSIBLE,
    POSSIBLE_MIN_KM,
)
from trackside.functions import ColumnOrName, as_column
from trackside.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance for coordinates in degrees; null unless all four are finite."""
    delta_lat = as_column(to_lat) - as_column(from_lat)
    delta_lon = as_column(to_lon) - as_column(from_lon)
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    haversine = _haversine(delta_lat) + cos_lat_product * _haversine(delta_lon)
    # Clamp to [0, 1] for rounding errors at antipodes. `least` skips nulls, hence the guard below.
    central_angle = 2 * F.asin(
        F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine)))
    )
    return F.when(
        is_finite(delta_lat) & is_finite(delta_lon), EARTH_RADIUS_KM * central_angle
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def distance_band(distance_km: ColumnOrName) -> Column:
    """Map a distance to its target class; null if the distance is null or not finite."""
    distance = as_column(distance_km)
    band = (
        F.when(distance < DIFFICULT_MIN_KM, NOT_RELEVANT)
        .when(distance < POSSIBLE_MIN_KM, DIFFICULT)
        .otherwise(POSSIBLE)
    )
    return F.when(is_finite(distance), band)


def replaces_flights(band: ColumnOrName) -> Column:
    """Return the binary target: 1 for the longest band, 0 for the others, null for null input."""
    return (as_column(band) == POSSIBLE).cast("int")


def speed_kmh(distance_km: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the average speed; null if either input is null or the duration is not positive."""
    minutes = as_column(minutes)
    return F.when(minutes > 0, as_column(distance_km) / minutes * 60)


def crosses_border(from_country: ColumnOrName, to_country: ColumnOrName) -> Column:
    """Return 1.0 if the countries differ, 0.0 if they match, or null if either is null."""
    return (as_column(from_country) != as_column(to_country)).cast("double")


def country_pair(from_country: ColumnOrName, to_country: ColumnOrName) -> Column:
    """Return a country pair such as `FR-DE`, or null if either country is null."""
    return F.concat(from_country, F.lit("-"), to_country)
