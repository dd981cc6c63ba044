"""Coordinate checks and the weather grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.settings import LATITUDE_RANGE, LONGITUDE_RANGE, WEATHER_CELLS_PER_DEGREE

EARTH_RADIUS_KM = 6371.0


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_coordinates(lat: Column | str, lng: Column | str) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], inclusive; null or NaN is invalid."""
    la, lo = _col(lat), _col(lng)
    ok = (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & la.between(*LATITUDE_RANGE) & lo.between(*LONGITUDE_RANGE)
    )
    return F.coalesce(ok, F.lit(False))


def grid_cell_centre(col: Column | str, cells_per_degree: int = WEATHER_CELLS_PER_DEGREE) -> Column:
    """Centre of the grid cell holding a coordinate: (floor(n * x) + 0.5) / n."""
    n = cells_per_degree
    return (F.floor(_col(col) * n) + F.lit(0.5)) / F.lit(float(n))


def great_circle_km(lat_a: Column | str, lng_a: Column | str, lat_b: Column | str,
                    lng_b: Column | str) -> Column:
    """Great-circle distance in km between two points in degrees, by the haversine formula."""
    phi_a, phi_b = F.radians(_col(lat_a)), F.radians(_col(lat_b))
    half_lat = (phi_b - phi_a) / 2
    half_lng = (F.radians(_col(lng_b)) - F.radians(_col(lng_a))) / 2
    h = F.sin(half_lat) ** 2 + F.cos(phi_a) * F.cos(phi_b) * F.sin(half_lng) ** 2
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)
