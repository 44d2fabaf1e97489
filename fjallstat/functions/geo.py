"""Great-circle distances, as a native column expression and between arrays of points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by every distance-based job.
EARTH_RADIUS_KM = 6367.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points in decimal degrees.

    ``2 R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``.
    Rounding can push the inner term a hair above 1 for antipodal points,
    which would make ``asin`` NaN; it is clamped with ``when`` because
    ``least(1, NULL)`` would turn a null coordinate into a distance.
    """
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def distance_matrix_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """:func:`haversine_km` from each of the first points (rows) to each of the second (columns)."""
    km, apart = np.zeros((2, len(lat1), len(lat2)))
    for a, b in zip(_on_unit_sphere(lat1, lon1), _on_unit_sphere(lat2, lon2)):
        np.subtract(a[:, None], b, out=apart)
        km += np.square(apart, out=apart)
    # Half the chord is the sine of half the angle.
    np.minimum(np.sqrt(np.divide(km, 4.0, out=km), out=km), 1.0, out=km)
    return np.multiply(np.arcsin(km, out=km), 2.0 * EARTH_RADIUS_KM, out=km)


def _on_unit_sphere(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Position on the unit sphere, used to bucket stations into 3-D grid cells."""
    rlat, rlon = F.radians(lat), F.radians(lon)
    return F.cos(rlat) * F.cos(rlon), F.cos(rlat) * F.sin(rlon), F.sin(rlat)
