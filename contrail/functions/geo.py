"""Great-circle geometry as plain Column arithmetic (stays in codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL or NaN.

    The haversine term is clamped to 1 so antipodal points give half the
    circumference instead of NaN. ``least`` ignores NULLs, so the NULL guard
    has to be explicit.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2
    half_dlambda = F.radians(lon2 - lon1) / 2
    hav = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2)
    total = lat1 + lon1 + lat2 + lon2  # NULL or NaN if any of them is
    known = total.isNotNull() & ~F.isnan(total)
    return F.when(known, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav, F.lit(1.0)))))
