"""Geodesy on the WGS 84 ellipsoid as Spark column expressions.

* UTM forward and inverse by the Krueger series (Karney 2011), to third order
  in the third flattening n; truncation error is below 0.1 mm.
* Metre lengths of one degree of latitude and longitude.
* The authalic latitude, for areas on the equal-area sphere.
* Geodesic distance by Vincenty's inverse method, vectorised with NumPy in an
  Arrow-batched pandas UDF (the iteration has no closed column form).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ecospark.functions.columns import col
from ecospark.session import ship_by_value

# The pandas UDF below runs in executor Python processes; ship this module's
# code with it so executors need no installed copy of the package.
ship_by_value(sys.modules[__name__])

# WGS 84 ellipsoid constants.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)
ECC = math.sqrt(E2)
N3 = FLATTENING / (2 - FLATTENING)
# UTM constants: scale on the central meridian, false easting, southern false northing.
K0 = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_SOUTH = 10000000.0
# Rectifying radius.
RECT_A = A_AXIS / (1 + N3) * (1 + N3 ** 2 / 4 + N3 ** 4 / 64)
_n = N3
# Krueger series coefficients: forward (alpha), inverse (beta), conformal to geodetic (delta).
ALPHA = (_n / 2 - 2 * _n ** 2 / 3 + 5 * _n ** 3 / 16,
         13 * _n ** 2 / 48 - 3 * _n ** 3 / 5,
         61 * _n ** 3 / 240)
BETA = (_n / 2 - 2 * _n ** 2 / 3 + 37 * _n ** 3 / 96,
        _n ** 2 / 48 + _n ** 3 / 15,
        17 * _n ** 3 / 480)
DELTA = (2 * _n - 2 * _n ** 2 / 3 - 2 * _n ** 3,
         7 * _n ** 2 / 3 - 8 * _n ** 3 / 5,
         56 * _n ** 3 / 15)
# Radius of the sphere with the ellipsoid's surface area.
AUTHALIC_RADIUS = 6371007.2


def utm_zone_meridian(epsg: str | Column) -> Column:
    """Central meridian in degrees of a UTM EPSG code (326zz north, 327zz south)."""
    zone = col(epsg) % 100
    return zone * 6 - 183


def utm_is_south(epsg: str | Column) -> Column:
    return (col(epsg) / 100).cast("int") == 327


def utm_forward(lon: str | Column, lat: str | Column, epsg: str | Column) -> tuple[Column, Column]:
    """(easting, northing) in metres of a WGS 84 point in the UTM zone ``epsg``."""
    phi = F.radians(col(lat))
    dlam = F.radians(col(lon) - utm_zone_meridian(epsg))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - ECC * F.atanh(ECC * sin_phi))
    xi_p = F.atan2(t, F.cos(dlam))
    eta_p = F.atanh(F.sin(dlam) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(ALPHA, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    easting = FALSE_EASTING + K0 * RECT_A * eta
    northing = K0 * RECT_A * xi + F.when(utm_is_south(epsg), FALSE_NORTHING_SOUTH).otherwise(0.0)
    return easting, northing


def utm_inverse(easting: str | Column, northing: str | Column,
                epsg: str | Column) -> tuple[Column, Column]:
    """(lon, lat) in degrees of a UTM coordinate of zone ``epsg``."""
    n0 = F.when(utm_is_south(epsg), FALSE_NORTHING_SOUTH).otherwise(0.0)
    xi = (col(northing) - n0) / (K0 * RECT_A)
    eta = (col(easting) - FALSE_EASTING) / (K0 * RECT_A)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(DELTA, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lon = utm_zone_meridian(epsg) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(phi)


def web_mercator(lon: str | Column, lat: str | Column) -> tuple[Column, Column]:
    """(x, y) in metres of a WGS 84 point in the spherical map projection EPSG:3857."""
    return (F.lit(A_AXIS) * F.radians(col(lon)),
            F.lit(A_AXIS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(col(lat)) / 2)))


def meridian_degree_m(lat: str | Column) -> Column:
    """Metres in one degree of latitude at ``lat``."""
    s = F.sin(F.radians(col(lat)))
    return F.lit(math.pi / 180 * A_AXIS * (1 - E2)) / F.pow(1 - E2 * s * s, 1.5)


def parallel_degree_m(lat: str | Column) -> Column:
    """Metres in one degree of longitude at ``lat``."""
    phi = F.radians(col(lat))
    s = F.sin(phi)
    return F.lit(math.pi / 180 * A_AXIS) * F.cos(phi) / F.sqrt(1 - E2 * s * s)


def _q(sin_phi):
    return (1 - E2) * (sin_phi / (1 - E2 * sin_phi * sin_phi)
                       - 1 / (2 * ECC) * F.ln((1 - ECC * sin_phi) / (1 + ECC * sin_phi)))


Q_POLE = (1 - E2) * (1 / (1 - E2) - 1 / (2 * ECC) * math.log((1 - ECC) / (1 + ECC)))


def sin_authalic_latitude(lat: str | Column) -> Column:
    """sin of the authalic latitude: areas on the authalic sphere equal ellipsoid areas."""
    return _q(F.sin(F.radians(col(lat)))) / F.lit(Q_POLE)


def vincenty_inverse(lon1, lat1, lon2, lat2, iterations: int = 200):
    """Geodesic distance in metres between NumPy arrays of WGS 84 points."""
    a, f = A_AXIS, FLATTENING
    b = a * (1 - f)
    lon1, lat1, lon2, lat2 = (np.radians(np.asarray(v, dtype=float)) for v in (lon1, lat1, lon2, lat2))
    big_l = lon2 - lon1
    u1 = np.arctan((1 - f) * np.tan(lat1))
    u2 = np.arctan((1 - f) * np.tan(lat2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros_like(lam)
    for _ in range(iterations):
        sl, cl = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cos_sigma = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sl / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        lam_new = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        done = np.nanmax(np.abs(lam_new - lam)) < 1e-13 if lam.size else True
        lam = lam_new
        if done:
            break
    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    return b * big_a * (sigma - d_sigma)


@pandas_udf(DoubleType())
def geodesic_distance_m(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series,
                        lat2: pd.Series) -> pd.Series:
    """Ellipsoidal geodesic distance in metres (Vincenty), per Arrow batch."""
    return pd.Series(vincenty_inverse(lon1.values, lat1.values, lon2.values, lat2.values))
