"""ETRS-TM35FIN (the Finnish national grid, EPSG:3067) to and from WGS84
longitude and latitude, as column expressions.

The transverse Mercator mapping uses Krüger's series to fourth order in the
third flattening n (Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 85, 2011), which is accurate to well under a
millimetre over the whole grid. ETRS89 and WGS84 are taken as the same datum.
Each function adds its output columns in stages so that Catalyst can share
the intermediate terms instead of repeating them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and the TM35FIN projection parameters.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1.0 / 298.257222101
SCALE_FACTOR = 0.9996
CENTRAL_MERIDIAN_DEG = 27.0
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0

_n = FLATTENING / (2.0 - FLATTENING)
_E = math.sqrt(FLATTENING * (2.0 - FLATTENING))
_K = SCALE_FACTOR * SEMI_MAJOR_AXIS / (1.0 + _n) * (1.0 + _n ** 2 / 4.0 + _n ** 4 / 64.0)
_LON0 = math.radians(CENTRAL_MERIDIAN_DEG)

# Krüger series coefficients, j = 1..4: alpha for the forward mapping, beta for
# the inverse, delta from conformal to geodetic latitude.
_ALPHA = (
    _n / 2 - 2 * _n ** 2 / 3 + 5 * _n ** 3 / 16 + 41 * _n ** 4 / 180,
    13 * _n ** 2 / 48 - 3 * _n ** 3 / 5 + 557 * _n ** 4 / 1440,
    61 * _n ** 3 / 240 - 103 * _n ** 4 / 140,
    49561 * _n ** 4 / 161280,
)
_BETA = (
    _n / 2 - 2 * _n ** 2 / 3 + 37 * _n ** 3 / 96 - _n ** 4 / 360,
    _n ** 2 / 48 + _n ** 3 / 15 - 437 * _n ** 4 / 1440,
    17 * _n ** 3 / 480 - 37 * _n ** 4 / 840,
    4397 * _n ** 4 / 161280,
)
_DELTA = (
    2 * _n - 2 * _n ** 2 / 3 - 2 * _n ** 3 + 116 * _n ** 4 / 45,
    7 * _n ** 2 / 3 - 8 * _n ** 3 / 5 - 227 * _n ** 4 / 45,
    56 * _n ** 3 / 15 - 136 * _n ** 4 / 35,
    4279 * _n ** 4 / 630,
)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _tmp() -> str:
    return "_prj_" + uuid.uuid4().hex[:8]


def grid_to_lonlat(df: DataFrame, x: str = "x", y: str = "y", lon: str = "longitude",
                   lat: str = "latitude") -> DataFrame:
    """Adds WGS84 longitude and latitude in degrees for grid columns x, y (metres).

    Null coordinates give null; points far off the grid are still projected.
    """
    xi, eta, xi2, eta2, chi = (_tmp() for _ in range(5))
    out = df.withColumns({
        xi: (F.col(y) - _lit(FALSE_NORTHING)) / _lit(_K),
        eta: (F.col(x) - _lit(FALSE_EASTING)) / _lit(_K),
    })
    xi_terms = F.col(xi)
    eta_terms = F.col(eta)
    for j, b in enumerate(_BETA, start=1):
        xi_terms = xi_terms - _lit(b) * F.sin(_lit(2 * j) * F.col(xi)) * F.cosh(_lit(2 * j) * F.col(eta))
        eta_terms = eta_terms - _lit(b) * F.cos(_lit(2 * j) * F.col(xi)) * F.sinh(_lit(2 * j) * F.col(eta))
    out = out.withColumns({xi2: xi_terms, eta2: eta_terms})
    out = out.withColumn(chi, F.asin(F.sin(F.col(xi2)) / F.cosh(F.col(eta2))))
    phi = F.col(chi)
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + _lit(d) * F.sin(_lit(2 * j) * F.col(chi))
    lam = _lit(_LON0) + F.atan2(F.sinh(F.col(eta2)), F.cos(F.col(xi2)))
    out = out.withColumns({lon: F.degrees(lam), lat: F.degrees(phi)})
    return out.drop(xi, eta, xi2, eta2, chi)


def lonlat_to_grid(df: DataFrame, lon: str = "lon", lat: str = "lat", x: str = "x",
                   y: str = "y") -> DataFrame:
    """Adds grid easting x and northing y in metres for WGS84 columns in degrees."""
    t, dl, xi, eta = (_tmp() for _ in range(4))
    sin_phi = F.sin(F.radians(F.col(lat)))
    out = df.withColumns({
        t: F.sinh(F.atanh(sin_phi) - _lit(_E) * F.atanh(_lit(_E) * sin_phi)),
        dl: F.radians(F.col(lon)) - _lit(_LON0),
    })
    out = out.withColumns({
        xi: F.atan2(F.col(t), F.cos(F.col(dl))),
        eta: F.atanh(F.sin(F.col(dl)) / F.sqrt(_lit(1.0) + F.col(t) * F.col(t))),
    })
    east = F.col(eta)
    north = F.col(xi)
    for j, a in enumerate(_ALPHA, start=1):
        east = east + _lit(a) * F.cos(_lit(2 * j) * F.col(xi)) * F.sinh(_lit(2 * j) * F.col(eta))
        north = north + _lit(a) * F.sin(_lit(2 * j) * F.col(xi)) * F.cosh(_lit(2 * j) * F.col(eta))
    out = out.withColumns({
        x: _lit(FALSE_EASTING) + _lit(_K) * east,
        y: _lit(FALSE_NORTHING) + _lit(_K) * north,
    })
    return out.drop(t, dl, xi, eta)


def plain_decimal(v: Column, decimals: int) -> Column:
    """``v`` rounded to ``decimals`` places as plain decimal text, without trailing zeros and never
    in exponent form: 27.0, 24.1234568, 0.00001. NaN gives 'NaN'."""
    fixed = F.round(v, decimals).cast(f"decimal(38,{decimals})").cast("string")
    text = F.regexp_replace(F.regexp_replace(fixed, r"0+\z", ""), r"\.\z", ".0")
    return F.when(F.isnan(v), F.lit("NaN")).otherwise(text)


def lonlat_label(lon: str | Column, lat: str | Column, decimals: int = 7) -> Column:
    """'(lon,lat)' with both rounded to ``decimals`` places, the default label of a point."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return F.concat(F.lit("("), plain_decimal(lon_c, decimals), F.lit(","), plain_decimal(lat_c, decimals),
                    F.lit(")"))
