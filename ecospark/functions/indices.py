"""Spectral indices and band maps of Landsat 5, 7 and 8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecospark.functions.columns import col

HARMONISED_BANDS = ("blue", "green", "red", "nir", "swir1", "swir2")
# Source band of each common band name, per sensor (Landsat 8 numbers its bands one higher).
BAND_MAP = {
    "LT05": ("b1", "b2", "b3", "b4", "b5", "b7"),
    "LE07": ("b1", "b2", "b3", "b4", "b5", "b7"),
    "LC08": ("b2", "b3", "b4", "b5", "b6", "b7"),
}
RAW_BANDS = ("b1", "b2", "b3", "b4", "b5", "b6", "b7")


def harmonised_band(name: str, sensor: str | Column = "sensor") -> Column:
    """The raw band column that holds common band ``name`` for the row's sensor."""
    i = HARMONISED_BANDS.index(name)
    expr = None
    for s, bands in BAND_MAP.items():
        cond = col(sensor) == s
        expr = F.when(cond, F.col(bands[i])) if expr is None else expr.when(cond, F.col(bands[i]))
    return expr


def ndvi(nir: str | Column = "nir", red: str | Column = "red") -> Column:
    """(NIR - red) / (NIR + red); NULL when an input is NULL or the divisor is 0."""
    n, r = col(nir).cast("double"), col(red).cast("double")
    return F.try_divide(n - r, n + r)


def evi(nir: str | Column = "nir", red: str | Column = "red", blue: str | Column = "blue",
        scale: float = 1.0) -> Column:
    """2.5 (NIR - red) / (NIR + 6 red - 7.5 blue + 1), bands multiplied by ``scale``.

    The default scale keeps bands as stored; pass 1e-4 to work in reflectance.
    """
    n, r, b = (col(c).cast("double") * F.lit(scale) for c in (nir, red, blue))
    return F.try_divide(F.lit(2.5) * (n - r), n + 6 * r - 7.5 * b + 1)


def northness(aspect: str | Column) -> Column:
    """(cos(aspect) + 1) / 2: 1 faces north, 0 faces south."""
    return (F.cos(F.radians(col(aspect))) + 1) / 2
