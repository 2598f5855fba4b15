"""Column functions against closed-form values and NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecospark.functions import columns as C
from ecospark.functions import geodesy as G
from ecospark.functions import indices as I


def test_decode_ordinal_date(spark):
    rows = [("1996,007",), ("1996,7",), (" 2000 , 60 ",), ("2001,60",), ("2000,366",), ("bad",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(
        C.decode_ordinal_date("t")).collect()]
    assert got == [dt.date(1996, 1, 7), dt.date(1996, 1, 7), dt.date(2000, 2, 29),
                   dt.date(2001, 3, 1), dt.date(2000, 12, 31), None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in df.select(C.nan_to_null("v")).collect()] == [1.5, None, None]


def test_seeded_uniform_is_stable_and_open(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    u = [r[0] for r in df.select(C.seeded_uniform("k")).collect()]
    again = [r[0] for r in df.repartition(7).select(C.seeded_uniform("k")).collect()]
    assert sorted(u) == sorted(again)
    assert all(0 < v < 1 for v in u)
    assert 0.45 < float(np.mean(u)) < 0.55


def test_seasons(spark):
    dates = [dt.date(2001, 12, 15), dt.date(2002, 1, 3), dt.date(2002, 3, 1), dt.date(2002, 11, 30)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(C.meteorological_season_start("d").alias("s")).select(
        "s", C.meteorological_season_name("s")).collect()
    assert [(r[0], r[1]) for r in got] == [
        (dt.date(2001, 12, 1), "DJF"), (dt.date(2001, 12, 1), "DJF"),
        (dt.date(2002, 3, 1), "MAM"), (dt.date(2002, 9, 1), "SON")]


def test_month_range_wraps(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int")
    wrapped = [r[0] for r in df.select(C.in_month_range("m", F.lit(10), F.lit(4))).collect()]
    assert wrapped == [m >= 10 or m <= 4 for m in range(1, 13)]


def test_indices_match_numpy(spark):
    rng = np.random.default_rng(3)
    bands = rng.integers(0, 10000, size=(50, 3))
    df = spark.createDataFrame([tuple(int(v) for v in row) for row in bands] + [(0, 0, 0)],
                               "nir int, red int, blue int")
    got = df.select(I.ndvi(), I.evi(scale=1e-4)).collect()
    nir, red, blue = bands[:, 0].astype(float), bands[:, 1].astype(float), bands[:, 2].astype(float)
    exp_ndvi = (nir - red) / (nir + red)
    n, r, b = nir * 1e-4, red * 1e-4, blue * 1e-4
    exp_evi = 2.5 * (n - r) / (n + 6 * r - 7.5 * b + 1)
    assert np.allclose([g[0] for g in got[:-1]], exp_ndvi)
    assert np.allclose([g[1] for g in got[:-1]], exp_evi)
    assert got[-1][0] is None


def test_utm_on_central_meridian(spark):
    # Northing on the central meridian is k0 times the meridian arc.
    df = spark.createDataFrame([(3.0, 0.0, 32631), (3.0, 45.0, 32631), (-57.0, -10.0, 32721)],
                               "lon double, lat double, epsg int")
    e, n = G.utm_forward("lon", "lat", F.col("epsg"))
    got = df.select(e, n).collect()
    assert got[0][0] == pytest.approx(500000.0, abs=1e-6) and got[0][1] == pytest.approx(0, abs=1e-6)
    assert got[1][1] == pytest.approx(0.9996 * 4984944.378, abs=0.01)
    assert got[2][1] == pytest.approx(10000000.0 - 0.9996 * 1105854.833, abs=0.01)


def test_utm_round_trip(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(300):
        zone = int(rng.integers(1, 61))
        lat = float(rng.uniform(-79, 83))
        lon = zone * 6 - 183 + float(rng.uniform(-3, 3))
        rows.append((lon, lat, (32600 if lat >= 0 else 32700) + zone))
    df = spark.createDataFrame(rows, "lon double, lat double, epsg int")
    e, n = G.utm_forward("lon", "lat", F.col("epsg"))
    lon2, lat2 = G.utm_inverse(e, n, F.col("epsg"))
    for r in df.select("lon", "lat", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        assert r.lon2 == pytest.approx(r.lon, abs=1e-8)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-8)


def test_vincenty_known_line():
    # Flinders Peak to Buninyong, the classic test line of Vincenty's method.
    def dms(d, m, s):
        return math.copysign(abs(d) + m / 60 + s / 3600, d)
    d = G.vincenty_inverse([dms(144, 25, 29.52440)], [dms(-37, 57, 3.72030)],
                           [dms(143, 55, 35.38390)], [dms(-37, 39, 10.15610)])
    assert d[0] == pytest.approx(54972.271, abs=1e-3)


def test_degree_lengths(spark):
    df = spark.createDataFrame([(0.0,), (60.0,)], "lat double")
    got = df.select(G.meridian_degree_m("lat"), G.parallel_degree_m("lat")).collect()
    assert got[0][0] == pytest.approx(110574.3, abs=0.5)
    assert got[0][1] == pytest.approx(111319.5, abs=0.5)
    assert got[1][1] == pytest.approx(55800.0, abs=5)
