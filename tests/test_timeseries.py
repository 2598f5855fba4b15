"""Calendar resampling, anomaly clamps and series trimming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ecospark.operators import timeseries as ts


def test_resample_fills_empty_months(spark):
    rows = [(1, dt.date(2000, 1, 5), 1.0), (1, dt.date(2000, 1, 20), 3.0),
            (1, dt.date(2000, 4, 1), 5.0), (2, dt.date(2001, 12, 31), 7.0)]
    df = spark.createDataFrame(rows, "k int, d date, v double")
    out = ts.resample(df, ["k"], "d", {"mean": F.avg("v"), "total": F.sum("v")},
                      zero_fill=["total"]).orderBy("k", "period").collect()
    assert [(r.k, r.period, r.mean, r.total) for r in out] == [
        (1, dt.date(2000, 1, 31), 2.0, 4.0), (1, dt.date(2000, 2, 29), None, 0.0),
        (1, dt.date(2000, 3, 31), None, 0.0), (1, dt.date(2000, 4, 30), 5.0, 5.0),
        (2, dt.date(2001, 12, 31), 7.0, 7.0)]


def test_resample_yearly(spark):
    rows = [(1, dt.date(1999, 3, 1), 1.0), (1, dt.date(2001, 7, 1), 2.0)]
    df = spark.createDataFrame(rows, "k int, d date, v double")
    out = ts.resample(df, ["k"], "d", {"v": F.sum("v")}, freq="year").orderBy("period").collect()
    assert [(r.period, r.v) for r in out] == [
        (dt.date(1999, 12, 31), 1.0), (dt.date(2000, 12, 31), None), (dt.date(2001, 12, 31), 2.0)]


def test_clamp_to_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, 5.0)], "k int, value double")
    out = {(r.k, r.value): (r.mu, r.abv, r.bel)
           for r in ts.clamp_to_mean(df, ["k"]).collect()}
    assert out[(1, 1.0)] == (2.0, 2.0, 1.0)
    assert out[(1, 3.0)] == (2.0, 3.0, 2.0)
    assert out[(1, None)] == (2.0, 2.0, 2.0)
    assert out[(2, 5.0)] == (5.0, 5.0, 5.0)


def test_trim_ends(spark):
    rows = [(1, p, v) for p, v in [(1, 1.0), (2, None), (3, 3.0), (4, 4.0)]] + [(2, 1, 1.0)]
    df = spark.createDataFrame(rows, "k int, p int, v double")
    out = sorted((r.k, r.p) for r in ts.trim_ends(df, ["k"], "p", "v").collect())
    assert out == [(1, 3)]


def test_spatial_median_is_exact(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 10.0), (1, 11.0), (1, None)],
                               "k int, v double")
    assert ts.spatial_median(df, ["k"], ["v"]).first().v == 6.0
