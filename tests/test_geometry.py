"""Geometry column functions on hand-made polygons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecospark.functions import geometry as GM
from ecospark.sources.tables import GEOM


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4))
HOLE = ring((1, 1), (1, 2), (2, 2), (2, 1))
FAR = ring((10, 10), (12, 10), (12, 11), (10, 11))


def geoms(spark, *gs):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("g", GEOM)])
    return spark.createDataFrame(
        [(i, {"kind": k, "epsg": 4326, "parts": parts}) for i, (k, parts) in enumerate(gs)], schema)


def test_area_with_hole_and_parts(spark):
    df = geoms(spark, ("Polygon", [[SQUARE]]), ("Polygon", [[SQUARE, HOLE]]),
               ("MultiPolygon", [[SQUARE, HOLE], [FAR]]))
    got = [r[0] for r in df.orderBy("id").select(GM.geom_area("g")).collect()]
    assert got == [16.0, 15.0, 17.0]


def test_centroid_and_bounds(spark):
    df = geoms(spark, ("Polygon", [[SQUARE]]), ("MultiPolygon", [[SQUARE], [FAR]]))
    cx, cy = GM.geom_centroid("g")
    b = GM.geom_bounds("g")
    got = df.orderBy("id").select(cx, cy, b["min_x"], b["max_y"]).collect()
    assert tuple(got[0]) == pytest.approx((2.0, 2.0, 0.0, 4.0))
    # Area-weighted: 16 at (2, 2) and 2 at (11, 10.5).
    assert got[1][0] == pytest.approx((16 * 2 + 2 * 11) / 18)
    assert got[1][1] == pytest.approx((16 * 2 + 2 * 10.5) / 18)


def test_centroid_goes_through_each_ring_once(spark):
    # One fold over the edges of a ring and one over the rings, however the sums are used.
    assert all(str(c).count("aggregate(") <= 2 for c in GM.geom_centroid("g"))
    df = geoms(spark, ("MultiPolygon", [[SQUARE, HOLE], [FAR]]), ("Polygon", [[ring((1, 1), (2, 2))]]), ("Polygon", []))
    got = df.orderBy("id").select(*GM.geom_centroid("g")).collect()
    assert tuple(got[0]) == pytest.approx(((16 * 2 - 1.5 + 2 * 11) / 17, (16 * 2 - 1.5 + 2 * 10.5) / 17))
    assert [tuple(r) for r in got[1:]] == [(None, None)] * 2


def test_geo_area_of_one_degree_cell(spark):
    # A 1 x 1 degree cell at the equator covers about 12,308 km2 on WGS 84.
    cell = ring((0, 0), (1, 0), (1, 1), (0, 1))
    df = geoms(spark, ("Polygon", [[cell]]))
    got = df.select(GM.geom_geo_area("g")).first()[0]
    assert got == pytest.approx(1.2308e10, rel=2e-3)


def test_segments_meet(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 2.0, 0.0, 2.0, 2.0, 0.0),
                                (0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 2.0, 0.0),
                                (0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double, "
                               "e double, f double, g double, h double")
    got = [r[0] for r in df.select(GM.segments_meet(*[F.col(c) for c in "abcdefgh"])).collect()]
    assert got == [True, True, False]
