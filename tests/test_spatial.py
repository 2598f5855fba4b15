"""Point-in-polygon and nearest-neighbour joins against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import types as T

from ecospark.operators import spatial
from ecospark.sources.tables import GEOM


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def even_odd(px, py, rings):
    inside = False
    for r in rings:
        for a, b in zip(r[:-1], r[1:]):
            if (a["y"] > py) != (b["y"] > py):
                if px < a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]):
                    inside = not inside
    return inside


def test_locate_points_with_hole(spark):
    outer = ring((0, 0), (10, 0), (12, 6), (5, 11), (-2, 6))
    hole = ring((3, 3), (3, 6), (6, 6), (6, 3))
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("boundary", GEOM)])
    polys = spark.createDataFrame([(1, {"kind": "Polygon", "epsg": 4326, "parts": [[outer, hole]]})],
                                  schema)
    rng = np.random.default_rng(8)
    pts = [(1, i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-3, 13, size=(400, 2)))]
    pts += [(1, 1000, 5.0, 0.0), (1, 1001, 3.0, 4.0)]  # on the outer edge and on the hole's edge
    df = spark.createDataFrame(pts, "site_id long, k int, x double, y double")
    got = {r.k: (r.inside, r.on_boundary) for r in
           spatial.locate_points(df, polys, ["site_id"], ["k"], [], "x", "y", "boundary").collect()}
    for _, k, x, y in pts[:-2]:
        inside = got.get(k, (False, False))[0]
        assert inside == even_odd(x, y, [outer, hole]), (k, x, y)
    assert got[1000] == (False, True)
    assert got[1001] == (False, True)


def test_nearest_distance_brute_force(spark):
    rng = np.random.default_rng(9)
    xy = rng.uniform(0, 5000, size=(150, 2))
    rows = [(1 + i % 2, i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    rows.append((1, 999, float(xy[0, 0]), float(xy[0, 1])))  # a copy of point 0
    rows.append((3, 500, 1.0, 1.0))  # alone in its group
    df = spark.createDataFrame(rows, "g int, p int, e double, n double")
    got = {r.p: r.nearest for r in spatial.nearest_distance(df, ["g"], "p", "e", "n", 100.0).collect()}
    for g, p, x, y in rows:
        others = [(x2, y2) for g2, p2, x2, y2 in rows if g2 == g and p2 != p]
        if not others:
            assert got[p] is None
            continue
        best = min(np.hypot(x - x2, y - y2) for x2, y2 in others)
        assert abs(got[p] - best) < 1e-6, p
