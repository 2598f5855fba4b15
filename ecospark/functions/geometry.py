"""Planar geometry of the ``geom`` struct as higher-order column expressions.

A geometry is ``struct<kind, epsg, parts: array<array<array<struct<x, y>>>>>``:
parts, rings (ring 0 is the exterior, later rings are holes, rings are closed)
and vertices. Everything here stays inside one row, so it runs in the JVM
without Python and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecospark.functions.columns import col
from ecospark.functions.geodesy import AUTHALIC_RADIUS, sin_authalic_latitude


def _edges_fold(ring: Column, zero: Column, step) -> Column:
    """Fold ``step(acc, p, q)`` over consecutive vertex pairs of a closed ring."""
    idx = F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))
    folded = F.aggregate(idx, zero, lambda acc, i: step(acc, ring[i], ring[i + 1]))
    return F.when(F.size(ring) >= 2, folded).otherwise(zero)


def ring_signed_area(ring: str | Column) -> Column:
    """Signed shoelace area (counter-clockwise positive), computed relative to
    the first vertex to avoid cancellation with large coordinates."""
    r = col(ring)
    x0, y0 = r[0]["x"], r[0]["y"]
    twice = _edges_fold(r, F.lit(0.0), lambda acc, p, q: acc + (
        (p["x"] - x0) * (q["y"] - y0) - (q["x"] - x0) * (p["y"] - y0)))
    return twice / 2


def ring_area(ring: str | Column) -> Column:
    return F.abs(ring_signed_area(ring))


def part_area(part: str | Column) -> Column:
    """Area of one polygon part: its exterior minus its holes."""
    p = col(part)
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
        lambda acc, i: acc + F.when(F.size(p) > i, F.when(i == 0, 1.0).otherwise(-1.0)
                                    * ring_area(p[i])).otherwise(0.0))


def geom_area(geom: str | Column) -> Column:
    """Planar area of a (multi)polygon in squared coordinate units, holes subtracted."""
    parts = col(geom)["parts"]
    return F.coalesce(F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part_area(part)),
                      F.lit(0.0))


def ring_geo_area(ring: str | Column) -> Column:
    """Area in m2 on the authalic sphere, with latitudes mapped to authalic ones,
    so the result equals the ellipsoidal area of the ring."""
    r = col(ring)
    twice = _edges_fold(r, F.lit(0.0), lambda acc, p, q: acc + (
        F.radians(q["x"] - p["x"])
        * (sin_authalic_latitude(p["y"]) + sin_authalic_latitude(q["y"]))))
    return F.abs(twice) / 2 * F.lit(AUTHALIC_RADIUS ** 2)


def geom_geo_area(geom: str | Column) -> Column:
    parts = col(geom)["parts"]

    def part_geo(part):
        return F.aggregate(
            F.sequence(F.lit(0), F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
            lambda acc, i: acc + F.when(F.size(part) > i, F.when(i == 0, 1.0).otherwise(-1.0)
                                        * ring_geo_area(part[i])).otherwise(0.0))
    return F.coalesce(F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part_geo(part)),
                      F.lit(0.0))


def all_vertices(geom: str | Column) -> Column:
    """Every vertex of every ring of every part, as one array."""
    return F.flatten(F.flatten(col(geom)["parts"]))


def box_geometry(west: str, south: str, east: str, north: str) -> Column:
    """The Polygon of a box given by four columns in longitude and latitude."""
    ring = F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (
        (west, south), (east, south), (east, north), (west, north), (west, south))])
    return F.struct(F.lit("Polygon").alias("kind"), F.lit(4326).alias("epsg"), F.array(F.array(ring)).alias("parts"))


def project_geometry(geom: str | Column, project, epsg: int) -> Column:
    """The geometry with every vertex moved by ``project(x, y)`` -> (x, y)."""
    def vertex(p):
        x, y = project(p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"))
    g = col(geom)
    parts = F.transform(g["parts"], lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), F.lit(epsg).alias("epsg"), parts.alias("parts")))


def geom_bounds(geom: str | Column) -> dict[str, Column]:
    v = all_vertices(geom)
    return {
        "min_x": F.array_min(F.transform(v, lambda p: p["x"])),
        "min_y": F.array_min(F.transform(v, lambda p: p["y"])),
        "max_x": F.array_max(F.transform(v, lambda p: p["x"])),
        "max_y": F.array_max(F.transform(v, lambda p: p["y"])),
    }


def geom_centroid(geom: str | Column) -> tuple[Column, Column]:
    """Area-weighted planar centroid; holes count negatively; NULL for zero area.

    First moments are taken relative to the first vertex of the geometry so
    that they stay well conditioned for small polygons far from the origin.
    """
    parts = col(geom)["parts"]
    x0, y0 = parts[0][0][0]["x"], parts[0][0][0]["y"]
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add_edge(acc, p, q):
        px, py, qx, qy = p["x"] - x0, p["y"] - y0, q["x"] - x0, q["y"] - y0
        cross = px * qy - qx * py
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["mx"] + (px + qx) * cross).alias("mx"),
                        (acc["my"] + (py + qy) * cross).alias("my"))

    def add_ring(acc, ring):
        sign = F.when(ring["exterior"], 1.0).otherwise(-1.0) * F.signum(ring["sums"]["a"])
        return F.struct((acc["a"] + sign * ring["sums"]["a"] / 2).alias("a"),
                        (acc["mx"] + sign * ring["sums"]["mx"] / 6).alias("mx"),
                        (acc["my"] + sign * ring["sums"]["my"] / 6).alias("my"))

    # The sums of each ring are kept in an array: an expression used in several
    # places within a lambda is worked out again in each of them.
    rings = F.flatten(F.array_compact(F.transform(parts, lambda part: F.transform(part, lambda ring, i: F.struct(
        (i == 0).alias("exterior"), _edges_fold(ring, zero, add_edge).alias("sums"))))))
    centre = F.aggregate(rings, zero, add_ring, lambda t: F.when(t["a"] != 0, F.struct(
        (x0 + t["mx"] / t["a"]).alias("x"), (y0 + t["my"] / t["a"]).alias("y"))))
    return centre["x"], centre["y"]


def geom_edges(geom: str | Column) -> Column:
    """Array of every edge ``struct(part, ring, x1, y1, x2, y2)`` of the geometry."""
    parts = col(geom)["parts"]

    def ring_edges(ring, pi, ri):
        idx = F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))
        edges = F.transform(idx, lambda k: F.struct(
            pi.alias("part"), ri.alias("ring"),
            ring[k]["x"].alias("x1"), ring[k]["y"].alias("y1"),
            ring[k + 1]["x"].alias("x2"), ring[k + 1]["y"].alias("y2")))
        return F.when(F.size(ring) >= 2, edges).otherwise(F.array_remove(F.array(F.lit(None).cast(
            "struct<part:int,ring:int,x1:double,y1:double,x2:double,y2:double>")), None))

    return F.flatten(F.transform(parts, lambda part, pi: F.flatten(
        F.transform(part, lambda ring, ri: ring_edges(ring, pi, ri)))))


def orientation(ax, ay, bx, by, cx, cy) -> Column:
    """Twice the signed area of triangle abc: > 0 counter-clockwise, 0 collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_meet(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments p and q share at least one point (touching counts)."""
    o1 = F.signum(orientation(p1x, p1y, p2x, p2y, q1x, q1y))
    o2 = F.signum(orientation(p1x, p1y, p2x, p2y, q2x, q2y))
    o3 = F.signum(orientation(q1x, q1y, q2x, q2y, p1x, p1y))
    o4 = F.signum(orientation(q1x, q1y, q2x, q2y, p2x, p2y))
    boxes = ((F.least(p1x, p2x) <= F.greatest(q1x, q2x)) & (F.least(q1x, q2x) <= F.greatest(p1x, p2x))
             & (F.least(p1y, p2y) <= F.greatest(q1y, q2y)) & (F.least(q1y, q2y) <= F.greatest(p1y, p2y)))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes
