"""Spatial joins that keep an equi-join key, so Spark never falls back to a
nested loop or a Cartesian product.

* ``locate_points``: even-odd point-in-polygon. Each polygon is cut into
  horizontal bands holding a few edges each; an edge is copied to the bands it
  spans and a point meets only the edges of its own band, by an equi-join on
  (key, polygon, band). A polygon with thousands of vertices is therefore
  spread over many join keys instead of being copied whole to every point.
* ``polygons_meet``: do two polygons share a point (edges cross or touch, or
  one holds the other)?
* ``nearest_distance``: exact distance to the nearest other point of the same
  group, by a grid-cell equi-join over the 3 x 3 neighbouring cells, with
  the cell size doubled for the points still unresolved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecospark.functions.geometry import geom_bounds, geom_edges, orientation, segments_meet
from ecospark.session import cut_lineage


def _band(v, lo, hi, nb):
    raw = F.floor((v - lo) / (hi - lo) * nb)
    return F.when(hi > lo, F.least(F.greatest(raw, F.lit(0)), nb - 1)).otherwise(0).cast("long")


def polygon_edges(polygons: DataFrame, on: Sequence[str], poly_ids: Sequence[str],
                  geom: str, edges_per_band: int = 8) -> tuple[DataFrame, DataFrame]:
    """(boxes, banded edges) of a polygon table.

    boxes: keys, ids, bounds and band count; edges: keys, ids, band and edge ends.
    """
    b = geom_bounds(geom)
    edges = geom_edges(geom)
    boxed = polygons.select(*on, *poly_ids, *[e.alias(k) for k, e in b.items()],
                            edges.alias("_edges"))
    boxed = boxed.withColumn("_nb", F.greatest(
        F.lit(1), F.ceil(F.size("_edges") / F.lit(edges_per_band))).cast("long"))
    boxes = boxed.drop("_edges")
    e = boxed.select(*on, *poly_ids, "min_y", "max_y", "_nb", F.explode("_edges").alias("_e"))
    e = e.select(*on, *poly_ids, "_e.x1", "_e.y1", "_e.x2", "_e.y2",
                 _band(F.least("_e.y1", "_e.y2"), F.col("min_y"), F.col("max_y"), F.col("_nb"))
                 .alias("_b0"),
                 _band(F.greatest("_e.y1", "_e.y2"), F.col("min_y"), F.col("max_y"), F.col("_nb"))
                 .alias("_b1"))
    e = e.select(*on, *poly_ids, "x1", "y1", "x2", "y2",
                 F.explode(F.sequence("_b0", "_b1")).alias("_band"))
    return boxes, e


def locate_points(points: DataFrame, polygons: DataFrame, on: Sequence[str],
                  point_ids: Sequence[str], poly_ids: Sequence[str], x: str = "x",
                  y: str = "y", geom: str = "geom") -> DataFrame:
    """Point-in-polygon for every point and every polygon with the same ``on`` key
    whose box holds the point: ``inside`` (even-odd over all rings, false on the
    boundary) and ``on_boundary``. Pairs whose box misses the point are absent."""
    boxes, edges = polygon_edges(polygons, on, poly_ids, geom)
    px, py = F.col(x), F.col(y)
    cand = points.select(*on, *point_ids, x, y).join(boxes, list(on)).filter(
        px.between(F.col("min_x"), F.col("max_x")) & py.between(F.col("min_y"), F.col("max_y")))
    cand = cand.select(*on, *point_ids, *poly_ids, x, y,
                       _band(py, F.col("min_y"), F.col("max_y"), F.col("_nb")).alias("_band"))
    hits = cand.join(edges, [*on, *poly_ids, "_band"], "left")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    crosses = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    on_edge = ((orientation(x1, y1, x2, y2, px, py) == 0)
               & px.between(F.least(x1, x2), F.greatest(x1, x2))
               & py.between(F.least(y1, y2), F.greatest(y1, y2)))
    agg = hits.groupBy(*on, *point_ids, *poly_ids).agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("_n"),
        F.coalesce(F.max(on_edge), F.lit(False)).alias("on_boundary"))
    return agg.select(*on, *point_ids, *poly_ids,
                      ((F.col("_n") % 2 == 1) & ~F.col("on_boundary")).alias("inside"),
                      "on_boundary")


def polygons_meet(a: DataFrame, b: DataFrame, on: Sequence[str], a_ids: Sequence[str],
                  geom_a: str, geom_b: str) -> DataFrame:
    """Rows of ``a`` (ids ``a_ids``) whose polygon shares at least one point
    with the polygon of ``b`` having the same ``on`` key (touching counts).

    ``a`` should be the side with few edges (e.g. scene footprints); the edges of
    ``b`` are exploded and tested against all edges of ``a`` held in the row.
    """
    ab = geom_bounds(geom_a)
    bb = geom_bounds(geom_b)
    left = a.select(*on, *a_ids, geom_edges(geom_a).alias("_ae"),
                    F.col(geom_a)["parts"][0][0][0].alias("_a0"),
                    *[v.alias(f"a_{k}") for k, v in ab.items()])
    right = b.select(*on, geom_edges(geom_b).alias("_be"),
                     F.transform(F.col(geom_b)["parts"], lambda part: part[0][0]).alias("_b0"),
                     *[v.alias(f"b_{k}") for k, v in bb.items()])
    pairs = left.join(right, list(on)).filter(
        (F.col("a_min_x") <= F.col("b_max_x")) & (F.col("b_min_x") <= F.col("a_max_x"))
        & (F.col("a_min_y") <= F.col("b_max_y")) & (F.col("b_min_y") <= F.col("a_max_y")))
    # The first vertex of any part of b inside a (even-odd over a's few edges, in the row).
    b0_in_a = F.exists("_b0", lambda v: F.size(F.filter("_ae", lambda e: (
        (e["y1"] > v["y"]) != (e["y2"] > v["y"]))
        & (v["x"] < e["x1"] + (v["y"] - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))) % 2 == 1)
    rows = pairs.select(*on, *a_ids, "_ae", "_a0", b0_in_a.alias("_b0_in_a"),
                        F.explode("_be").alias("_e"))
    ex1, ey1, ex2, ey2 = (F.col(f"_e.{c}") for c in ("x1", "y1", "x2", "y2"))
    touch = F.exists("_ae", lambda s: segments_meet(s["x1"], s["y1"], s["x2"], s["y2"],
                                                    ex1, ey1, ex2, ey2))
    a0x, a0y = F.col("_a0")["x"], F.col("_a0")["y"]
    a0_cross = ((ey1 > a0y) != (ey2 > a0y)) & (a0x < ex1 + (a0y - ey1) * (ex2 - ex1) / (ey2 - ey1))
    per = rows.groupBy(*on, *a_ids).agg(
        F.max(touch).alias("_touch"), F.sum(F.when(a0_cross, 1).otherwise(0)).alias("_ac"),
        F.max("_b0_in_a").alias("_bin"))
    met = per.filter(F.col("_touch") | (F.col("_ac") % 2 == 1) | F.col("_bin"))
    return a.join(met.select(*on, *a_ids), [*on, *a_ids], "left_semi")


def _cell_pairs(probe: DataFrame, base: DataFrame, group: Sequence[str], pid: str,
                cell: float) -> DataFrame:
    """Candidate pairs (probe point, other point) in the same or adjacent grid cells."""
    def cells(df):
        return df.select(*group, pid, "_e", "_n",
                         F.floor(F.col("_e") / cell).cast("long").alias("_cx"),
                         F.floor(F.col("_n") / cell).cast("long").alias("_cy"))
    offs = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = cells(probe).select(
        *group, F.col(pid).alias("_p"), F.col("_e").alias("_pe"), F.col("_n").alias("_pn"),
        F.explode(offs).alias("_o"), "_cx", "_cy").select(
        *group, "_p", "_pe", "_pn", (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_cy"))
    return probes.join(cells(base), [*group, "_cx", "_cy"]).filter(
        F.col(pid) != F.col("_p")).select(
        *group, "_p", F.hypot(F.col("_pe") - F.col("_e"), F.col("_pn") - F.col("_n")).alias("_d"))


def nearest_distance(points: DataFrame, group: Sequence[str], pid: str, e: str, n: str,
                     start_cell: float) -> DataFrame:
    """Planar distance from each point to its nearest other point of the same group.

    Points sharing a position are resolved first (distance 0) and the search
    runs on distinct positions, so piles of identical coordinates cannot make a
    cell quadratic. A point is resolved once its nearest candidate in the 3 x 3
    cells of size s is within s; unresolved points retry with 2s. Groups with a
    single position give NULL. Returns (group, pid, nearest).
    """
    pts = points.select(*group, pid, F.col(e).alias("_e"), F.col(n).alias("_n"))
    pos = pts.groupBy(*group, "_e", "_n").agg(F.count(F.lit(1)).alias("_k"),
                                             F.min(pid).alias("_pos"))
    pos = pos.withColumn("_pos_id", F.col("_pos"))
    positions = pos.select(*group, F.col("_pos_id").alias(pid), "_e", "_n")
    n_pos = positions.groupBy(*group).agg(F.count(F.lit(1)).alias("_np"))
    positions = cut_lineage(positions.join(n_pos.filter(F.col("_np") > 1), list(group),
                                           "left_semi"))
    todo = positions
    found = None
    cell = start_cell
    while True:
        cands = _cell_pairs(todo, positions, group, pid, cell)
        best = cands.groupBy(*group, "_p").agg(F.min("_d").alias("nearest")).filter(
            F.col("nearest") <= cell)
        best = cut_lineage(best.select(*group, F.col("_p").alias(pid), "nearest"))
        found = best if found is None else found.unionByName(best)
        todo = cut_lineage(todo.join(best.select(*group, pid), [*group, pid], "left_anti"))
        if todo.isEmpty():
            break
        cell *= 2
    pos_near = pos.select(*group, "_e", "_n", "_k", F.col("_pos_id").alias(pid)).join(
        found, [*group, pid], "left")
    pos_near = pos_near.select(*group, "_e", "_n", F.when(F.col("_k") > 1, F.lit(0.0))
                               .otherwise(F.col("nearest")).alias("nearest"))
    return pts.join(pos_near, [*group, "_e", "_n"], "left").select(*group, pid, "nearest")
