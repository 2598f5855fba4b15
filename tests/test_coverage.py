"""Scan lines and the point index against a plain test of every pair."""

from __future__ import annotations

import math
import random

from ecospark.operators.coverage import covered_cells, covering_polygons, lattice_spans
from ecospark.plans.imagery import _pixel_centres
from ecospark.sources.tables import GEOM


def _ring(*xy):
    return [*xy, xy[0]]


def _star(rng, cx, cy, radius, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    return _ring(*((cx + radius * rng.uniform(0.3, 1) * math.cos(a), cy + radius * rng.uniform(0.3, 1) * math.sin(a)) for a in angles))


def _shapes():
    rng = random.Random(3)
    box = _ring((0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (0.0, 1.0))
    hole = _ring((0.5, 0.25), (1.5, 0.25), (1.5, 0.75), (0.5, 0.75))
    shapes = {"box": [[box, hole]], "world": [[_ring((-180.0, -90.0), (180.0, -90.0), (180.0, 90.0), (-180.0, 90.0))]],
              "two": [[box], [_ring((1.0, 0.5), (3.0, 0.5), (3.0, 2.0))]], "sliver": [[_ring((0.0, 0.0), (3.0, 0.01), (3.0, 0.0))]],
              "diamond": [[_ring((0.0, -1.0), (1.0, 0.0), (0.0, 1.0), (-1.0, 0.0))]]}
    for i in range(12):
        shapes[f"star{i}"] = [[_star(rng, rng.uniform(-1, 3), rng.uniform(-1, 3), rng.choice((0.02, 0.3, 2.0)), rng.choice((3, 9, 60)))]]
    return shapes


def _covers(parts, px, py):
    """(inside any part or on an edge, on an edge) by counting crossings."""
    inside = on_edge = False
    for rings in parts:
        crossings = 0
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                side = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if side == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    on_edge = True
                if (y1 > py) != (y2 > py):
                    crossings += px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        inside |= crossings % 2 == 1
    return inside or on_edge, on_edge


def _geoms(spark, shapes):
    return spark.createDataFrame([(name, ("MultiPolygon", 4326, parts)) for name, parts in shapes.items()], f"name string, geom {GEOM.simpleString()}")


def test_every_covering_polygon_is_found(spark):
    rng, shapes = random.Random(4), _shapes()
    spots = [(rng.uniform(-1.5, 3.5), rng.uniform(-1.5, 3.5)) for _ in range(1500)]
    spots += [(x / 4, y / 4) for x in range(-4, 13) for y in range(-4, 9)]  # on corners, edges and cell lines
    spots += [vertex for parts in shapes.values() for rings in parts for ring in rings for vertex in ring]
    points = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "id int, x double, y double")
    expected = {(i, name) for i, spot in enumerate(spots) for name, parts in shapes.items() if _covers(parts, *spot)[0]}
    for cells in (1, 16):
        got = covering_polygons(points, _geoms(spark, shapes), ["id"], ["name"], cells_per_unit=cells).distinct()
        assert {tuple(r) for r in got.collect()} == expected


def test_a_polygon_over_the_whole_map_stays_in_few_blocks(spark):
    points = spark.createDataFrame([(i, -179.9 + i * 0.7, 10.3) for i in range(500)], "id int, x double, y double")
    got = covering_polygons(points, _geoms(spark, {"world": _shapes()["world"]}), ["id"], ["name"])
    assert sorted(r.id for r in got.collect()) == list(range(500))
    assert covering_polygons(points.limit(0), _geoms(spark, _shapes()), ["id"], ["name"]).count() == 0


def test_lattice_points_inside_match_a_point_test(spark):
    shapes = {name: parts for name, parts in _shapes().items() if name not in ("world", "two")}
    rows = [(name, *((x * 9 for x in (*a, *b)))) for name, parts in shapes.items() for rings in parts for ring in rings for a, b in zip(ring, ring[1:])]
    spans = lattice_spans(spark.createDataFrame(rows, "name string, x1 double, y1 double, x2 double, y2 double"), ["name"]).collect()
    got = {(s.name, column, s.row) for s in spans for column in range(s.first, s.last)}
    for name, parts in shapes.items():
        scaled = [[[(x * 9, y * 9) for x, y in ring] for ring in rings] for rings in parts]
        for x in range(-30, 50):
            for y in range(-30, 50):
                covered, on_edge = _covers(scaled, x, y)
                assert on_edge or ((name, x, y) in got) == covered


def _grid(spark, *rows):
    return spark.createDataFrame(rows, "site_id long, utm_epsg int, grid_x0 double, grid_y0 double, cell_size double, "
                                       "grid_width int, grid_height int")


def test_grid_cells_match_a_test_of_every_centre(spark):
    grids = _grid(spark, (1, 32631, 480_000.0, 100_000.0, 1500.0, 60, 70), (2, 32733, 300_000.0, 9_000_000.0, 900.0, 20, 30))
    ring = _ring((2.85, 0.1), (3.6, 0.3), (3.2, 0.9), (2.9, 0.85))
    hole = _ring((3.0, 0.4), (3.2, 0.45), (3.1, 0.7))
    far = _ring((-170.0, -80.0), (170.0, -80.0), (170.0, 80.0), (-170.0, 80.0))
    polygons = spark.createDataFrame([(1, "park", ("Polygon", 4326, [[ring, hole]])), (1, "far", ("Polygon", 4326, [[far]])),
                                      (2, "far", ("Polygon", 4326, [[far]])), (2, "park", ("Polygon", 4326, [[ring]]))],
                                     f"site_id long, name string, geom {GEOM.simpleString()}")
    got = {tuple(r) for r in covered_cells(grids, polygons, ["name"], "geom").collect()}
    cells = grids.selectExpr("site_id", "explode(sequence(0, grid_width - 1)) AS x", "grid_height").selectExpr(
        "site_id", "x", "explode(sequence(0, grid_height - 1)) AS y")
    centres = _pixel_centres(cells, grids).collect()
    expected = {(c.site_id, name, c.x, c.y) for c in centres for name, parts in (("park", [[ring, hole]]), ("far", [[far]]))
                if _covers(parts if c.site_id == 1 or name == "far" else [[ring]], c.lon, c.lat)[0]}
    assert got == expected and len(got) > 4200 + 600
