"""Areas of overlapping polygons against areas of boxes worked out one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecospark.functions.geometry import geom_geo_area
from ecospark.operators.coverage import covering_polygons
from ecospark.operators.overlap import first_covered_areas
from ecospark.plans import areas
from ecospark.sources.tables import GEOM, SCHEMAS


def _ring(*box):
    west, south, east, north = map(float, box)
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def _km2(spark, *boxes) -> float:
    rows = [(("Polygon", 4326, [[_ring(*b)]]),) for b in boxes]
    return spark.createDataFrame(rows, f"g {GEOM.simpleString()}").agg(F.sum(geom_geo_area("g"))).first()[0] / 1e6


POLYGONS = [  # id, country, year, parts
    ("a", "AAA", 1990, [[_ring(0, 40, 2, 42)]]),
    ("b", "AAA", 2000, [[_ring(1, 41, 3, 43)]]),
    ("c", "AAA", 2000, [[_ring(1, 41, 3, 43)]]),  # a copy under another id
    ("d", "AAA", 2010, [[_ring(0.5, 40.5, 0.501, 40.501)]]),  # tiny, within the first
    ("e", "AAA", 1980, [[_ring(50, 0, 52, 2), _ring(51, 1, 53, 1.5)]]),  # its hole sticks out
    ("f", "BBB", 1970, [[_ring(-10, 30, 20, 50)], [_ring(0, 40, 1, 41)]]),  # one part within the other
    ("g", "CCC", None, [[_ring(5, 5, 5, 6)]]),  # no area
]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("overlaps"))
    rows = [(i, pid, pid, "0", "II", iso, None, None, year, "Mar2021", ("Polygon", 4326, parts))
            for i, (pid, iso, year, parts) in enumerate(POLYGONS)]
    rows += [(99, "sea", "sea", "1", "II", "AAA", None, None, 1900, "Mar2021", ("Polygon", 4326, [[_ring(0, 40, 3, 43)]])), rows[0]]
    spark.createDataFrame(rows, SCHEMAS["protected_areas"]).write.parquet(f"{folder}/protected_areas.parquet")
    return folder


def test_land_counts_in_the_first_year_that_covers_it(spark, world):
    got = {(r.parent_iso, r.status_yr): (r.gross_km2, r.new_km2, r.total_km2) for r in areas.protection_growth_job(spark, world).collect()}
    holed = _km2(spark, (50, 0, 52, 2)) - _km2(spark, (51, 1, 52, 1.5))
    first, second, shared = (_km2(spark, b) for b in ((0, 40, 2, 42), (1, 41, 3, 43), (1, 41, 2, 42)))
    tiny, wide = _km2(spark, (0.5, 40.5, 0.501, 40.501)), _km2(spark, (-10, 30, 20, 50))
    expected = {("AAA", 1980): (holed, holed, holed), ("AAA", 1990): (first, first, holed + first),
                ("AAA", 2000): (2 * second, second - shared, holed + first + second - shared),
                ("AAA", 2010): (tiny, 0.0, holed + first + second - shared),
                ("BBB", 1970): (wide, wide, wide), ("CCC", None): (0.0, 0.0, 0.0)}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=0.005), key


def test_slanted_polygons_match_their_exact_area(spark):
    """Exact areas come from edges in short pieces, which follow straight lines in longitude and latitude."""
    corners = {1: [(10.0, 60.0), (14.0, 61.0), (11.0, 65.0), (10.0, 60.0)],
               2: [(-70.0, -30.0), (-60.0, -29.9), (-50.0, -35.0), (-70.0, -30.0)]}

    def fine(ring):
        return [(x1 + (x2 - x1) * i / 300, y1 + (y2 - y1) * i / 300) for (x1, y1), (x2, y2) in zip(ring, ring[1:]) for i in range(300)] + ring[-1:]

    schema = "id int, group int, geometry " + GEOM.simpleString()
    got = first_covered_areas(spark.createDataFrame([(k, 1, ("Polygon", 4326, [[r]])) for k, r in corners.items()], schema))
    exact = spark.createDataFrame([(k, 1, ("Polygon", 4326, [[fine(r)]])) for k, r in corners.items()], schema)
    assert {r.id: r.gross_km2 for r in got.collect()} == pytest.approx(
        {r.id: r.a / 1e6 for r in exact.select("id", geom_geo_area("geometry").alias("a")).collect()}, rel=0.001)


def test_more_polygons_mean_more_tasks(spark):
    def covered(n):
        rows = [(i, 1, ("Polygon", 4326, [[_ring(i, 0, i + 1, 1)]])) for i in range(n)]
        return first_covered_areas(spark.createDataFrame(rows, "id int, group int, geometry " + GEOM.simpleString()), lines_per_task=500)

    for n, tasks in ((10, 8), (40, 21)):  # 256 lines a polygon; 8 tasks at least
        got = covered(n)
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(f", {tasks}\n") == 2 and "RepartitionByExpression [target" in plan
        assert {round(r.new_km2 / r.gross_km2, 6) for r in got.collect()} == {1.0} and got.count() == n


def test_a_hole_beyond_its_exterior_covers_nothing(spark):
    polygon = spark.createDataFrame([("e", ("Polygon", 4326, POLYGONS[4][3]))], "pid string, geom " + GEOM.simpleString())
    points = spark.createDataFrame([(1, 50.5, 0.5), (2, 51.5, 1.2), (3, 52.5, 1.2), (4, 60.0, 1.2)], "k int, x double, y double")
    assert {r.k for r in covering_polygons(points, polygon, ["k"], ["pid"]).collect()} == {1}
