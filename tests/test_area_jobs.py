"""Jobs that place protected areas over plots, grids and map files, on a few
made-up areas and plots."""

from __future__ import annotations

import glob
import json
import math
from datetime import datetime

import pytest

from ecospark.plans import areas
from ecospark.sources.features import point_geometry, read_features, scan_features, write_features
from ecospark.sources.tables import SCHEMAS


def _box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


AREAS = [  # area, polygon, name, marine, country, rep_area, since, release, parts
    (1, "1_A", " Åre park", "0", "USA", 1e-5, 1990, "Mar2021", [[_box(2.9, 0.0, 3.1, 0.5), _box(2.95, 0.1, 3.05, 0.2)]]),
    (1, "1_B", "ÅRE \"PARK\"", "0", "USA", None, 1980, "Mar2021", [[_box(2.9, 0.0, 3.1, 0.3)]]),
    (2, "2", "Reef", "1", "USA", 5.0, 2001, "Mar2021", [[_box(-10.0, -10.0, 10.0, 10.0)], [_box(20.0, 0.0, 21.0, 1.0)]]),
    (3, "3", "Old", "0", "USA", 5.0, 1950, "Jan2019", [[_box(-10.0, -10.0, 10.0, 10.0)]]),
    (4, "4", "Abroad", "0", "USA ", 5.0, 1970, "Mar2021", [[_box(20.5, 0.0, 21.0, 1.0)]]),
]
PLOTS = [(1, 1, 3.0, 0.15), (2, 1, 3.0, 0.4), (3, 7, 3.1, 0.5), (4, 7, 40.0, 0.0), (5, 7, 20.5, 1.0), (6, 1, 2.95, 0.15)]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("areas"))
    rows = [(i, pid, name, marine, "II", iso, "US-CA", size, year, release, ("MultiPolygon" if len(parts) > 1 else "Polygon", 4326, parts))
            for i, pid, name, marine, iso, size, year, release, parts in AREAS]
    plots = [(key, site, f"a_{key}", lat, lon, None, None) for key, site, lon, lat in PLOTS]
    grids = [(1, 32631, 490_000.0, 60_000.0, 1000.0, 20, 60)]
    for name, values in (("protected_areas", rows), ("sample_plots", plots), ("site_grids", grids)):
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _lines(folder):
    return [json.loads(line) for path in glob.glob(f"{folder}/**/*.txt", recursive=True) for line in open(path, encoding="utf-8")]


def test_plots_count_each_covering_area_once(spark, world, tmp_path):
    out = areas.plot_protection_job(spark, world, str(tmp_path / "points"))
    got = {r.plot_key: (r.n_areas, r.since_year) for r in out.collect()}
    # Plot 1 lies in a hole of one polygon but in the other; plot 3 on a corner, plot 5 on edges of two areas.
    assert got == {1: (2, 1980), 2: (2, 1990), 3: (2, 1990), 4: (0, None), 5: (2, 1970), 6: (2, 1980)}
    points = {f["id"]: f for f in _lines(tmp_path / "points")}
    assert points[3]["geometry"] == {"type": "Point", "coordinates": [3.1, 0.5]} and points[3]["properties"]["n_areas"] == 2
    assert len(points) == len(PLOTS)


def test_painted_cells_show_the_later_area(spark, world):
    got = {(r.x, r.y): r.wdpa_pid for r in areas.rasterize_features(spark, world).collect()}
    assert len(got) == 20 * 60 and set(got.values()) == {"2"}


def test_one_country_is_mapped_from_a_file(spark, world, tmp_path):
    source, target = str(tmp_path / "wgs84"), str(tmp_path / "mercator")
    rows = areas.newest_release(spark.read.parquet(f"{world}/protected_areas.parquet"))
    write_features(rows, source, "geometry", areas.ATTRIBUTES)
    for _ in range(2):  # the second run replaces the target
        got = {r.wdpa_pid: r for r in areas.area_file_job(spark, source, target).collect()}
    assert set(got) == {"1_A", "1_B"}
    a = got["1_A"]
    assert (a.wdpaid, a["name"], a.rep_area, a.n_parts, a.n_vertices) == (1, " Åre park", 1e-5, 1, 10)
    assert got["1_B"].rep_area is None and got["1_B"]["name"] == 'ÅRE "PARK"'
    assert a.min_x == pytest.approx(6378137 * math.radians(2.9)) and a.min_y == pytest.approx(0, abs=1e-6)
    assert a.max_y == pytest.approx(6378137 * math.log(math.tan(math.pi / 4 + math.radians(0.5) / 2)))
    written = _lines(target)
    assert len(written) == 2 and all(f["crs"]["properties"]["name"] == "EPSG:3857" for f in written)
    back = scan_features(spark, target, "wdpa_pid string, rep_area double").where("wdpa_pid = '1_A'").first()
    assert back.geometry.epsg == 3857 and back.geometry.parts[0][0][0].x == pytest.approx(a.min_x)


def test_features_keep_attributes_and_vertices(spark, tmp_path):
    shapes = spark.createDataFrame([(0.1 + 0.2, -1e-7)], "x double, y double").withColumn("g", point_geometry("x", "y"))
    write_features(shapes, str(tmp_path), "g", ["x"])
    for back in (read_features(spark, str(tmp_path)).first().geometry, scan_features(spark, str(tmp_path), "x double").first().geometry):
        assert (back.kind, back.epsg, tuple(back.parts[0][0][0])) == ("Point", 4326, (0.1 + 0.2, -1e-7))


def test_download_regions_cover_the_boundary(spark, tmp_path):
    boundary = ("Polygon", 4326, [[_box(3.0, 50.0, 3.2, 50.1)]])
    site = tuple({"site_id": 1, "boundary": boundary, "utm_epsg": 32631}.get(c) for c in SCHEMAS["study_sites"].names)
    lone = tuple({"site_id": 2, "boundary": boundary, "utm_epsg": 32631}.get(c) for c in SCHEMAS["study_sites"].names)
    scenes = [(name, "LC08", 1, datetime(year, 7, 1), cloud, ("Polygon", 4326, [[_box(*box)]]), None) for name, year, cloud, box in (
        ("over", 2015, 5.0, (2.0, 49.0, 4.0, 51.0)), ("corner", 2015, 5.0, (3.15, 50.11, 4.0, 51.0)), ("cloudy", 2015, 20.0, (2.0, 49.0, 4.0, 51.0)),
        ("late", 2021, 5.0, (2.0, 49.0, 4.0, 51.0)), ("away", 2015, 5.0, (4.0, 49.0, 5.0, 51.0)), ("unknown", 2015, None, (2.0, 49.0, 4.0, 51.0)))]
    spark.createDataFrame([site, lone], SCHEMAS["study_sites"]).write.parquet(str(tmp_path / "study_sites.parquet"))
    spark.createDataFrame(scenes, SCHEMAS["scenes"]).write.parquet(str(tmp_path / "scenes.parquet"))
    got = {r.site_id: r for r in areas.download_regions_job(spark, str(tmp_path), str(tmp_path / "regions")).collect()}
    r = got[1]
    assert r.n_scenes == 2 and got[2].n_scenes == 0
    assert r.min_lon < 3.0 and r.max_lon > 3.2 and r.min_lat < 50.0 and r.max_lat > 50.1
    # The southern edge, 0.2 degrees at latitude 50, is the longest: about 14,340 m.
    assert r.half_side == pytest.approx((14_340 + 1000) / 2, rel=2e-3)
    assert (r.max_lat - r.min_lat) * 111_229 == pytest.approx(2 * r.half_side, rel=1e-3)
    assert len(_lines(tmp_path / "regions")) == 2
