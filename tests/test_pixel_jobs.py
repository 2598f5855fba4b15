"""Pixel jobs on a small made-up catalogue: three sensors, a repeated row, a gap,
a scene with unknown cloud cover and one out of season. Expected values are
worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ecospark.plans import imagery
from ecospark.sources.tables import SCHEMAS, Tables


def _square(low: float, high: float) -> tuple:
    ring = [(low, low), (high, low), (high, high), (low, high), (low, low)]
    return ("Polygon", 4326, [[ring]])


SCENES = [  # scene, sensor, acquired, cloud cover, {(x, y): b1..b7}
    ("june", "LT05", datetime(2000, 6, 10), 5.0, {(0, 0): range(10, 80, 10)}),
    ("july", "LT05", datetime(2000, 7, 10), 3.0, {(0, 0): range(110, 180, 10)}),
    ("winter", "LT05", datetime(2000, 1, 10), 5.0, {(0, 0): [900] * 7}),
    ("unknown", "LT05", datetime(2000, 8, 10), None, {(0, 0): [500] * 7}),
    ("striped", "LE07", datetime(2012, 6, 10), 2.0, {(0, 0): [None] * 7, (1, 0): [7] * 7}),
    ("late", "LC08", datetime(2014, 7, 20), 2.0, {(0, 0): range(1, 8)}),
]


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("catalogue"))
    scenes = [(i, sensor, 1, day, cloud, _square(-1.0, 2.0), day) for i, sensor, day, cloud, _ in SCENES]
    pixels = [(i, 1, x, y, *bands, 0, 0) for i, *_, cells in SCENES for (x, y), bands in cells.items()]
    site = {"site_id": 1, "alias": "a", "season_start_month": 5, "season_end_month": 9, "boundary": _square(0.0, 1.0),
            "utm_epsg": 32631, "cell_size": 30.0, "grid_width": 2, "grid_height": 1}
    # Pixel 0 lies west of the boundary's eastern edge at 1 degree, pixel 1 east of it.
    grids = [(1, 32631, 275_000.0, 56_000.0, 2000.0, 2, 1)]
    plots = [(k, 1, f"a_{k}", 0.5, lon, None, None) for k, lon in ((1, 0.99), (2, 1.004), (3, 1.5))]
    rows = {"site_grids": grids, "sample_plots": plots, "scenes": scenes, "scene_pixels": [*pixels, pixels[0]],
            "study_sites": [tuple(site.get(c) for c in SCHEMAS["study_sites"].names)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns) -> set:
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_yearly_composite_takes_the_season_median(spark, catalogue):
    got = _rows(imagery.yearly_composite_job(spark, catalogue), "year", "x", "y", "blue", "nir", "n_scenes")
    assert got == {(2000, 0, 0, 60.0, 90.0, 2), (2012, 0, 0, 7.0, 7.0, 1), (2012, 1, 0, 7.0, 7.0, 1),
                   (2014, 0, 0, 2.0, 5.0, 1)}


def test_merged_sensors_keep_clear_scenes_of_all_seasons(spark, catalogue):
    got = _rows(imagery.merge_sensors(spark, catalogue), "scene_id", "x", "red")
    assert got == {("june", 0, 30.0), ("july", 0, 130.0), ("winter", 0, 900.0), ("striped", 0, 7.0),
                   ("striped", 1, 7.0), ("late", 0, 4.0)}


def test_gaps_take_the_mean_of_their_neighbours(spark, catalogue):
    got = _rows(imagery.fill_gaps(spark, catalogue).where("scene_id = 'striped'"), "x", "y", "b1", "b7")
    assert got == {(0, 0, 7.0, 7.0), (1, 0, 7.0, 7.0)}


def test_monthly_stack_pools_the_years_before(spark, catalogue):
    stack = imagery.monthly_stack_job(spark, catalogue).where("x = 0 AND target_year < 2010")
    expected = {(year, month, blue) for year in (2000, 2001, 2002) for month, blue in ((1, 900.0), (6, 10.0), (7, 110.0))}
    assert _rows(stack, "target_year", "month", "blue") == expected
    one_year = imagery.monthly_stack(Tables(spark, catalogue), target_year=2001)
    assert _rows(one_year, "target_year", "month", "blue") == {row for row in expected if row[0] == 2001}


def test_band_completeness_counts_layers_in_reach(spark, catalogue):
    got = imagery.band_completeness(spark, catalogue).where(F.col("target_year").isin(1999, 2000, 2012, 2014))
    assert _rows(got, "target_year", "n_layers", "complete", "empty") == {
        (1999, 0, False, True), (2000, 18, False, False), (2012, 6, False, False), (2014, 12, False, False)}


def test_mosaic_shows_the_latest_value(spark, catalogue):
    got = _rows(imagery.mosaic(spark, catalogue), "target_year", "x", "blue")
    assert got == {(2000, 0, 500), (2001, 0, 500), (2002, 0, 500), (2012, 0, None), (2013, 0, None), (2014, 0, 2),
                   (2015, 0, 2), (2016, 0, 2), (2012, 1, 7), (2013, 1, 7), (2014, 1, 7)}


@pytest.mark.parametrize("statistic, blue", [("min", 10), ("median", 60), ("mean", 60)])
def test_window_composite_takes_scenes_around_the_date(spark, catalogue, statistic, blue):
    narrow = imagery.window_composite(spark, catalogue, statistic=statistic)
    assert _rows(narrow, F.year("target_date"), "blue", "n_scenes") == {(2000, 110, 1), (2014, 2, 1)}
    wide = imagery.window_composite(spark, catalogue, monthwindow=2, cloud_limit=6.0, statistic=statistic)
    assert (2000, 0, blue, 2) in _rows(wide, F.year("target_date"), "x", "blue", "n_scenes")


def test_greenness_inside_and_outside_the_boundary(spark, catalogue):
    got = {r.year: r for r in imagery.protection_effect_job(spark, catalogue).collect()}
    assert set(got) == {2000, 2012, 2014}
    assert (got[2012].n_inside, got[2012].n_outside, got[2012].difference) == (1, 1, 0.0)
    assert (got[2014].n_inside, got[2014].n_outside, got[2014].ndvi_outside, got[2014].difference) == (1, 0, None, None)
    assert got[2014].ndvi_inside == pytest.approx((5 - 4) / (5 + 4))


def test_fine_mosaic_repeats_each_pixel(spark, catalogue, tmp_path):
    got = imagery.fine_mosaic_job(spark, catalogue, str(tmp_path))
    late = {(2014, x, y, 2) for x in range(3) for y in range(3)}
    assert _rows(got, "target_year", "fine_x", "fine_y", "blue") == late | {(2014, x, y, 7) for x in range(3, 6) for y in range(3)}
    assert _rows(spark.read.parquet(str(tmp_path)).where("fine_x < 3"), "target_year", "fine_x", "fine_y", "blue") == late
    # 7 doesn't divide 30: a cell belongs to the pixel that holds its centre.
    odd = _rows(imagery.fine_mosaic_job(spark, catalogue, cell=7.0), "fine_x", "fine_y", "blue")
    assert odd == {(x, y, 2 if (x + 0.5) * 7 < 30 else 7) for x in range(9) for y in range(4) if (x + 0.5) * 7 < 60 and (y + 0.5) * 7 < 30}


def test_plots_are_sampled_in_every_scene(spark, catalogue, tmp_path):
    got = imagery.plot_observations_job(spark, catalogue, str(tmp_path))
    rows = {(r.loc_id, r.img_id): r for r in got.collect()}
    assert set(rows) == {(1, i) for i, *_ in SCENES} | {(2, "striped")} and got.count() == len(rows)
    june = rows[1, "june"]
    assert (str(june.date), june.ndvi, june.lon, june.lat) == ("2000-06-10", pytest.approx(10 / 70), 0.99, 0.5)
    assert rows[1, "striped"].ndvi is None
    assert spark.read.parquet(str(tmp_path)).where("year = 2000").count() == 4


def test_plots_meet_their_scenes_in_all_tasks(spark, catalogue):
    """A row for every plot and scene is work for all tasks, however small the tables are."""
    plan = imagery.plot_observations_job(spark, catalogue)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [site_id" in plan


def test_years_are_those_of_utc(spark, catalogue):
    """Midnight of 10 January in UTC is still the day before in Honolulu."""
    def dates():
        return _rows(imagery.plot_observations_job(spark, catalogue), "loc_id", "img_id", F.col("date").cast("string"))
    here = dates()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    try:
        assert dates() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_written_composites_can_be_read_by_site_and_year(spark, catalogue, tmp_path):
    imagery.yearly_composite_job(spark, catalogue, str(tmp_path / "yearly"))
    imagery.monthly_stack_job(spark, catalogue, str(tmp_path / "monthly"))
    yearly = spark.read.parquet(str(tmp_path / "yearly")).where("site_id = 1 AND year = 2014")
    assert _rows(yearly, "x", "blue", "n_scenes") == {(0, 2.0, 1)}
    assert spark.read.parquet(str(tmp_path / "monthly/stack")).where("target_year = 2014 AND month = 7").count() == 1
