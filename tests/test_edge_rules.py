"""Rules at the edges: constant series, voids, single years and narrow footprints."""

import pytest
from pyspark.sql import functions as F

from ecospark.operators import raster, timeseries
from ecospark.plans import climate, imagery


def test_shade_of_a_void_with_all_neighbours(spark):
    cells = spark.createDataFrame([(1, x, y, None if (x, y) == (1, 1) else 5.0) for x in range(3) for y in range(3)],
                                  "site_id long, x int, y int, elevation double")
    sites = spark.createDataFrame([(1, 3, 3)], "site_id long, grid_width int, grid_height int")
    shade = {(r.x, r.y): r.shade for r in raster.hillshade(cells, sites).collect()}
    assert shade[1, 1] == pytest.approx(255 * (2 ** -0.5 + 1) / 2)
    assert shade[0, 1] is None and shade[0, 0] is not None


def test_no_years_where_the_last_is_before_the_first(spark):
    spans = spark.createDataFrame([(1, 2000, 1999), (2, 2000, 2001)], "k long, a int, b int")
    assert sorted(tuple(r) for r in timeseries.year_spine(spans, ["k"], "a", "b").collect()) == [(2, 2000), (2, 2001)]


def test_constant_climate_has_no_deviation(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/climate_exports.parquet")
    plot = rows.select("PlotKey").first()[0]
    constant = rows.filter(F.col("PlotKey") == plot).withColumn("tmmn", F.lit(-123.5).cast(rows.schema["tmmn"].dataType))
    constant.write.parquet(str(tmp_path / "climate_exports.parquet"))
    normals = climate.climate_normals_job(spark, str(tmp_path)).filter("variable = 'tmmn'").collect()
    assert normals and max(r.std_pop for r in normals) < 1e-12


def test_footprints_narrower_than_the_inset_keep_nothing(spark, small_dir):
    assert imagery.trim_scene_edges(spark, small_dir, inset_m=1e6).count() == 0
    assert imagery.trim_scene_edges(spark, small_dir, inset_m=0.0).count() > 0
