"""Declared schemas of the input tables and their scans.

Every scan uses an explicit schema, so a changed export fails loudly instead of
being re-inferred, and Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Geometry: kind, epsg and parts -> rings -> vertices; ring 0 of a part is its exterior.
GEOM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "study_sites": _schema(
        ("site_id", L), ("alias", S), ("site_name", S), ("season_start_month", I),
        ("season_end_month", I), ("peak_start_month", I), ("peak_end_month", I),
        ("center_lon", D), ("center_lat", D), ("boundary", GEOM), ("utm_epsg", I),
        ("grid_x0", D), ("grid_y0", D), ("cell_size", D), ("grid_width", I),
        ("grid_height", I)),
    "site_grids": _schema(
        ("site_id", L), ("utm_epsg", I), ("grid_x0", D), ("grid_y0", D), ("cell_size", D),
        ("grid_width", I), ("grid_height", I)),
    "terrain_cells": _schema(("site_id", L), ("x", I), ("y", I), ("elevation", D)),
    "herd_counts": _schema(("site_id", L), ("year", I), ("livestock", L), ("source", S)),
    "objective_votes": _schema(("objective", S), ("rank1", L), ("rank2", L), ("rank3", L)),
    "sample_plots": _schema(
        ("plot_key", L), ("site_id", L), ("loc_id", S), ("latitude", D), ("longitude", D),
        ("elevation", D), ("selected_on", DATE)),
    "veg_exports": _schema(
        ("system_index", S), ("_SAMPLE_KEY", L), ("_IMG_ID", S), ("_IMG_DATE", S),
        ("NDVI_0_0", D), ("EVI_0_0", D), ("_SAMPLE_COORDS", S), ("_SAMPLE_PIXELSIZE", D),
        ("_SAMPLE_ID", S), ("_SAMPLE_PROPERTIES", S), ("_IMG_PROJ", S), ("geo", S)),
    "export_shards": _schema(
        ("shard", S), ("turn", I), ("system_index", S), ("_SAMPLE_KEY", L), ("_IMG_ID", S),
        ("_IMG_DATE", S), ("NDVI_0_0", D), ("EVI_0_0", D), ("_SAMPLE_COORDS", S),
        ("_SAMPLE_PIXELSIZE", D), ("_SAMPLE_ID", S), ("_SAMPLE_PROPERTIES", S), ("_IMG_PROJ", S),
        ("geo", S)),
    "climate_exports": _schema(
        ("PlotKey", L), ("id", S), ("img_date", DATE), ("tmmn", D), ("tmmx", D),
        ("pr", D), ("pdsi", D)),
    "gcm_rows": _schema(
        ("site_id", L), ("location", L), ("scenario", S), ("model", S), ("img_date", DATE),
        ("tasmin", D), ("tasmax", D), ("pr", D)),
    "scenes": _schema(
        ("scene_id", S), ("sensor", S), ("site_id", L), ("acquired_at", TS),
        ("cloud_cover", D), ("footprint", GEOM), ("processed_at", TS)),
    "scene_pixels": _schema(
        ("scene_id", S), ("site_id", L), ("x", I), ("y", I), ("b1", I), ("b2", I),
        ("b3", I), ("b4", I), ("b5", I), ("b6", I), ("b7", I), ("bqa", I), ("cloud", I)),
    "land_cover": _schema(
        ("location", L), ("img_date", DATE), ("lc_type1", I), ("lc_type2", I),
        ("lc_type3", I), ("lc_type4", I), ("lc_type5", I)),
    "protected_areas": _schema(
        ("wdpaid", L), ("wdpa_pid", S), ("name", S), ("marine", S), ("iucn_cat", S),
        ("parent_iso", S), ("sub_loc", S), ("rep_area", D), ("status_yr", I),
        ("release", S), ("geometry", GEOM)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).scenes`` scans ``scenes.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
