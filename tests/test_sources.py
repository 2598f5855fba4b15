"""Export normalisation and feature files: hand-made rows and round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row
from pyspark.sql import types as T

from ecospark.sources.exports import normalize_exports, read_export_csv
from ecospark.sources.features import read_features, write_features
from ecospark.sources.tables import GEOM, SCHEMAS


def export_rows(spark, rows):
    cols = [f.name for f in SCHEMAS["veg_exports"].fields]
    full = [{**{c: None for c in cols}, **r} for r in rows]
    return spark.createDataFrame([Row(**{c: r[c] for c in cols}) for r in full],
                                 SCHEMAS["veg_exports"])


def test_normalize_exports_cleans_and_dedupes(spark):
    # Made-up export rows: a padded and an unpadded day, a NaN, an exact repeat
    # and two differing rows of one key.
    base = {"_IMG_ID": "LT05_131026_19960107", "_SAMPLE_COORDS": "[101.5, 47.25]"}
    rows = [
        {**base, "_SAMPLE_KEY": 1, "_IMG_DATE": "1996,007", "NDVI_0_0": 0.3, "EVI_0_0": 0.2},
        {**base, "_SAMPLE_KEY": 1, "_IMG_DATE": "1996,007", "NDVI_0_0": 0.3, "EVI_0_0": 0.2},
        {**base, "_SAMPLE_KEY": 2, "_IMG_DATE": "1996,7", "NDVI_0_0": float("nan"), "EVI_0_0": 0.1},
        {**base, "_SAMPLE_KEY": 3, "_IMG_DATE": "1996,7", "NDVI_0_0": 0.1, "EVI_0_0": None},
        {**base, "_SAMPLE_KEY": 3, "_IMG_DATE": "1996,7", "NDVI_0_0": 0.4, "EVI_0_0": None},
    ]
    out = {r.loc_id: r for r in normalize_exports(export_rows(spark, rows)).collect()}
    assert len(out) == 3
    assert out[1].date == dt.date(1996, 1, 7) and out[2].date == dt.date(1996, 1, 7)
    assert (out[1].ndvi, out[1].evi, out[1].lon, out[1].lat) == (0.3, 0.2, 101.5, 47.25)
    assert out[2].ndvi is None and out[2].evi == 0.1
    assert out[3].ndvi == 0.4


def test_export_csv_round_trip(spark, tmp_path):
    folder = tmp_path / "exports" / "site1"
    folder.mkdir(parents=True)
    # A made-up export shard with the service's column names.
    (folder / "shard_0.csv").write_text(
        "system:index,_SAMPLE_KEY,_IMG_ID,_IMG_DATE,NDVI_0_0,EVI_0_0,_SAMPLE_COORDS,"
        "_SAMPLE_PIXELSIZE,_SAMPLE_ID,_SAMPLE_PROPERTIES,_IMG_PROJ,.geo\n"
        '0_0,7,LC08_131026_20150601,"2015,152",0.5,0.3,"[100.0,45.0]",30,s,{},EPSG:4326,'
        '"{""type"":""Point""}"\n')
    (folder / "notes.txt").write_text("not an export")
    raw = read_export_csv(spark, str(tmp_path / "exports"))
    assert raw.count() == 1
    obs = normalize_exports(raw).first()
    assert (obs.loc_id, obs.date, obs.ndvi, obs.lon) == (7, dt.date(2015, 6, 1), 0.5, 100.0)
    assert raw.first().source_file == "shard_0.csv"


def test_features_round_trip(spark, tmp_path):
    sq = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]
    far = [{"x": 5.0, "y": 5.0}, {"x": 6.0, "y": 5.0}, {"x": 6.0, "y": 6.0}, {"x": 5.0, "y": 5.0}]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("region", T.StringType()),
                           T.StructField("name", T.StringType()), T.StructField("g", GEOM)])
    df = spark.createDataFrame([
        (1, "a", "Ünïcode \"quoted\"", {"kind": "Polygon", "epsg": 4326, "parts": [[sq]]}),
        (2, "b", "two", {"kind": "MultiPolygon", "epsg": 4326, "parts": [[sq], [far]]})], schema)
    path = os.path.join(str(tmp_path), "features")
    write_features(df, path, "g", ["id", "name"], partition_by=["region"])
    assert {"region=a", "region=b"} <= set(os.listdir(path))
    back = {int(r.properties["id"]): r for r in read_features(spark, path).collect()}
    assert back[1].properties["name"] == "Ünïcode \"quoted\""
    assert back[1].geometry.kind == "Polygon"
    assert back[2].geometry.kind == "MultiPolygon"
    assert [[[(p.x, p.y) for p in ring] for ring in part] for part in back[2].geometry.parts] == \
        [[[(p["x"], p["y"]) for p in sq]], [[(p["x"], p["y"]) for p in far]]]
