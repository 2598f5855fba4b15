"""GeoJSON features in and out of the ``geom`` struct.

Features are written one per line, so large layers split across tasks on
read, and every file of a target folder is replaced on write. Points are
geometries of kind ``Point`` whose only vertex is the first one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.functions.columns import col
from ecospark.sources.tables import GEOM

# Members of a feature as the reader needs them; coordinates are parsed once their depth is known.
GEOMETRY_JSON = "struct<type:string,coordinates:string>"
CRS_JSON = "struct<properties:struct<name:string>>"


def _xy(p):
    return F.array(p["x"], p["y"])


def point_geometry(x: str | Column, y: str | Column, epsg: int = 4326) -> Column:
    """A ``geom`` struct of kind Point."""
    vertex = F.struct(col(x).alias("x"), col(y).alias("y"))
    return F.struct(F.lit("Point").alias("kind"), F.lit(epsg).alias("epsg"),
                    F.array(F.array(F.array(vertex))).alias("parts")).cast(GEOM)


def geometry_json(geom: str | Column) -> Column:
    """GeoJSON text of a Point, Polygon or MultiPolygon geometry (NULL stays NULL)."""
    g = col(geom)

    def rings(part):
        return F.transform(part, lambda ring: F.transform(ring, _xy))

    def text(kind, coordinates):
        return F.to_json(F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")))
    return (F.when(g.isNull(), None).when(g["kind"] == "Point", text("Point", _xy(g["parts"][0][0][0])))
            .when(g["kind"] == "Polygon", text("Polygon", rings(g["parts"][0])))
            .otherwise(text("MultiPolygon", F.transform(g["parts"], rings))))


def feature_json(geom: str, properties: Sequence[str], feature_id: str | None = None) -> Column:
    """GeoJSON Feature text; coordinates other than WGS 84 name their system."""
    epsg = F.col(geom)["epsg"]
    crs = F.when(epsg != 4326, F.concat(
        F.lit('"crs":{"type":"name","properties":{"name":"EPSG:'), epsg.cast("string"), F.lit('"}},')))
    ident = F.lit("") if feature_id is None else F.concat(F.lit('"id":'), F.col(feature_id).cast("string"), F.lit(","))
    return F.concat(F.lit('{"type":"Feature",'), ident, F.coalesce(crs, F.lit("")), F.lit('"geometry":'),
                    F.coalesce(geometry_json(geom), F.lit("null")), F.lit(',"properties":'),
                    F.to_json(F.struct(*[F.col(p) for p in properties])), F.lit("}"))


def feature_lines(df: DataFrame, geom: str, properties: Sequence[str]) -> DataFrame:
    """One GeoJSON Feature text per row in column ``value``."""
    return df.select(feature_json(geom, properties).alias("value"))


def write_features(df: DataFrame, path: str, geom: str, properties: Sequence[str],
                   partition_by: Sequence[str] = (), feature_id: str | None = None) -> None:
    """Write line-delimited GeoJSON, replacing the target folder. ``feature_id``
    names a numeric column for the id of each feature."""
    w = df.select(*partition_by, feature_json(geom, properties, feature_id).alias("value")).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def parse_geometry(kind: Column, coordinates: Column, epsg: Column | None = None) -> Column:
    """The ``geom`` struct of a GeoJSON geometry's type and coordinates text."""
    def ring(r):
        return F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    point = F.from_json(coordinates, "array<double>")
    poly = F.transform(F.from_json(coordinates, "array<array<array<double>>>"), ring)
    multi = F.transform(F.from_json(coordinates, "array<array<array<array<double>>>>"),
                        lambda part: F.transform(part, ring))
    parts = (F.when(kind == "Point", F.array(F.array(ring(F.array(point)))))
             .when(kind == "Polygon", F.array(poly)).otherwise(multi))
    geom = F.struct(kind.alias("kind"), F.coalesce(epsg, F.lit(4326)).alias("epsg") if epsg is not None
                    else F.lit(4326).alias("epsg"), parts.alias("parts")).cast(GEOM)
    return F.when(kind.isNotNull(), geom)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read line-delimited GeoJSON features: ``properties`` as a map of text
    values and ``geometry`` as the ``geom`` struct (EPSG 4326)."""
    raw = spark.read.text(path)
    parsed = raw.select(F.from_json("value", f"struct<geometry:{GEOMETRY_JSON},properties:map<string,string>>").alias("f"))
    return parsed.select(F.col("f.properties").alias("properties"),
                         parse_geometry(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"))


def scan_features(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """Scan line-delimited GeoJSON with typed properties, given as a column list
    such as ``"name string, rep_area double"``. Returns those columns and
    ``geometry``; filters on the columns apply before any geometry is parsed."""
    fields = properties.replace(" ", ":").replace(",:", ",")
    rows = spark.read.schema(f"crs {CRS_JSON}, geometry {GEOMETRY_JSON}, properties struct<{fields}>").json(path)
    epsg = F.regexp_extract("crs.properties.name", r"(\d+)$", 1).try_cast("int")
    return rows.select("properties.*", parse_geometry(F.col("geometry.type"), F.col("geometry.coordinates"), epsg).alias("geometry"))
