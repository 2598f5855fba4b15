"""Raw point exports of the imagery service, and their normalisation.

Exports arrive as shards with a fixed set of metadata columns whose names hold
colons and dots (``system:index``, ``.geo``); band columns carry a ``_0_0``
suffix. ``normalize_exports`` turns them into one clean observation table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecospark.functions.columns import decode_ordinal_date, nan_to_null

# Metadata columns of a point export, dropped by normalisation (both spellings).
EXPORT_METADATA = ("system:index", "system_index", "_SAMPLE_PIXELSIZE", "_SAMPLE_ID",
                   "_SAMPLE_PROPERTIES", "_IMG_PROJ", ".geo", "geo")

EXPORT_CSV_SCHEMA = T.StructType([
    T.StructField("system:index", T.StringType()), T.StructField("_SAMPLE_KEY", T.LongType()),
    T.StructField("_IMG_ID", T.StringType()), T.StructField("_IMG_DATE", T.StringType()),
    T.StructField("NDVI_0_0", T.DoubleType()), T.StructField("EVI_0_0", T.DoubleType()),
    T.StructField("_SAMPLE_COORDS", T.StringType()),
    T.StructField("_SAMPLE_PIXELSIZE", T.DoubleType()), T.StructField("_SAMPLE_ID", T.StringType()),
    T.StructField("_SAMPLE_PROPERTIES", T.StringType()), T.StructField("_IMG_PROJ", T.StringType()),
    T.StructField(".geo", T.StringType()),
])


def read_export_csv(spark: SparkSession, path: str, pattern: str = "*.csv",
                    schema: T.StructType = EXPORT_CSV_SCHEMA) -> DataFrame:
    """Scan every CSV export shard under ``path`` (recursively) with a declared
    schema; the shard's file name is kept in ``source_file``."""
    return (spark.read.schema(schema)
            .option("header", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).option("escape", '"')
            .csv(path)
            .withColumn("source_file", F.col("_metadata.file_name")))


EXPORT_KEYS = ("loc_id", "date", "img_id")


def clean_exports(raw: DataFrame, bands: tuple[str, ...] = ("NDVI", "EVI")) -> DataFrame:
    """Row-by-row cleaning of point exports, before repeats are collapsed.

    * ``loc_id`` is ``_SAMPLE_KEY``; ``img_id`` is ``_IMG_ID``.
    * ``date`` decodes ``_IMG_DATE`` (``'year,day-of-year'``).
    * bands lose their ``_0_0`` suffix and are lower-cased; NaN becomes NULL.
    * ``lon`` and ``lat`` are the two numbers of ``_SAMPLE_COORDS``.
    """
    coords = F.split(F.regexp_replace(F.col("_SAMPLE_COORDS"), r"[\[\]\s]", ""), ",")
    names = [b.lower() for b in bands]
    return raw.select(
        F.col("_SAMPLE_KEY").cast("long").alias("loc_id"),
        decode_ordinal_date("_IMG_DATE").alias("date"),
        F.col("_IMG_ID").alias("img_id"),
        *[nan_to_null(F.col(f"`{b}_0_0`")).alias(n) for b, n in zip(bands, names)],
        coords.getItem(0).try_cast("double").alias("lon"),
        coords.getItem(1).try_cast("double").alias("lat"),
    )


def best_export_row(bands: tuple[str, ...] = ("NDVI", "EVI")) -> tuple[Column, list[str]]:
    """The aggregate that picks one row per key of cleaned exports, and the
    fields it carries: the larger first band (NULL last), then the larger
    second band, then the smaller lon and lat. Exact repeats therefore collapse
    to one row, and the order of rows doesn't matter."""
    names = [b.lower() for b in bands]
    order = []
    for i, n in enumerate(names):
        order += [F.col(n).isNotNull().alias(f"_has{i}"),
                  F.coalesce(F.col(n), F.lit(0.0)).alias(f"_val{i}")]
    order += [(-F.col(c)).alias(f"_less_{c}") for c in ("lon", "lat")]
    fields = names + ["lon", "lat"]
    return F.max(F.struct(*order, *[F.col(f) for f in fields])), fields


def normalize_exports(raw: DataFrame, bands: tuple[str, ...] = ("NDVI", "EVI")) -> DataFrame:
    """Clean point exports: one row per (loc_id, date, img_id); see
    ``clean_exports`` for the columns and ``best_export_row`` for the rule
    between rows of one key."""
    best, fields = best_export_row(bands)
    picked = clean_exports(raw, bands).groupBy(*EXPORT_KEYS).agg(best.alias("_b"))
    return picked.select(*EXPORT_KEYS, *[F.col("_b")[f].alias(f) for f in fields])


def write_observations(obs: DataFrame, path: str) -> None:
    """Write the clean observation table partitioned by year."""
    (obs.withColumn("year", F.year("date"))
     .repartition("year")
     .write.mode("overwrite").partitionBy("year").parquet(path))
