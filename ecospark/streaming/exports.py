"""Incremental ingestion of vegetation exports into one clean, always complete table.

Export shards land over time. A file stream hands over only the new ones, which
are cleaned and merged into a table kept in buckets of keys: a merge reads and
rewrites the buckets that the new rows fall into and leaves the others alone.
The new bucket files go live together, when a small list of current files is
written; until then, readers see the table as it was. Merging the same rows again
changes nothing, so a batch that stopped half-way is simply taken in once more.

A table folder holds ``files/<version>/bucket=<n>`` with rows and
``versions/version=<n>`` with the list of current files. Files that no current
list names are never read; they can be removed while no ingestion runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ecospark.session import cut_lineage
from ecospark.sources.exports import EXPORT_KEYS, best_export_row, clean_exports
from ecospark.sources.tables import SCHEMAS

CLEAN_SCHEMA = "loc_id long, date date, img_id string, ndvi double, evi double, lon double, lat double"
LIST_SCHEMA = "bucket int, folder string, label string, version long"


def _bucket(buckets: int) -> F.Column:
    """A plot's year stays together, so that late exports of few plots or years touch few buckets."""
    return F.pmod(F.xxhash64("loc_id", F.year("date")), F.lit(buckets)).cast("int")


def _best_rows(cleaned: DataFrame, *carried: str) -> DataFrame:
    best, fields = best_export_row()
    picked = cleaned.groupBy(*EXPORT_KEYS, *carried).agg(best.alias("_b"))
    return picked.select(*EXPORT_KEYS, *[F.col("_b")[f].alias(f) for f in fields], *carried)


def _current_files(spark: SparkSession, table_dir: str, label: str | None = None) -> list[T.Row]:
    """The newest list of bucket files, or the newest with the given label."""
    try:
        lists = spark.read.schema(LIST_SCHEMA).json(f"{table_dir}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    chosen = lists if label is None else lists.where(F.col("label") == label)
    newest = chosen.agg(F.max("version")).first()[0]
    return lists.where(F.col("version") == newest).collect() if newest is not None else []


def _read_buckets(spark: SparkSession, table_dir: str, files: list[T.Row]) -> DataFrame:
    paths = [f"{table_dir}/files/{f.folder}/bucket={f.bucket}" for f in files]
    return spark.read.schema(CLEAN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CLEAN_SCHEMA)


def merge_exports(raw: DataFrame, table_dir: str, label: str = "", buckets: int = 64) -> int:
    """Merge raw export rows into the table and publish it; returns its version.

    ``label`` names the new version. ``buckets`` counts when the table is created
    and must stay the same afterwards. No rows still make a version, equal to the last.
    """
    spark = raw.sparkSession
    current = _current_files(spark, table_dir)
    version = current[0].version + 1 if current else 0
    fresh = cut_lineage(_best_rows(clean_exports(raw)).withColumn("bucket", _bucket(buckets)))
    touched = {r.bucket for r in fresh.select("bucket").distinct().collect()}
    before = _read_buckets(spark, table_dir, [f for f in current if f.folder and f.bucket in touched])
    merged = _best_rows(fresh.unionByName(before.withColumn("bucket", _bucket(buckets))), "bucket")
    # A folder of its own for every attempt: files that readers may be using are never replaced.
    folder = f"{version}-{uuid.uuid4()}"
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table_dir}/files/{folder}")
    files = [(b, folder) for b in touched] + [(f.bucket, f.folder) for f in current if f.bucket not in touched]
    entries = [(b, f, label, version) for b, f in files] or [(None, None, label, version)]
    # One file, moved into place as a whole: this is the moment the merge becomes visible.
    (spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1).write.partitionBy("version").mode("append")
     .json(f"{table_dir}/versions"))
    return version


def read_ingested(spark: SparkSession, table_dir: str, label: str | None = None) -> DataFrame:
    """The clean observation table, as it is now or as it was after the merge ``label``."""
    return _read_buckets(spark, table_dir, [f for f in _current_files(spark, table_dir, label) if f.folder])


def export_stream(spark: SparkSession, source_dir: str, turns: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw export rows from the Parquet shards arriving in ``source_dir``;
    with ``turns``, shards lie in folders ``turn=<n>``."""
    schema = T.StructType(SCHEMAS["veg_exports"].fields + [T.StructField("turn", T.IntegerType())] * turns)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ingest_exports(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   turns: bool = False, once: bool = True, interval: str = "1 minute",
                   max_files_per_trigger: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Start the ingestion query.

    With ``turns``, each turn of a batch is merged and published on its own, in
    order and under its number as label; otherwise each batch is. With ``once``
    the query takes in every shard present now and stops; otherwise it looks for
    new ones every ``interval``.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        if not turns:
            merge_exports(batch, table_dir, f"batch {batch_id}", buckets)
            return
        # Shards are filed by turn, so each merge reads only the files of its own turn.
        for turn in sorted(r.turn for r in batch.select("turn").distinct().collect()):
            merge_exports(batch.where(F.col("turn") == turn), table_dir, str(turn), buckets)

    writer = (export_stream(spark, source_dir, turns, max_files_per_trigger)
              .writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take_in))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()
