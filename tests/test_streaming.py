"""The ingested export table equals a full rebuild after every turn."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ecospark.sources.exports import normalize_exports
from ecospark.sources.tables import Tables
from ecospark.streaming import exports
from ecospark.streaming.exports import ingest_exports, merge_exports, read_ingested
from tests.conftest import assert_frames_match


def _rebuilt(rows):
    return normalize_exports(rows).toPandas()


def test_ingestion_matches_batch(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).veg_exports
    # Shards by plot parity and year half, so repeats of one key land in different shards.
    part = (F.col("_SAMPLE_KEY") % 2) * 2 + F.when(F.substring("_IMG_DATE", 1, 4) < "2003", 0).otherwise(1)
    src, sink, ckpt = (os.path.join(str(tmp_path), d) for d in ("src", "sink", "ckpt"))
    tagged = raw.withColumn("_shard", part)
    # A few exact repeats of early rows arrive again in the last shard.
    again = raw.filter(F.col("_SAMPLE_KEY") % 2 == 0).limit(20).withColumn("_shard", F.lit(3))
    shards = tagged.unionByName(again)

    def land(i):
        shards.filter(F.col("_shard") == i).drop("_shard").write.parquet(os.path.join(src, f"shard_{i}"))

    os.makedirs(src)
    land(0)
    land(1)
    ingest_exports(spark, src + "/*", sink, ckpt).awaitTermination()
    first = raw.filter(F.col("_SAMPLE_KEY") % 2 == 0)
    assert_frames_match(read_ingested(spark, sink).toPandas(), normalize_exports(first).toPandas())

    land(2)
    land(3)
    ingest_exports(spark, src + "/*", sink, ckpt).awaitTermination()
    assert_frames_match(read_ingested(spark, sink).toPandas(),
                        normalize_exports(shards.drop("_shard")).toPandas())


@pytest.fixture(scope="module")
def shards(spark, small_dir):
    """Shards of four turns; the last one is delivered twice."""
    rows = Tables(spark, small_dir).export_shards.where("turn <= 4")
    again = rows.where("turn = 2").withColumns({"turn": F.lit(4), "shard": F.concat("shard", F.lit("-again"))})
    return rows.unionByName(again).checkpoint()


def _land(rows, folder):
    rows.repartition("turn", "shard").write.mode("append").partitionBy("turn", "shard").parquet(folder)


def test_every_turn_equals_a_rebuild(spark, shards, tmp_path):
    landing, table, progress = (str(tmp_path / d) for d in ("landing", "table", "progress"))
    _land(shards.where("turn <= 3"), landing)
    ingest_exports(spark, landing, table, progress, turns=True, buckets=4).awaitTermination()
    _land(shards.where("turn = 4"), landing)
    ingest_exports(spark, landing, table, progress, turns=True, buckets=4).awaitTermination()
    for turn in (1, 2, 3, 4):
        assert_frames_match(read_ingested(spark, table, str(turn)).toPandas(), _rebuilt(shards.where(F.col("turn") <= turn)))
    assert_frames_match(read_ingested(spark, table).toPandas(), _rebuilt(shards))


def test_a_stop_amid_a_turn_loses_and_repeats_nothing(spark, shards, tmp_path, monkeypatch):
    landing, table, progress = (str(tmp_path / d) for d in ("landing", "table", "progress"))
    _land(shards, landing)
    merge, calls = merge_exports, []

    def stops_once(raw, table_dir, label, buckets):
        calls.append(label)
        if calls == ["1", "2"]:
            # Files are written, but the run ends before they go live.
            raw.write.parquet(f"{table_dir}/files/1-lost/bucket=0")
            raise RuntimeError("power cut")
        return merge(raw, table_dir, label, buckets)

    monkeypatch.setattr(exports, "merge_exports", stops_once)
    with pytest.raises(Exception, match="power cut"):
        ingest_exports(spark, landing, table, progress, turns=True, buckets=4).awaitTermination()
    assert_frames_match(read_ingested(spark, table).toPandas(), _rebuilt(shards.where("turn = 1")))
    ingest_exports(spark, landing, table, progress, turns=True, buckets=4).awaitTermination()
    assert calls == ["1", "2", "1", "2", "3", "4"]
    assert_frames_match(read_ingested(spark, table).toPandas(), _rebuilt(shards))


def test_merges_leave_other_buckets_alone(spark, shards, tmp_path):
    table = str(tmp_path / "table")
    merge_exports(shards, table, "all", buckets=16)
    before = {f.bucket: f.folder for f in exports._current_files(spark, table)}
    one = shards.limit(1).withColumn("NDVI_0_0", F.lit(0.99))
    assert merge_exports(one, table, "late", buckets=16) == 1
    after = {f.bucket: f.folder for f in exports._current_files(spark, table)}
    assert len(before) == len(after) > 4 and sum(before[b] != after[b] for b in after) == 1
    assert_frames_match(read_ingested(spark, table).toPandas(), _rebuilt(shards.unionByName(one)))
    assert_frames_match(read_ingested(spark, table, "all").toPandas(), _rebuilt(shards))


def test_order_and_spread_of_rows_do_not_matter(spark, shards, tmp_path):
    rows = shards.withColumn("turn", F.pmod(F.xxhash64("system_index", "shard"), F.lit(3)))
    for turn in (2, 0, 1):
        merge_exports(rows.where(F.col("turn") == turn).orderBy(F.rand(turn)), str(tmp_path), str(turn), buckets=4)
    merge_exports(rows.limit(0), str(tmp_path), "nothing", buckets=4)
    assert_frames_match(read_ingested(spark, str(tmp_path)).toPandas(), _rebuilt(shards))


def test_ties_take_the_westernmost_row(spark, shards):
    row = shards.limit(1)
    rows = [row.withColumns({"NDVI_0_0": F.lit(n).cast("double"), "EVI_0_0": F.lit(e).cast("double"), "_SAMPLE_COORDS": F.lit(c)})
            for n, e, c in ((0.5, 0.1, "[3.0,1.0]"), (0.5, 0.1, "[2.0,9.0]"), (0.5, 0.1, "[2.0,8.0]"), (0.5, None, "[1.0,1.0]"))]
    got = normalize_exports(rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])).collect()
    assert [(r.ndvi, r.evi, r.lon, r.lat) for r in got] == [(0.5, 0.1, 2.0, 8.0)]
