"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import table
from ecospark.operators.components import connected_components
from ecospark.session import cut_lineage

SEED = 42


def fingerprint_of(text: str | None, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of ``text``, as a signed long.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 hashes, repeats included. Fewer
    words than ``width`` make one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)))] or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _block_keys(bits: int, max_distance: int, blocks: int) -> list[int]:
    """Masks of all choices of ``blocks - max_distance`` blocks of a fingerprint.
    Fingerprints within ``max_distance`` agree under at least one of them."""
    edges = [round(i * bits / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(masks, blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(distinct: DataFrame, max_distance: int = 2, blocks: int = 6) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints within ``max_distance`` bits.

    A row per choice of blocks is joined on the masked value: with the default
    six blocks, candidates share over 40 bits, so a bucket holds few besides
    true neighbours however many documents there are.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in _block_keys(64, max_distance, blocks)))
    keyed = (distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
             .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")))
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")))
            .selectExpr("a.fingerprint AS a", "b.fingerprint AS b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
            .distinct())


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 2) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in few bits.

    Equal fingerprints collapse to one node before pairs are sought, so exact
    copies never meet. Returns doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that a chain of links reaches. Null and
    empty texts have fingerprint zero and are linked like any other; rows
    without a doc_id take part but never name a group (a group of only such
    rows has a null component_id); repeated rows come back as often as they
    came. Only doc_id and text are read.
    """
    marked = cut_lineage(fingerprints(docs, width))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_fingerprints(distinct, max_distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    groups = (rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
              .select("fingerprint", "component_id"))
    named = (distinct.join(groups, "fingerprint", "left")
             .selectExpr("fingerprint", "coalesce(component_id, first_id) AS component_id"))
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def first_of_each_group(docs: DataFrame, width: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest
    doc_id stays. Rows that share a doc_id are one document and stay together;
    rows without a doc_id all stay, as nothing tells them apart."""
    copies = (near_duplicates(docs, width, max_distance).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("copy_id")).distinct())
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 bits apart."""
    return near_duplicates(table(spark, data_dir, "documents"))
