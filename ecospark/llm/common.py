"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows of (two or three) numbers that may be broadcast: a few dozen MB at most.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one struct column ``document`` beside new columns, so that
    names in ``docs`` can't clash with them."""
    return docs.select(F.struct("*").alias("document"),
                       *(column.alias(name) for name, column in columns.items()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df``, already materialised, for broadcast when it has at most
    ``limit`` rows; larger ones are left to shuffled joins."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, *columns: str) -> DataFrame:
    """doc_id, text and label columns of ``size`` labelled documents at most,
    drawn by the hash of their id, so the same rows come back every time."""
    drawn = (labels.where(" AND ".join(f"{c} IS NOT NULL" for c in ("doc_id", *columns)))
             .groupBy("doc_id").agg(*(F.min(c).alias(c) for c in columns))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
