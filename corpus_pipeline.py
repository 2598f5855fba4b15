"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns the pieces of the packed sequences. Stages
are written as Parquet in the checkpoint folder and read again, so a lost
executor never repeats finished stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ecospark.llm.common import table, tokenizer_path
from ecospark.llm.decontamination import without_benchmark
from ecospark.llm.line_quality import keep_content
from ecospark.llm.packing import pack_documents
from ecospark.llm.personal_data import redact, train_span_classifier
from ecospark.llm.simhash import first_of_each_group
from ecospark.session import checkpoint_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold mostly content; the field learns from the labels table."""
    return keep_content(docs, table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return first_of_each_group(docs)


def benchmark_questions(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without questions of the benchmark table."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets."""
    return redact(docs, train_span_classifier(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of sequences of 1,024 tokens, with their token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark questions", benchmark_questions),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``.

    Null texts are treated as empty and repeated rows as one document, as each
    stage says; no documents give no pieces.
    """
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
