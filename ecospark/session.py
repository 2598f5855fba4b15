"""Session construction and lineage cutting for iterative jobs."""

from __future__ import annotations

import tempfile
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "ecospark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is required: dates are derived from UTC acquisition times.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from ``spark.checkpoint.dir`` (or an already set checkpoint
    directory). Only a local-mode session without either gets a private
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "iterative jobs need spark.checkpoint.dir set to a shared folder")
        configured = tempfile.mkdtemp(prefix="ecospark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def deal_over_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hashed by ``keys`` over as many tasks as shuffles have. Adaptive
    execution joins small partitions into one task, which is wrong for steps
    that are work for the processor rather than for the disk."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ship_by_value(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when they are sent to
    executors (pandas UDFs), so executors need not have the package installed."""
    cloudpickle.register_pickle_by_value(module)
