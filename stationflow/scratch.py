"""Materialization of intermediate tables in the cluster's shared directory.

A materialized result has a truncated lineage, survives executor loss, and gives Spark accurate
size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationflow.files import OwnedPath

# Persists the tables that an operator's lazy result reads: ``materialize`` or ``Scratch.keep``.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_path(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``path`` and read them back with ``spark``."""
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once. As with a checkpoint, the files are retained for later lazy reads."""
    return materialize_to_path(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "step")
    )


class Scratch:
    """A per-job directory for intermediate tables, deleted when the ``with`` block exits.

    When not used as a context manager, the directory is retained for later lazy reads.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = OwnedPath(spark, shared_folder(spark), "scratch-")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The result is valid until the ``with`` block exits."""
        return materialize_to_path(
            self._spark, rows, f"{self._folder.location}/{uuid.uuid4().hex}"
        )
