"""Scratch storage in the cluster's shared checkpoint directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from quayside.storage import files


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # Local mode runs in a single process, so the SparkFiles root directory is shared.
    return SparkFiles.getRootDirectory()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = (
        f"{_shared_folder(spark).rstrip('/')}/quayside-{purpose}-{uuid.uuid4().hex}"
    )
    files.make_temporary_folder(spark, folder)
    return folder


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy supports
    column pruning, and its actual size tells the optimizer whether a broadcast is safe.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running jobs do not leak files."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        files.remove_own_folder(rows.sparkSession, folder)
