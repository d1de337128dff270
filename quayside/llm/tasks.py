"""Helpers for running NumPy code in Spark tasks on size-bounded blocks of text."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import MEGABYTE

BLOCK_BYTES = 4 * MEGABYTE


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient in local mode or with a shared mount. Otherwise, use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[2])])
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


def _block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return balanced row slices, each at most ``block_bytes`` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    num_blocks = -(-end_offsets[-1] // block_bytes)
    split_indices = (
        np.flatnonzero(np.diff((end_offsets - 1) * num_blocks // end_offsets[-1])) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of a non-null text or binary column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _block_slices(batch[column], block_bytes)
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null text column as a scalar Arrow UDF, one block at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = (texts[row_slice] for row_slice in _block_slices(texts, block_bytes))
        return pa.concat_arrays([func(block) for block in blocks])

    add_library_to_worker_path(SparkSession.active())
    return F.arrow_udf(apply_in_blocks, return_type)(text)
