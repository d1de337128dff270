"""Compression of short token id sequences for shuffling.

The shuffle codec has no entropy coding, which is what compresses token ids. Zstandard does, but
only at the byte level. Each id is therefore first mapped to its frequency rank in the corpus, which
makes most high bytes zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.tasks import map_batches, iter_text_blocks


def concat_ids(binary_ids: pa.Array, id_type: np.dtype) -> np.ndarray:
    """Concatenate binary-encoded id sequences into a single array of ids."""
    return np.frombuffer(b"".join(binary_ids.to_pylist()), id_type)


@dataclass(frozen=True)
class IdCodec:
    """A lossless codec for the ids in ``by_use``, which is sorted by descending frequency."""

    by_use: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, id_type: np.dtype) -> "IdCodec":
        """Fit a codec to the binary ``ids`` column. Collects at most one row per distinct token."""

        def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, column="ids"):
                counts = np.bincount(concat_ids(block["ids"], id_type))
                yield pa.record_batch(
                    {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
                )

        counts_df = map_batches(df.select("ids"), count_ids, "id long, uses long")
        totals = counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).collect()
        totals.sort(key=lambda row: (-row.uses, row.id))
        return cls(np.array([row.id for row in totals], id_type))

    def compress(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Split ``ids`` into sequences of the given lengths and compress each independently."""
        ranks = np.zeros(int(self.by_use.max(initial=0)) + 1, self.by_use.dtype)
        ranks[self.by_use] = np.arange(len(self.by_use))
        compressor = zstandard.ZstdCompressor()
        sequences = np.split(ranks[ids], lengths_to_offsets(lengths)[1:])
        return [compressor.compress(sequence.tobytes()) for sequence in sequences]

    def restore(self, compressed: bytes) -> np.ndarray:
        """Decompress one sequence back to its token ids."""
        return self.by_use.take(
            np.frombuffer(zstandard.decompress(compressed), self.by_use.dtype)
        )
