"""Packing of documents into training sequences, splitting only those that exceed the capacity.

Only the histogram of piece lengths is collected to the driver, with at most one row per length.
The resulting bin-packing plan maps each length and rank to a position, so a join places all pieces.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import concat_ranges, lengths_to_offsets
from quayside.llm.bin_plan import Bins, plan_bins
from quayside.llm.corpus import document_id, get_shuffle_partitions, text_or_empty
from quayside.llm.tasks import map_batches, iter_text_blocks
from quayside.llm.token_ids import (
    TOKEN_BLOCK_BYTES,
    encoder_for,
    resolve_tokenizer_path,
)
from quayside.operators.frames import literal_frame
from quayside.operators.ordered import with_running_totals
from quayside.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENTS_SCHEMA = "size long, first_rank long, end_rank long, copies long, first_sequence long, base long"


def split_documents(
    documents: DataFrame,
    capacity: int,
    tokenizer_path: str,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` ids.

    The last piece of a document may be shorter.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
            ids, doc_lengths = encoder_for(tokenizer_path).encode(block["text"], end_id)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            offsets = np.append(lengths_to_offsets(lengths), len(ids))
            columns = {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": [
                    *map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1]))
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(columns)

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return map_batches(
        documents.select(document_id(), text_or_empty()), split_batches, schema
    )


def _places(plan: list[Bins]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each piece size in each group of bins."""
    assigned_counts, first_sequence = Counter(), 0
    for bins in plan:
        base_offset = 0
        for size, copies in bins.contents:
            first_rank = assigned_counts[size]
            assigned_counts[size] += bins.number * copies
            yield size, first_rank, assigned_counts[
                size
            ], copies, first_sequence, base_offset
            base_offset += size * copies
        first_sequence += bins.number


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_documents``."""
    # The materialized row id is only a tiebreaker for duplicate rows.
    materialized_df = materialize(
        pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    # The plan's size is bounded by the capacity: a few groups of bins for each length.
    placements_df = literal_frame(
        pieces.sparkSession, _places(plan_bins(histogram, capacity)), _PLACEMENTS_SCHEMA
    )

    ranked_df = with_running_totals(
        materialized_df.withColumn("one", F.lit(1)),
        groups=["length"],
        order=["doc_id", "piece", "ids_crc32", "row"],
        totals={"rank": "one"},
        slices=get_shuffle_partitions(pieces),
    )
    join_condition = F.expr("length = size AND rank > first_rank AND rank <= end_rank")
    return ranked_df.join(F.broadcast(placements_df), join_condition).select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank - 1) DIV copies").alias(
            "sequence_id"
        ),
        F.expr("base + (rank - first_rank - 1) % copies * length").alias("offset"),
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` ids as the heuristic can find.

    Only documents longer than ``capacity`` are split. Returns one row per piece with ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over little-endian 32-bit ids), ``ids`` (if ``with_ids`` is set), ``sequence_id`` and the
    ``offset`` in that sequence. Pieces within a sequence are contiguous.

    A null or empty text yields one piece containing ``end_id``. All rows are packed, including
    duplicates and rows without an id. Pieces of equal length are placed in ``doc_id`` order, so the
    result does not depend on partitioning. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    pieces = split_documents(
        documents,
        capacity,
        tokenizer_path or resolve_tokenizer_path(),
        end_id,
        with_ids,
    )
    return assign_sequences(pieces, capacity)
