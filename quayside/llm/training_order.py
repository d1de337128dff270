"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot (its position in training order), and each slot range is
written as one unframed file. A trainer reads the files sequentially and needs only the next slot
to resume. Texts are tokenized once, and their ids are shuffled once, to the task that writes them.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import feistel, shared_files
from quayside.llm.arrays import concat_ranges, find_run_starts, lengths_to_offsets
from quayside.llm.corpus import document_id, get_shuffle_partitions, text_or_empty
from quayside.llm.id_codec import IdCodec, concat_ids
from quayside.llm.tasks import map_batches, iter_text_blocks
from quayside.llm.token_ids import (
    TOKEN_BLOCK_BYTES,
    encoder_for,
    resolve_tokenizer_path,
)
from quayside.operators.ordered import with_running_totals

# The default tokenizer's end-of-text token.
END_OF_TEXT = 49_407

_MANIFEST_FILE = "manifest.json"
_STORED_IDS_OPTIONS = {
    "maxRecordsPerFile": 200_000,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 6,
}
_FRAGMENTS_SCHEMA = (
    "shard int, slot long, sequence_id long, offset long, doc_id long, ids binary"
)
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, ids_crc32 long, "
    "doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. Written last, so it also acts as a success marker."""

    tokenizer: str
    id_type: str
    end_id: int
    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def load(cls, folder: str) -> "Manifest":
        """Load the manifest from a shard folder, given as an absolute path."""
        with shared_files.open_file(f"{folder}/{_MANIFEST_FILE}") as source:
            return cls(**json.loads(source.read()))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive runs of token ids as Arrow binary values without copying them."""
    bounds = (np.append(lengths_to_offsets(lengths), len(ids)) * ids.itemsize).astype(
        np.int64
    )
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _store_ids(
    documents: DataFrame, tokenizer_path: str, end_id: int, folder: str
) -> DataFrame:
    """Stage token ids and counts in Parquet; return them with their file name and row index."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
            ids, sizes = encoder_for(tokenizer_path).encode(block["text"], end_id)
            columns = {
                "doc_id": block["doc_id"],
                "size": sizes,
                "ids": _to_binary_array(ids, sizes),
            }
            yield pa.record_batch(columns)

    texts = documents.select(document_id(), text_or_empty())
    tokenized = map_batches(texts, tokenize, "doc_id long, size long, ids binary")
    tokenized = tokenized.withColumn("checksum", F.xxhash64("ids"))
    tokenized.write.options(**_STORED_IDS_OPTIONS).parquet(folder, mode="append")
    staged = documents.sparkSession.read.schema(tokenized.schema).parquet(folder)
    return staged.select("*", "_metadata.file_name", "_metadata.row_index")


def _build_fragments(
    staged: DataFrame, folder: str, manifest: Manifest, codec: IdCodec
) -> DataFrame:
    """Split documents at sequence boundaries and tag each fragment with its sequence's slot.

    Documents' offsets in the token stream are grouped by staged file to avoid shuffling the ids.
    """
    seq_len = manifest.sequence_length

    def split_batch(documents: pa.RecordBatch, doc_ends: np.ndarray) -> pa.RecordBatch:
        doc_starts = doc_ends - documents["size"].to_numpy()
        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        doc_indices = np.repeat(np.arange(len(doc_ends)), fragment_counts)
        sequence_ids = concat_ranges(doc_starts // seq_len, fragment_counts)
        offsets = np.maximum(doc_starts[doc_indices] - sequence_ids * seq_len, 0)
        sizes = (
            np.minimum(doc_ends[doc_indices] - sequence_ids * seq_len, seq_len)
            - offsets
        )
        slots = feistel.permute(sequence_ids, manifest.sequences, manifest.key)
        columns = {
            "shard": (slots // manifest.sequences_per_shard).astype(np.int32),
            "slot": slots,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "doc_id": documents["doc_id"].take(doc_indices),
            "ids": codec.compress(
                concat_ids(documents["ids"], np.dtype(manifest.id_type)), sizes
            ),
        }
        return pa.record_batch(columns)

    def split_file(
        offset_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = pa.Table.from_batches(offset_batches).sort_by("row_index")
        path = f"{folder}/{offsets['file_name'][0].as_py()}"
        doc_ends = offsets["end"].to_numpy()
        for documents in shared_files.read_parquet_batches(
            path, ["doc_id", "size", "ids"]
        ):
            yield split_batch(documents, doc_ends[: len(documents)])
            doc_ends = doc_ends[len(documents) :]

    partitions = get_shuffle_partitions(staged)
    order_by = ["doc_id", "checksum", "file_name", "row_index"]
    ends = with_running_totals(
        staged.drop("ids"), [], order_by, {"end": "size"}, slices=partitions
    )
    by_file = ends.select("file_name", "row_index", "end").repartition(
        partitions, "file_name"
    )
    return by_file.groupBy("file_name").applyInArrow(split_file, _FRAGMENTS_SCHEMA)


def _write_shards(
    fragments: DataFrame, folder: str, manifest: Manifest, codec: IdCodec
) -> DataFrame:
    """Return the index. Evaluating it writes the shards; task retries write identical bytes."""

    def write_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("slot", "ascending"), ("offset", "ascending")]
        ).combine_chunks()
        shard = rows["shard"][0].as_py()
        slots = rows["slot"].to_numpy()
        local_slots = slots % manifest.sequences_per_shard
        offsets = rows["offset"].to_numpy()
        starts = find_run_starts(slots)
        shape = len(starts), manifest.sequence_length
        tokens = np.full(shape, manifest.end_id, manifest.id_type)
        lengths = np.zeros(shape[0], int)
        for local_slot, offset, fragment in zip(
            local_slots, offsets, rows["ids"], strict=True
        ):
            ids = codec.restore(fragment.as_py())
            lengths[local_slot] = offset + len(ids)
            tokens[local_slot, offset : lengths[local_slot]] = ids
        shared_files.publish(_shard_path(folder, shard), pa.py_buffer(tokens))

        bounds = np.append(starts, len(rows))
        columns = {
            name: rows[name].take(starts) for name in ("slot", "sequence_id", "shard")
        } | {
            "byte_offset": local_slots[starts] * manifest.stride,
            "n_tokens": lengths,
            "ids_crc32": [*map(zlib.crc32, tokens)],
            "doc_ids": pa.ListArray.from_arrays(bounds, rows["doc_id"].chunk(0)),
            "doc_offsets": pa.ListArray.from_arrays(bounds, offsets),
        }
        return pa.table(columns)

    # Slots are contiguous, so the partition ranges are known without sampling the data.
    partitions = max(min(manifest.shards, get_shuffle_partitions(fragments)), 1)
    by_shard = fragments.repartitionById(partitions, "shard")
    return by_shard.groupBy("shard").applyInArrow(write_shard, _INDEX_SCHEMA)


def write_training_order(
    documents: DataFrame,
    folder: str | None = None,
    key: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Write the shards, their ``index`` table and a manifest to an empty folder; return the index.

    The index has one row per sequence: its ``slot``, its ``sequence_id`` before shuffling,
    ``shard`` and ``byte_offset``, ``n_tokens``, the ``ids_crc32`` of its bytes, and its ``doc_ids``
    with their starting ``doc_offsets``. If ``folder`` is omitted, the files are temporary and last
    for the lifetime of the Spark application.

    ``end_id`` is appended to every document and pads the one partial sequence, so a null or empty
    text encodes to that id alone. Rows are not deduplicated. Null ``doc_id`` values sort first, and
    ties are broken by a hash of the token ids, so the output depends on the rows and the key but
    not on the partitioning. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("Sequences and shards cannot be empty.")
    spark = documents.sparkSession
    tokenizer_path = tokenizer_path or resolve_tokenizer_path()
    folder = shared_files.new_folder(spark, "training-order", folder)
    ids_folder = shared_files.new_folder(spark, "token-ids")
    staged = _store_ids(documents, tokenizer_path, end_id, ids_folder)
    manifest = Manifest(
        tokenizer=tokenizer_path.rpartition("/")[2],
        id_type=encoder_for(tokenizer_path).id_type.str,
        end_id=end_id,
        key=key,
        tokens=staged.select(F.sum("size")).first()[0] or 0,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
    )
    codec = IdCodec.fit(staged, np.dtype(manifest.id_type))
    index = _write_shards(
        _build_fragments(staged, ids_folder, manifest, codec), folder, manifest, codec
    )
    index.write.parquet(f"{folder}/index")
    shared_files.publish(
        f"{folder}/{_MANIFEST_FILE}", json.dumps(asdict(manifest), indent=2).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids, beginning at ``start_slot``. No Spark session is needed."""
    manifest = Manifest.load(folder)
    if not 0 <= start_slot <= manifest.sequences:
        raise ValueError(f"There are {manifest.sequences} slots.")
    start_shard, local_slot = divmod(start_slot, manifest.sequences_per_shard)
    for shard in range(start_shard, manifest.shards):
        with shared_files.open_file(_shard_path(folder, shard)) as source:
            source.seek(local_slot * manifest.stride if shard == start_shard else 0)
            while sequence := source.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.id_type)
