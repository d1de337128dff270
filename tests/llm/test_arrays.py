"""Tests for the NumPy helpers and memory-mapped hash tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from quayside.llm import arrays, shared_files
from quayside.llm.hash_arrays import ShardedHashTable
from quayside.llm.kneser_ney import Counts
from quayside.llm.tasks import iter_text_blocks


@pytest.mark.parametrize("rows", [0, 1, 5_000])
def test_pack_columns_round_trip(rows):
    rng = np.random.default_rng(1)
    columns = [
        rng.integers(0, 2**bits, rows, np.uint64) for bits in (1, 8, 9, 24, 40, 64)
    ]
    unpacked = arrays.unpack(arrays.pack_columns(columns))
    assert [column.tolist() for column in unpacked] == [
        column.tolist() for column in columns
    ]


def test_token_hashes_are_equal_iff_tokens_are_equal():
    words = [
        "a" * size + suffix
        for size in range(40)
        for suffix in ("a", "A", "b", "\0", "é")
    ]
    texts = [
        "",
        " ",
        *words,
        "\t".join(words),
        " \n".join(words[::-1]) * 100,
        "",
        "end",
    ]
    hashes, lengths = arrays.hash_tokens(pa.array(texts))
    tokens = [[*text.encode().lower().split(), b""] for text in texts]
    pairs = set(zip(sum(tokens, []), hashes.tolist(), strict=True))
    assert lengths.tolist() == [*map(len, tokens)]
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_count_blocks_merge_when_hashes_differ_only_in_low_bits():
    word_hashes = np.uint64(2**63) + np.uint64([3, 1, 2, 1, 0])
    counts = Counts([word_hashes], [np.uint8([1, 200, 3, 100, 5])])
    blocks = dict(counts.blocks(np.uint8([0, 0, 0, 1, 0])))
    merged = Counts.from_blocks(blocks.values(), order=1)
    assert dict(zip(merged.words[0] % 4, merged.values[0])) == {
        0: 5,
        1: 300,
        2: 3,
        3: 1,
    }


def test_text_blocks_cover_each_row_once_without_splitting_texts():
    texts = ["", "a" * 500, "bc", "", "d" * 30, "e" * 30, "f" * 30, "g"]
    batches = [pa.record_batch({"text": texts})]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 64)]
    assert sum(blocks, []) == texts
    assert all(sum(map(len, block[1:])) <= 64 for block in blocks)


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("size", [0, 2, 20_000])
def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, whole_keys, size
):
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 2**64, size, np.uint64))
    counts = [rng.integers(1, 5, size), rng.integers(0, 2**40, size)]
    table = ShardedHashTable(str(tmp_path / "table"), shards=3, width=2)
    for shard in range(table.shards):
        in_shard = table.shard_of(keys) == shard
        table.write(
            shard, keys[in_shard], [column[in_shard] for column in counts], whole_keys
        )

    missing_keys = np.append(
        rng.integers(0, 2**64, 1_000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    assert table.look_up(np.tile(keys, 2)).tolist() == np.tile(counts, 2).tolist()
    assert not table.look_up(missing_keys).any()


@pytest.mark.parametrize("different_rows", [255, 256, 257, 1_000])
def test_outlier_counts_do_not_inflate_table_size(tmp_path, different_rows):
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 2**64, 100_000, np.uint64))
    counts = np.ones(len(keys), np.int64)
    counts[rng.choice(len(keys), different_rows, replace=False)] += np.arange(
        different_rows
    )
    table = ShardedHashTable(str(tmp_path / "table"), shards=1, width=1)
    table.write(0, keys, [counts])

    assert (
        table.first_counts(0).tolist()
        == table.look_up(keys)[0].tolist()
        == counts.tolist()
    )
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 5.5 * len(keys)


def test_rows_with_large_counts_do_not_collide(tmp_path):
    keys = np.uint64([1, 2, 3]) << np.uint64(60)
    counts = np.uint64([[2**40, 2**41, 2**40]] * 3)
    table = ShardedHashTable(str(tmp_path / "table"), shards=1, width=3)
    table.write(0, keys, counts)
    assert table.look_up(keys).tolist() == counts.tolist()


def test_missing_shard_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        ShardedHashTable(str(tmp_path / "table"), shards=1, width=1).look_up(
            np.uint64([7])
        )


def test_memory_map_fetches_remote_file_only_once(spark, tmp_path, monkeypatch):
    def fake_resolve(path, original_resolve=shared_files._resolve):
        store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        return (store, "array") if path.startswith("store:") else original_resolve(path)

    monkeypatch.setattr(shared_files, "_resolve", fake_resolve)
    for content in (b"first", b"second"):
        shared_files.publish(f"store:{tmp_path}", content)
        assert shared_files.memory_map(f"store:{tmp_path}").to_pybytes() == b"first"
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"second"]
