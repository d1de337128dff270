"""Tests for the Feistel permutation and the round trip from documents to token shards."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.feistel import permute
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.llm.training_order import (
    END_OF_TEXT,
    Manifest,
    read_sequences,
    write_training_order,
)
from tests.llm.support import make_corpus, random_text
from tests.support import rows

LAYOUT = {"key": "epoch 1", "sequence_length": 32, "sequences_per_shard": 300}
RNG = random.Random(4)
RECORDS = [(None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
RECORDS += [(4, random_text(RNG, 20_000))]
RECORDS += [(n, random_text(RNG, RNG.randint(1, 40))) for n in range(5, 90)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1_024, 1_025, 70_001])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permute_is_deterministic_per_key_and_decorrelates_indices():
    indices = np.arange(50_000)
    slots = permute(indices, len(indices), "a")
    assert (
        permute(indices[777:779], len(indices), "a").tolist() == slots[777:779].tolist()
    )
    for other in (indices, np.roll(slots, 1), permute(indices, len(indices), "b")):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.02
    assert len(set(permute(indices + 10**15, 2 * 10**15, "a"))) == len(indices)
    with pytest.raises(ValueError):
        permute(indices, 10, "a")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training order")
    index_df = write_training_order(
        make_corpus(spark, RECORDS), str(output_dir), **LAYOUT
    )
    return output_dir, sorted(index_df.collect())


def test_shards_contain_every_token_exactly_once(written):
    output_dir, index = written
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokens = []
    token_doc_ids = []
    for doc_id, text in RECORDS:
        tokens += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_TEXT,
        ]
        token_doc_ids += [doc_id] * (len(tokens) - len(token_doc_ids))

    assert [row.slot for row in index] == list(range(-(-len(tokens) // 32)))
    sequence_ids = np.array([row.sequence_id for row in index])
    assert permute(sequence_ids, len(index), LAYOUT["key"]).tolist() == list(
        range(len(index))
    )
    for row, ids in zip(index, read_sequences(str(output_dir)), strict=True):
        token_slice = slice(row.sequence_id * 32, row.sequence_id * 32 + 32)
        assert ids.tolist() == tokens[token_slice] + [END_OF_TEXT] * (32 - row.n_tokens)
        lengths = np.diff([*row.doc_offsets, row.n_tokens])
        assert np.repeat(row.doc_ids, lengths).tolist() == token_doc_ids[token_slice]
        content = (output_dir / f"shard-{row.shard:08d}.bin").read_bytes()
        assert (
            zlib.crc32(content[row.byte_offset : row.byte_offset + 64]) == row.ids_crc32
        )


def test_read_sequences_resumes_from_any_slot(written):
    output_dir, index = written
    sequences = [ids.tolist() for ids in read_sequences(str(output_dir))]
    for slot in (1, 299, 300, 301, len(index)):
        assert [
            ids.tolist() for ids in read_sequences(str(output_dir), slot)
        ] == sequences[slot:]


def test_shard_bytes_are_independent_of_partitioning(spark, written, tmp_path):
    write_training_order(
        make_corpus(spark, RECORDS[::-1]).repartition(7), str(tmp_path), **LAYOUT
    )
    original, repartitioned = (
        {shard.name: shard.read_bytes() for shard in output_dir.glob("*.bin")}
        for output_dir in (written[0], tmp_path)
    )
    assert original == repartitioned and len(original) > 3


def test_write_raises_if_output_already_exists(spark, written):
    with pytest.raises(FileExistsError):
        write_training_order(make_corpus(spark, []), str(written[0]))


def test_empty_corpus_writes_manifest_without_shards(spark, tmp_path):
    assert not rows(write_training_order(make_corpus(spark, []), str(tmp_path)))
    assert Manifest.load(str(tmp_path)).shards == 0 and not list(
        read_sequences(str(tmp_path))
    )
