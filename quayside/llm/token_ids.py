"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import concat_ranges, lengths_to_offsets
from quayside.llm.corpus import MEGABYTE

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_BLOCK_BYTES = 3 * MEGABYTE

# When a worker's word cache exceeds this size, the most recently added half is evicted.
_CACHE_BYTES = 48 * MEGABYTE
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> str:
    """Return the tokenizer path in ``folder`` or TOKENIZER_DIR. It must exist on every node."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the tokenizer's file, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(folder, name)


class Encoder:
    """Caching wrapper that returns the same ids as its tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Most words in a corpus
    repeat, so its output is cached per word. Other tokenizers receive the full texts unchanged.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._by_word = self._ids(" a\tb\n\nc  d ") == [*chain(*map(self._ids, "abcd"))]
        if self._by_word:
            self._tokenizer.add_special_tokens(["\n"])
        self._words = pa.array([], pa.string())
        self._word_ids = np.zeros(0, self.id_type)
        self._bounds = np.zeros(1, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in batches, delimited by a separator token, and cache their ids."""
        encoded_batches = (
            self._ids(
                "\n".join(words[start : start + _WORDS_PER_CALL].to_pylist()) + "\n"
            )
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id("\n")
        end_offsets = (
            np.flatnonzero(is_separator) - np.arange(len(words)) + len(self._word_ids)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = np.concatenate(
            [self._word_ids, ids[~is_separator].astype(self.id_type)]
        )
        self._bounds = np.concatenate([self._bounds, end_offsets], dtype=np.int32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding any cache misses. Words must be distinct."""
        if (
            self._words.nbytes + self._word_ids.nbytes + self._bounds.nbytes
            > _CACHE_BYTES
        ):
            self._words = self._words[: len(self._words) // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._word_ids = self._word_ids[: self._bounds[-1]]
        matches = pc.index_in(self._words, value_set=words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return indices

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
            words = word_lists.flatten().dictionary_encode()
            cache_indices = self._places(words.dictionary)
            word_indices = words.indices.to_numpy()
            starts = self._bounds[cache_indices]
            lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
            ids = self._word_ids[concat_ranges(starts[word_indices], lengths)]
            bounds = np.append(lengths_to_offsets(lengths), len(ids))[
                word_lists.offsets.to_numpy()
            ]
        else:
            ids_by_text = [
                np.array(self._ids(text), self.id_type) for text in texts.to_pylist()
            ]
            ids = np.concatenate(ids_by_text)
            bounds = np.cumsum([0, *map(len, ids_by_text)])
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
