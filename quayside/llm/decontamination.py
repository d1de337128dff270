"""Detect and remove training documents that overlap verbatim with a benchmark.

Each task splits its documents into shards of bounded size, builds a suffix array per shard and
searches it for every suffix of every benchmark item. The benchmark is streamed from shared storage
in blocks, so it can be any size. Documents never span shards, so their text is never shuffled.
"""

from functools import partial
from itertools import chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import shared_files
from quayside.llm.arrays import (
    group_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    lengths_to_offsets,
    build_translation_table,
)
from quayside.llm.corpus import MEGABYTE, document_id, text_or_empty
from quayside.llm.suffix_array import Ranges, SuffixSearch, SuffixArray
from quayside.llm.tasks import BLOCK_BYTES, map_texts, iter_text_blocks
from quayside.storage.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_ALPHABET = build_translation_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_MATCH_TYPE = pa.struct(
    {"item_id": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_FINDINGS_SCHEMA = "n_words long, n_hit long, matches array<struct<item_id: string, start: long, length: long>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array with a null after each text, plus per-text counts."""
    words_by_text = ([*words, None] for words in split_words(texts, _ALPHABET))
    words = pa.array(chain.from_iterable(words_by_text), pa.large_binary())
    ends = pc.indices_nonzero(words.is_null()).to_numpy().astype(np.int64)
    return words, np.diff(ends, prepend=-1) - 1


class _Shard:
    """A suffix array over a batch of documents, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array):
        words, self._sizes = _words(texts)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._starts = lengths_to_offsets(self._sizes + 1)
        word_ids = encoded.indices.fill_null(0).to_numpy().astype(np.int64)
        word_ids[self._starts + self._sizes] = len(self._vocabulary) + np.arange(
            len(texts)
        )
        self._index = SuffixArray(word_ids)
        # End offset of the longest matching window that starts at each position.
        self._hit_until = np.zeros(len(word_ids), np.int64)
        self._matches: list[dict] = [{} for _ in range(len(texts))]

    def search(self, items: pa.RecordBatch, window: int) -> None:
        """Record all occurrences of the items' windows and the longest matches containing them."""
        words, word_counts = _words(items["text"])
        query = pc.index_in(words, value_set=self._vocabulary).fill_null(-1).to_numpy()
        search = SuffixSearch(self._index, query)
        item_indices = np.repeat(np.arange(len(word_counts)), word_counts + 1)
        widths = np.clip(word_counts, 1, window)
        lengths, match_ranges = search.longest(
            np.arange(len(query)), word_counts[item_indices]
        )

        # Select query suffixes that start with a matching window, sorted by suffix array rank.
        starts = np.flatnonzero(lengths >= widths[item_indices])
        starts = starts[np.lexsort((lengths[starts], match_ranges.low[starts]))]
        _, window_ranges = search.longest(starts, widths[item_indices[starts]])
        for item_index, group in group_indices(item_indices[starts]):
            ranks = self._occurrences(window_ranges.take(group))
            positions = self._index.positions[ranks]
            np.maximum.at(self._hit_until, positions, positions + widths[item_index])
            # In sorted order, a string's longest common prefix is with one of its two neighbours.
            right = np.searchsorted(match_ranges.low[starts[group]], ranks, "right")
            neighbours = (
                starts[group].take(idx, mode="clip") for idx in (right - 1, right)
            )
            lcp = np.maximum(
                *(search.common_lengths(offsets, positions) for offsets in neighbours)
            )
            self._record(items["item_id"][item_index].as_py(), positions, lcp)

    @staticmethod
    def _occurrences(window_ranges: Ranges) -> np.ndarray:
        """Return the distinct ranks in the ranges (equal or disjoint for same-width windows)."""
        low, first_indices = np.unique(window_ranges.low, return_index=True)
        return concat_ranges(low, window_ranges.high[first_indices] - low)

    def _record(
        self, item_id: str | None, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Keep each document's longest match with the item, breaking ties by earliest start."""
        doc_indices = np.searchsorted(self._starts, positions, "right") - 1
        order = np.lexsort((positions, -lengths, doc_indices))
        for best in order[find_run_starts(doc_indices[order])]:
            match = -int(lengths[best]), int(
                positions[best] - self._starts[doc_indices[best]]
            )
            doc_matches = self._matches[doc_indices[best]]
            doc_matches[item_id] = min(match, doc_matches.get(item_id, match))

    def findings(self) -> pa.Array:
        """Return the word count, matched word count and matches for each document."""
        is_hit = np.maximum.accumulate(self._hit_until) > np.arange(
            len(self._hit_until)
        )
        matches = [
            [
                (item_id, start, -neg_length)
                for item_id, (neg_length, start) in doc_matches.items()
            ]
            for doc_matches in self._matches
        ]
        columns = {
            "n_words": self._sizes,
            "n_hit": np.add.reduceat(is_hit, self._starts, dtype=np.int64),
            "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
        }
        return pa.record_batch(columns).to_struct_array()


def _search_shard(item_files: list[str], window: int, texts: pa.Array) -> pa.Array:
    shard = _Shard(texts)
    for path in item_files:
        for items in iter_text_blocks(
            shared_files.read_parquet_batches(path, ["item_id", "text"]), MEGABYTE
        ):
            shard.search(items, window)
    return shard.findings()


def _findings_column(benchmark: DataFrame, window: int, shard_bytes: int) -> Column:
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(F.col("item_id").cast("string"), text_or_empty()).hint(
        "rebalance"
    )
    item_files = [unquote(uri) for uri in materialize(items, "benchmark").inputFiles()]
    search_fn = partial(_search_shard, item_files, window)
    return map_texts(text_or_empty(), search_fn, _FINDINGS_SCHEMA, shard_bytes)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each document's overlap with the benchmark items (columns ``item_id`` and ``text``).

    A-Z is lowercased, and non-alphanumeric ASCII characters are word separators. An item's windows
    are its n-grams of ``window`` words. A shorter item is a single window, unless it has no words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window) and
    ``matches``: one entry per matched item, sorted by ``item_id`` as a string, with the ``start``
    (zero-based word offset) and ``length`` of the longest common passage, the earliest on ties.

    Every input row produces one output row, including duplicates and rows with a null id. Null text
    has no words. Items with the same id, including null, count as one item. An empty benchmark
    produces no matches.
    """
    findings = _findings_column(benchmark, window, shard_bytes)
    results = documents.select(document_id(), findings.alias("found"))
    return results.select("doc_id", "found.*").withColumn(
        "matches", F.sort_array("matches")
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return documents.filter(
        _findings_column(benchmark, window, shard_bytes)["n_hit"] == 0
    )
