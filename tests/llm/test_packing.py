"""Tests for bin packing against optimal solutions, and packed pieces against tokenizer output."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

from tokenizers import Tokenizer

from quayside.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from quayside.llm.packing import pack_documents
from quayside.llm.token_ids import resolve_tokenizer_path
from tests.llm.support import make_corpus, random_text
from tests.support import row_multiset, rows


def optimal_bin_count(sizes, capacity):
    @cache
    def search(remaining, free_space):
        if not remaining:
            return 0
        options = (
            (size, remaining[:i] + remaining[i + 1 :])
            for i, size in enumerate(remaining)
        )
        return min(
            (
                search(rest, free_space - size)
                if size <= free_space
                else 1 + search(rest, capacity - size)
            )
            for size, rest in options
        )

    return search(tuple(sorted(sizes)), 0)


def lower_bound(sizes, capacity):
    """Return a lower bound on the number of bins.

    For each size threshold, ignore smaller items and count an item as a full bin if it
    cannot share one with an item at or above the threshold.
    """

    def bins_needed(min_size):
        weights = (
            capacity if size > capacity - min_size else size
            for size in sizes
            if size >= min_size
        )
        return -(-sum(weights) // capacity)

    return max(map(bins_needed, range(1, capacity // 2 + 1)))


def listed(plan):
    return [
        [size for size, copies in bin_group.contents for _ in range(copies)]
        for bin_group in plan
        for _ in range(bin_group.number)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(1), Counter()
    for _ in range(1_000):
        min_size, n_items = rng.choice([1, 6, 8]), rng.randint(1, 9)
        sizes = [rng.randint(min_size, rng.choice([15, 30])) for _ in range(n_items)]
        fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
        bins, remaining = listed(fixed), list(Counter(remaining).elements())
        assert sorted(sum(bins, remaining)) == sorted(sizes) and all(
            sum(b) <= 30 for b in bins
        )
        assert len(bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
            sizes, 30
        )
        items_per_bin.update(map(len, bins))
    assert set(items_per_bin) == {1, 2, 3}


def test_dominance_reduction_can_outperform_best_fit_alone():
    counts = Counter([12, 9, 7, 5, 4, 3])
    assert len(listed(best_fit_decreasing(counts, 20))) == 3
    assert sorted(map(sorted, listed(plan_bins(counts, 20)))) == [[3, 5, 12], [4, 7, 9]]
    fixed, remaining = reduce_by_dominance({99: 1, 70: 2, 30: 2, 5: 9}, 100)
    assert (listed(fixed), remaining) == ([[99], [70, 30], [70, 30]], {5: 9})


def test_grouped_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        sizes, loads = rng.choices(rng.sample(range(1, 51), 6), k=80), []
        for size in sorted(sizes, reverse=True):
            best_load = max((load for load in loads if load + size <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, listed(best_fit_decreasing(Counter(sizes), 50)))
        ) == sorted(loads)


def test_plan_size_does_not_grow_with_item_count():
    counts = {size: 10**12 // size for size in range(1, 1025)}
    plan = plan_bins(counts, 1024)
    packed_counts = Counter()
    for bin_group in plan:
        for size, copies in bin_group.contents:
            packed_counts[size] += bin_group.number * copies
    assert (
        packed_counts == counts
        and len(plan) <= 4 * 1024
        and min(bin_group.room for bin_group in plan) >= 0
    )


def test_every_token_is_packed_exactly_once_without_gaps(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    records = [(n, random_text(rng, rng.randint(1, 50))) for n in range(150)]
    records += [
        (200, None),
        (201, ""),
        (202, random_text(rng, 20_000)),
        (203, "a " * 63),
        (None, "b"),
    ]
    records += [records[0]] * 60
    expected = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = tuple(ids[start : start + 64])
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc_id, piece, start, len(piece_tokens), checksum, piece_tokens)
            )

    packed = pack_documents(
        make_corpus(spark, records), capacity=64, with_ids=True
    ).collect()
    assert row_multiset([(*row[:5], tuple(row.ids)) for row in packed]) == row_multiset(
        expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1 + lower_bound([row.length for row in packed], 64)

    repacked = pack_documents(
        make_corpus(spark, records[::-1]).repartition(5), capacity=64
    )
    assert row_multiset(repacked) == row_multiset(
        [(*row[:5], *row[6:]) for row in packed]
    )


def test_empty_corpus_returns_no_pieces(spark):
    assert not rows(pack_documents(make_corpus(spark, [])))
