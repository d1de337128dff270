"""Tests for SimHash fingerprints, pigeonhole search and grouping against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quayside.llm import hamming_plan, simhash
from quayside.llm.hamming_join import find_close_pairs
from tests.llm.support import make_corpus, random_text, split_words
from tests.support import row_multiset, make_df, rows


def reference_fingerprint(text):
    words = split_words(text)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("partitions", "distance"), [(1, 2), (2, 2), (3, 2), (4, 1), (3, 5)]
)
def test_threshold_allocation_is_valid_and_minimizes_cost(partitions, distance):
    costs = (
        np.random.default_rng(1).random((partitions, distance + 2, 40)).cumsum(axis=1)
    )
    thresholds, min_costs = hamming_plan.allocate_thresholds(costs)
    allocations = product(range(-1, distance + 1), repeat=partitions)
    valid = [
        option for option in allocations if sum(option) == distance - partitions + 1
    ]
    for query, chosen in enumerate(map(tuple, thresholds)):
        cost = {o: sum(costs[p, t + 1, query] for p, t in enumerate(o)) for o in valid}
        assert cost[chosen] == pytest.approx(min(cost.values())) == min_costs[query]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    bits = (rng.random((3_000, 4)) < 0.5)[:, np.arange(64) % 4]
    bits ^= rng.random(bits.shape) < 0.2
    correlations = hamming_plan.bit_correlations(bits.T.astype(float) @ bits, len(bits))
    groups = hamming_plan.group_bits(correlations, range(64), 4)
    assert sorted(groups) == [tuple(range(first, 64, 4)) for first in range(4)]


def test_partitions_widen_as_the_corpus_grows():
    joint_probabilities = 0.25 + 0.25 * np.eye(64)
    sizes = (10**5, 10**10)
    assert [
        len(hamming_plan.choose_partitions(joint_probabilities * n, n, 2))
        for n in sizes
    ] == [3, 2]


def test_thresholds_skip_partition_where_fingerprint_is_a_hot_key():
    uniform = np.ones(1 << 12)
    skewed = np.ones(1 << 12)
    skewed[0] = 10**6
    slices = [tuple(range(first, first + 12)) for first in (0, 12, 24)]
    distributions = [
        hamming_plan.distance_distribution(histogram, 2)
        for histogram in (skewed, uniform, uniform)
    ]
    partitions = [[bits] for bits in slices]
    estimates = hamming_plan.CandidateEstimates(
        10**5, partitions, dict(zip(slices, distributions))
    )
    common, rare = estimates.thresholds(np.array([0, 0b111])).tolist()
    assert common[0] == -1 and sorted(common) == [-1, 0, 1] and rare == [0, 0, 0]


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_limit"),
    [(2, None, 512), (2, 2, 5), (3, None, 20), (0, None, 9)],
)
def test_pairs_match_brute_force(spark, distance, partitions, bucket_limit):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(8))]
    values = [
        centre ^ hamming_plan.bit_mask(rng.sample(range(64), rng.randrange(4)))
        for centre in rng.choices(centres, [9, *[1] * 9], k=900)
    ]
    values += [rng.getrandbits(11) << 40 for _ in range(150)]
    fingerprints = make_df(spark, "fingerprint long", [(value,) for value in values])
    expected = [
        (a, b)
        for b, a in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= distance
    ]
    assert row_multiset(
        find_close_pairs(fingerprints, distance, partitions, bucket_limit)
    ) == row_multiset(expected)


def test_near_duplicate_groups_are_connected_components(spark):
    rng = random.Random(9)
    texts = [None, "", " \t", "One", "one two", "ONE\ntwo", "a b c d", "É é\u00a0é"]
    texts.append(random_text(rng, 70_000))
    words = random_text(rng, 600).split()
    for _ in range(60):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[-1]] * 40
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert any(
        hamming_distance(fingerprints[min(group)], fingerprints[max(group)]) > 2
        for group in groups
    )

    result = rows(
        simhash.find_near_duplicates(make_corpus(spark, list(enumerate(texts))))
    )
    expected = [
        (doc_id, fingerprints[doc_id], min(group))
        for doc_id, group in enumerate(groups)
    ]
    assert (
        sorted(
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in result
        )
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    documents = make_corpus(
        spark, [(2, "a b"), (2, "a b"), (3, "A b"), (None, "a b"), (None, "other")]
    )
    result = row_multiset(
        simhash.find_near_duplicates(documents), "doc_id", "component_id"
    )
    assert result == row_multiset([(2, 2), (2, 2), (3, 2), (None, 2), (None, None)])
    assert rows(simhash.remove_near_duplicates(documents)) == rows(
        make_corpus(spark, [(2, "a b")])
    )


def test_empty_corpus_returns_no_rows(spark):
    assert not rows(simhash.find_near_duplicates(make_corpus(spark, [])))
