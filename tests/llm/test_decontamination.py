"""Tests for suffix-array decontamination against a brute-force reference."""

import random
import re

import numpy as np
import pytest

from quayside.llm.decontamination import find_contamination, remove_contaminated
from quayside.llm.suffix_array import SuffixSearch, SuffixArray
from tests.llm.support import make_corpus, ascii_lower
from tests.support import row_multiset, make_df, rows

ITEM_SCHEMA = "item_id long, text string, found string"


def common_prefix_length(first, second):
    return [*(a == b for a, b in zip(first, second)), False].index(False)


def brute_force_overlaps(text, items, window):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words, covered, best = tokenize(text), set(), {}
    for item_id, item in (
        (str(item_id), tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item))
        for start in range(len(words) if item else 0):
            length = max(
                common_prefix_length(words[start:], item[offset:])
                for offset in range(len(item))
            )
            if length >= width:
                covered.update(range(start, start + width))
                best[item_id] = max(best.get(item_id, (0, 0)), (length, -start))
    return (
        len(words),
        len(covered),
        sorted((i, -start, length) for i, (length, start) in best.items()),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 30])
def test_suffix_array_is_sorted_and_finds_longest_matches(alphabet):
    rng = np.random.default_rng(alphabet)
    text = [*rng.integers(0, alphabet, 150), 50, *rng.integers(0, alphabet, 90), 51]
    query = [*text[20:70], 99, *rng.integers(0, alphabet, 170), -1]
    index = SuffixArray(np.array(text))
    assert index.positions.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    starts = np.arange(len(query))
    lengths, bounds = SuffixSearch(index, np.array(query)).longest(
        starts, np.full(len(query), 999)
    )
    for start, length, low, high in zip(starts, lengths, *bounds, strict=True):
        prefix_lengths = [
            common_prefix_length(query[start:], text[pos:]) for pos in range(len(text))
        ]
        assert length == max(prefix_lengths)
        positions = [
            pos for pos, prefix_len in enumerate(prefix_lengths) if prefix_len == length
        ]
        assert sorted(index.positions[low:high]) == positions


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 10**6), (4, 300)])
def test_find_contamination_matches_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)

    def make_text(length):
        fragments = ["a ", "A, ", "b\n", "b_", "é ", "É ", "7-"]
        return "".join(rng.choices(fragments, [8, 8, 8, 8, 1, 1, 1], k=length))

    items = [(n, make_text(rng.randint(3, 25))) for n in range(5, 20)]
    items += [(20, None), (21, "?!"), items[0], (6, make_text(12))]
    texts = [None, "", "...", *(make_text(rng.randrange(60)) for _ in range(40))]
    texts += [f"{make_text(9)}{item or ''}{make_text(4)}" for _, item in items]
    documents = make_corpus(spark, list(enumerate(texts)))
    result = find_contamination(
        documents, make_df(spark, ITEM_SCHEMA, items), window, shard_bytes
    )
    expected = [
        (n, *brute_force_overlaps(text, items, window)) for n, text in enumerate(texts)
    ]
    assert sorted(rows(result)) == expected


def test_long_repetitive_texts_are_searched_without_truncation(spark):
    passage = "one two three four five six seven eight nine ten"
    items = make_df(spark, ITEM_SCHEMA, [(1, "la " * 20_000), (None, passage)])
    split_docs = [(3, passage[:18]), (4, passage[18:])]
    documents = make_corpus(
        spark, [(1, "la " * 150_000), (2, "x " * 150_000 + passage), *split_docs]
    )
    assert sorted(rows(find_contamination(documents.coalesce(1), items))) == [
        (1, 150_000, 150_000, [("1", 0, 20_000)]),
        (2, 150_010, 10, [(None, 150_000, 10)]),
        (3, 4, 0, []),
        (4, 6, 0, []),
    ]


def test_removes_only_contaminated_rows_with_multi_block_benchmark(spark):
    items = make_df(spark, ITEM_SCHEMA, [(n, f"question {n}") for n in range(3_000)])
    clean = [(1, "question"), (1, "question"), (None, "fine"), (2, None)]
    documents = make_corpus(
        spark, [*clean, (3, "A question 5"), (None, "Question 2999?")]
    )
    assert row_multiset(remove_contaminated(documents, items)) == row_multiset(
        make_corpus(spark, clean)
    )


def test_empty_inputs_report_no_contamination(spark):
    items = make_df(spark, ITEM_SCHEMA, [(1, "a")])
    empty_items = make_df(spark, ITEM_SCHEMA, [])
    assert rows(find_contamination(make_corpus(spark, [(1, "a b")]), empty_items)) == [
        (1, 2, 0, [])
    ]
    assert not rows(find_contamination(make_corpus(spark, []), items))
