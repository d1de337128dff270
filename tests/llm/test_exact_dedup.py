"""Tests for chunk-based exact deduplication against full-text comparison."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import exact_dedup
from tests.llm.support import make_corpus, ascii_lower, random_text
from tests.support import row_multiset, rows

RNG = random.Random(8)
SENTENCES = [random_text(RNG, 6) + ".\n" for _ in range(400)]


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    original = "".join(SENTENCES[:120])
    texts = [
        original,
        "A new start. " + original,
        "",
        ".",
        "\n\r\n",
        "😀" * 70_000,
        "same." * 3_000,
    ]
    chunks_col = exact_dedup.content_defined_chunks(F.col("text"))
    chunks = [
        doc_chunks
        for (doc_chunks,) in rows(
            make_corpus(spark, list(enumerate(texts))), chunks_col
        )
    ]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 3 and set(chunks[0][1:]) <= set(chunks[1])
    assert len(chunks[-2]) > 1 and len(chunks[-1]) > 1


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_by_text_equality_despite_hash_collisions(spark, hash_bits):
    long_text = "".join(SENTENCES) * 30
    texts = [
        None,
        "",
        " ",
        "Été",
        "été",
        "ÉTé",
        "a.b",
        "A.B",
        "a.b\n",
        "b.a",
        "\u212a",
        "k",
        "a\0",
    ]
    texts += [long_text, long_text + "!", long_text.replace("ka", "KA"), *["hot"] * 200]
    texts += ["".join(RNG.sample(SENTENCES[:3], 3)) for _ in range(30)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    documents = make_corpus(spark, list(enumerate(texts))).repartition(3)
    assert row_multiset(
        exact_dedup.find_exact_duplicates(documents, hash_bits)
    ) == row_multiset(expected)


def test_handles_duplicate_rows_and_null_ids(spark):
    records = [
        (1, "a"),
        (2, "A", "en"),
        (2, "A", "en"),
        (None, "a"),
        (None, "b"),
        (3, None),
    ]
    documents = make_corpus(spark, records)
    result = exact_dedup.find_exact_duplicates(documents).drop("text_sha256")
    group_a = [(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (None, 2, 4, False)]
    assert row_multiset(result) == row_multiset(
        [*group_a, (None, None, 1, True), (3, 3, 1, True)]
    )
    deduplicated = exact_dedup.remove_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert row_multiset(deduplicated) == row_multiset(
        make_corpus(spark, [(2, "A", "en"), (3, None)])
    )


def test_empty_corpus_returns_no_rows(spark):
    assert not rows(exact_dedup.find_exact_duplicates(make_corpus(spark, [])))
