"""Tests for perplexity scoring with sharded joins and per-language quality thresholds."""

import random
import re

import pytest

from quayside.llm import quality
from tests.llm.support import ReferenceKneserNey, make_corpus, random_text
from tests.support import row_multiset, final_plan, make_df, rows

RNG = random.Random(5)
TRUSTED = [random_text(RNG, RNG.randint(20, 120)) for _ in range(80)]


@pytest.mark.parametrize(("order", "shards"), [(2, 1), (3, 5), (4, 2)])
def test_perplexities_match_reference_across_shards_and_stripes(spark, order, shards):
    model = quality.train_trusted_model(
        make_corpus(spark, list(enumerate(TRUSTED))), order, shards
    )
    texts = [
        *TRUSTED[:5],
        None,
        "",
        "KA LO zz ka",
        "ka " * 20_000,
        random_text(RNG, 30_000),
    ]
    documents = make_corpus(spark, list(enumerate(texts))).repartition(4)
    result = quality.perplexities(documents, model, text_bytes_per_task=10_000)
    reference = ReferenceKneserNey(TRUSTED, order)
    expected = {doc_id: reference.perplexity(text) for doc_id, text in enumerate(texts)}
    assert dict(rows(result, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-5
    )
    assert len(re.findall(r"Exchange \S*\(cell", final_plan(result))) == 2


def test_quantiles_are_computed_per_language(spark):
    scored = [("en", value, True) for value in (10.0, 20.0, 30.0, 40.0)]
    scored += [("en", 30.0, False), ("en", 900.0, False)]
    scored += [(None, value, False) for value in (100.0, 200.0, 300.0, 400.0)]
    schema = "lang string, perplexity double, calibrates boolean"
    classified = quality.apply_perplexity_thresholds(
        make_df(spark, schema, scored), 0.75
    ).collect()
    assert row_multiset(
        [(row.perplexity, row.bucket, row.keep) for row in classified]
    ) == row_multiset(
        [
            *[
                (10.0, "head", True),
                (20.0, "head", True),
                *[(30.0, "middle", True)] * 2,
            ],
            *[(40.0, "tail", False), (900.0, "tail", False), (100.0, "head", True)],
            *[(200.0, "head", True), (300.0, "middle", True), (400.0, "tail", False)],
        ]
    )
    thresholds = {row.lang: row.threshold for row in classified}
    assert thresholds == pytest.approx({"en": 30, None: 300}, rel=0.0025)


def test_rejects_low_quality_text_and_classifies_edge_cases(spark):
    good = [(doc_id, text, "xx") for doc_id, text in enumerate(TRUSTED)]
    # The first row is synthetic low-quality text.
    edge_cases = [
        (100, "$$$ ### %%% &&&", "xx"),
        (101, None, None),
        (None, TRUSTED[0], "xx"),
        good[1],
    ]
    trusted_ids = make_df(
        spark, "doc_id long", [(n,) for n in [*range(80), 3, None, 999]]
    )
    classified = quality.classify_quality(
        make_corpus(spark, good + edge_cases), trusted_ids, keep_quantile=1.0
    )
    expected = [(doc_id, True) for doc_id in [*range(80), 101, None]] + [(100, False)]
    assert row_multiset(classified, "doc_id", "keep") == row_multiset(expected)


def test_training_sample_respects_max_training_bytes(spark):
    documents = make_corpus(spark, [(n, f"w{n:03} " * 20, "xx") for n in range(60)])
    classified = quality.classify_quality(documents, documents, max_training_bytes=350)
    assert sum(value < 3 for (value,) in rows(classified, "perplexity")) == 3


def test_empty_trusted_set_keeps_all_rows_and_empty_corpus_returns_no_rows(spark):
    empty_corpus = make_corpus(spark, [])
    classified = quality.classify_quality(
        make_corpus(spark, [(1, "a b", "en")]), empty_corpus
    )
    assert rows(classified, "doc_id", "perplexity", "keep") == [(1, 1.0, True)]
    assert not rows(quality.classify_quality(empty_corpus, empty_corpus))
