"""Tests for the memory-mapped Kneser-Ney model against a reference implementation."""

import math
import random
from collections import Counter

import pytest

from quayside.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tests.llm.support import ReferenceKneserNey, make_corpus, random_text, split_words
from tests.support import rows

RNG = random.Random(3)
TRAINING = [random_text(RNG, RNG.randint(1, 150)) for _ in range(60)]
TRAINING += [None, "", "KA ka\tKa\x0bÉ é\u00a0ka", *TRAINING[:3], "ka " * 3_000]
UNSEEN = [random_text(RNG, 80), "never seen words", " \n ", random_text(RNG, 60_000)]


def test_reference_probabilities_sum_to_one_in_any_context():
    model = ReferenceKneserNey(TRAINING, 3)
    vocabulary = [*(word for (word,) in model.counts[1]), " unknown"]
    for context in [
        (" start", " start"),
        ("ka", "ka"),
        ("never", "lo"),
        ("no", "such"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 10**6), (3, 3_000), (4, 10**6)])
def test_scores_match_reference(spark, order, shard_bytes):
    training = make_corpus(spark, list(enumerate(TRAINING))).repartition(3)
    model = train_language_model(training, order, text_bytes_per_shard=shard_bytes)
    texts = TRAINING + UNSEEN
    scored = score_documents(
        make_corpus(spark, list(enumerate(texts))), model
    ).collect()

    reference = ReferenceKneserNey(TRAINING, order)
    counts = Counter(word for text in TRAINING for word in [*split_words(text), ""])
    assert model.train_tokens == counts.total()
    assert len(scored) == len(texts)
    for row in scored:
        text = texts[row.doc_id]
        frequencies = [counts[word] for word in [*split_words(text), ""]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        expected = base_score, reference.score(text), reference.perplexity(text)
        assert (row.base_score, row.score, row.perplexity) == pytest.approx(
            expected, rel=1e-9
        )


def test_saved_model_scores_consistently_and_cannot_be_overwritten(spark, tmp_path):
    documents = make_corpus(spark, [(1, "a b a"), (1, "a b a"), (None, "a b a")])
    model_dir = str(tmp_path / "a model")
    model = train_language_model(documents, folder=model_dir)
    result = rows(
        score_documents(documents, LanguageModel.load(model_dir)), "doc_id", "score"
    )
    score = pytest.approx(ReferenceKneserNey(["a b a"] * 3, 3).score("a b a"))
    assert model.train_tokens == 12
    assert result == [(1, score), (1, score), (None, score)]
    with pytest.raises(FileExistsError):
        train_language_model(documents, folder=model_dir)


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = train_language_model(make_corpus(spark, []))
    assert rows(score_documents(make_corpus(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert not rows(score_documents(make_corpus(spark, []), model))
