"""Tests for language identification and mixture estimation on synthetic languages."""

import random

import numpy as np
import pytest

from quayside.llm import language_id
from tests.llm.support import make_corpus, random_text
from tests.support import row_multiset, rows

SYLLABLES = {
    "aa": ("th", "ing", "er", "an", "on", "st"),
    "bb": ("sch", "ung", "er", "ei", "ü", "st"),
    "cc": ("eau", "oi", "que", "an", "on", "é"),
}
RNG = random.Random(6)


def text(**word_counts):
    return " ".join(
        random_text(RNG, length, SYLLABLES[lang])
        for lang, length in word_counts.items()
    )


@pytest.fixture(scope="module")
def profiles(spark):
    labelled = [
        (None, text(**{lang: 200}), lang) for lang in [*SYLLABLES] * 4 + ["aa"] * 20
    ]
    edge_cases = [(1, None, "aa"), (2, "123", "digits"), (3, "zzz zzz", None)]
    return language_id.train_language_profiles(
        make_corpus(spark, labelled + edge_cases)
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((400, 2)) ** [2, 3]
    grid = np.linspace(0, 1, 1_001)
    grid_log_likelihoods = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)
    proportions, log_likelihood = language_id.fit_proportions(likelihoods)
    assert proportions[0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_language_is_selected_only_if_likelihood_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0, -9.0, -9.0]] * 95 + [[-9.0, 0.0, -9.0]] * 5)
    assert language_id.select_mixture(log_likelihoods, 10) == pytest.approx(
        [0.95, 0.05, 0], abs=0.002
    )
    assert language_id.select_mixture(log_likelihoods, 30).tolist() == [1, 0, 0]


def test_mixture_excludes_best_single_language_when_two_others_fit_better():
    log_likelihoods = np.array([[0.0, -9.0, -3.0]] * 55 + [[-9.0, 0.0, -3.0]] * 45)
    assert np.flatnonzero(language_id.select_mixture(log_likelihoods, 10)).tolist() == [
        0,
        1,
    ]


def test_identifies_languages_and_proportions_in_mixed_documents(spark, profiles):
    mixtures = [{"aa": 80}, {"bb": 15}, {"cc": 60_000}, {"aa": 90, "cc": 210}]
    mixtures += [{"aa": 100, "bb": 300, "cc": 100}, {"aa": 20_000, "bb": 30_000}]
    documents = make_corpus(
        spark, [(n, text(**mixture), "wrong") for n, mixture in enumerate(mixtures)]
    )
    assert profiles.languages == list(SYLLABLES)
    for row in language_id.identify_languages(documents, profiles).collect():
        mixture = mixtures[row.doc_id]
        proportions = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.04)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.04)


def test_rejects_texts_without_letters_or_in_unseen_script(spark, profiles):
    no_letters = [(1, None), (2, ""), (3, "12 + 3 = 15 — 😀")]
    known = [(5, text(bb=30).upper()), (None, text(aa=30)), *[(6, text(cc=30))] * 2]
    documents = make_corpus(
        spark, [*no_letters, (4, "съешь ещё этих мягких булок"), *known]
    )
    result = rows(language_id.identify_languages(documents, profiles))
    assert result[:3] == [(doc_id, "und", 0.0, []) for doc_id, _ in no_letters]
    assert result[3][1] in SYLLABLES and result[3][2:] == (0.0, [("und", 1.0)])
    assert row_multiset(
        language_id.filter_by_language_score(documents, profiles)
    ) == row_multiset(make_corpus(spark, known))


def test_tie_predicts_first_language_with_half_score(spark):
    documents = make_corpus(spark, [(1, "same words", "b"), (2, "same words", "a")])
    identical_profiles = language_id.train_language_profiles(documents)
    result = language_id.identify_languages(documents, identical_profiles)
    assert rows(result, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_empty_training_set_and_empty_corpus(spark, profiles):
    empty_profiles = language_id.train_language_profiles(make_corpus(spark, []))
    result = language_id.identify_languages(
        make_corpus(spark, [(1, "word")]), empty_profiles
    )
    assert rows(result) == [(1, "und", 0.0, [])]
    filtered = language_id.filter_by_language_score(
        make_corpus(spark, [(1, "word"), (2, "?"), (3, None)]), empty_profiles
    )
    assert rows(filtered, "doc_id") == [(1,)]
    assert not rows(language_id.identify_languages(make_corpus(spark, []), profiles))


def test_too_many_languages_raises_value_error(spark):
    labelled = [(n, "a", str(n)) for n in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="languages"):
        language_id.train_language_profiles(make_corpus(spark, labelled))
