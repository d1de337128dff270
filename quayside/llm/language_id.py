"""Language identification for potentially multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (2014). Each word is assumed to come from one language, with a likelihood given by its
byte n-grams. Expectation-maximisation (EM) estimates a document's language proportions, and a
language is added to the mixture only if it raises the likelihood by more than a penalty. An extra
background component, uniform over all n-grams, accounts for languages not seen in training.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    group_indices,
    split_words,
    lengths_to_offsets,
    build_translation_table,
)
from quayside.llm.corpus import MEGABYTE, document_id, text_or_empty
from quayside.llm.tasks import map_batches, map_texts, iter_text_blocks
from quayside.storage.scratch import materialize

UNDETERMINED = "und"

# N-grams are hashed into a fixed number of buckets, which caps the model size at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# One odd hash multiplier per n-gram length.
_MULTIPLIERS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D, 4: 0x27D4EB2F}
_PADDING = bytes(3)
_LETTER_PATTERN = r"\p{L}"
_LETTERS = build_translation_table(rb"[a-z\x80-\xFF]")
# The fraction of a language's probability mass that is distributed uniformly over all buckets.
_SMOOTHING = 0.05
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages and their per-bucket log likelihood ratios against a uniform model."""

    languages: list[str]
    weights: Broadcast


class _TokenizedTexts:
    """A batch of texts split into words. N-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words_by_text = pa.array(
            split_words(texts, _LETTERS), pa.large_list(pa.large_binary())
        )
        encoded = words_by_text.flatten().dictionary_encode()
        self.uses = encoded.indices.to_numpy()
        self.uses_by_text = np.split(self.uses, words_by_text.offsets.to_numpy()[1:-1])
        # Zero bytes mark word boundaries. N-grams that contain only padding hash to bucket 0.
        self.widths = pc.binary_length(encoded.dictionary).to_numpy() + len(_PADDING)
        padded = _PADDING.join([b"", *encoded.dictionary.to_pylist(), _PADDING])
        windows = np.ndarray(self.widths.sum(), "<u4", padded, strides=(1,)).copy()
        self.buckets = [
            (windows & np.uint32(256**length - 1)) * np.uint32(multiplier)
            >> 32 - _BUCKET_BITS
            for length, multiplier in _MULTIPLIERS.items()
        ]

    def bucket_counts(self) -> np.ndarray:
        """Count the n-gram occurrences in each hash bucket."""
        counts = np.repeat(np.bincount(self.uses).astype(float), self.widths)
        return sum(
            np.bincount(bucket_ids, counts, _BUCKETS) for bucket_ids in self.buckets
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return log likelihoods by distinct word (rows) and language (columns, background last).

        N-grams of different lengths carry redundant evidence, so their scores are averaged.
        """
        log_likelihoods = np.zeros((len(self.widths), len(weights) + 1), np.float32)
        for language_index, bucket_weights in enumerate(weights):
            position_scores = sum(
                bucket_weights.take(bucket_ids) for bucket_ids in self.buckets
            )
            log_likelihoods[:, language_index] = np.add.reduceat(
                position_scores, lengths_to_offsets(self.widths)
            )
        return log_likelihoods / len(self.buckets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS))
    for block in iter_text_blocks(batches, 2 * MEGABYTE):
        labels = block["lang"].dictionary_encode()
        for label, rows in group_indices(labels.indices.to_numpy()):
            tokenized = _TokenizedTexts(block["text"].take(rows))
            totals[labels.dictionary[label].as_py()] += tokenized.bucket_counts()
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts[1:]) + 1
        language_column = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": language_column, "bucket": buckets, "uses": counts[buckets]}
        )


def train_language_profiles(labelled_df: DataFrame) -> LanguageProfiles:
    """Train n-gram profiles on every ``text`` that has a ``lang``. Rows are not deduplicated.

    Skips languages whose texts have no letters. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    texts = labelled_df.select(F.col("lang").cast("string"), text_or_empty()).dropna(
        subset="lang"
    )
    if texts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
    counts_df = map_batches(
        texts, _count_ngrams, "lang string, bucket long, uses double"
    )
    totals_df = counts_df.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses"))
    bucket_counts = F.collect_list(F.struct("bucket", "uses"))
    by_language_df = totals_df.groupBy("lang").agg(bucket_counts.alias("all"))
    materialized_df = materialize(
        by_language_df.select("lang", "all.bucket", "all.uses"), "ngram-counts"
    )

    profiles = {}
    for language, buckets, counts in materialized_df.toLocalIterator():
        frequencies = np.bincount(buckets, counts, _BUCKETS) / sum(counts)
        profiles[language] = np.log(
            _SMOOTHING + (1 - _SMOOTHING) * _BUCKETS * frequencies, dtype="f4"
        )
        profiles[language][0] = 0
    languages = sorted(profiles)
    weights = np.array([profiles[language] for language in languages])
    return LanguageProfiles(
        languages, labelled_df.sparkSession.sparkContext.broadcast(weights)
    )


def _relative_log_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    """Subtract each row's maximum and clip the result to avoid underflow when exponentiated."""
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True),
        -100.0,
        dtype=float,
    )


def fit_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the columns' mixture proportions by EM and return them with the log likelihood."""
    num_words, num_components = likelihoods.shape
    shares = np.full(num_components, 1 / num_components)
    for _ in range(_MAX_ITERATIONS):
        previous_shares = shares
        shares = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / num_words
        if np.abs(shares - previous_shares).max() < _TOLERANCE:
            break
    return shares, float(np.log(likelihoods @ shares).sum())


def select_mixture(log_likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Select components by penalised likelihood and return their proportions (0 if unselected).

    Compares the best single component with mixtures of the top two, three or more components of
    the full mixture. The full mixture's likelihood is an upper bound used to stop early.
    """
    log_likelihoods = _relative_log_likelihoods(log_likelihoods)
    likelihoods = np.exp(log_likelihoods)
    component_scores = log_likelihoods.sum(axis=0)
    full_shares, upper_bound = fit_proportions(likelihoods)
    ranking = np.argsort(-full_shares, kind="stable")
    selected = [component_scores.argmax()]
    shares = [1.0]
    best_score = component_scores.max()
    for size in range(2, len(ranking) + 1):
        cost = penalty * (size - 1)
        if upper_bound - cost <= best_score:
            break
        candidate_shares, candidate_score = fit_proportions(
            likelihoods[:, ranking[:size]]
        )
        if candidate_score - cost > best_score:
            selected = ranking[:size]
            shares = candidate_shares
            best_score = candidate_score - cost
    return np.bincount(selected, shares, log_likelihoods.shape[1])


def _predict_language(
    log_likelihoods: np.ndarray, languages: list[str], penalty: float
) -> tuple:
    shares = select_mixture(
        log_likelihoods, penalty * math.log(len(log_likelihoods) + 1)
    )
    known_log_likelihoods = log_likelihoods[:, :-1]
    best = int(
        shares[:-1].argmax()
        if shares[:-1].any()
        else known_log_likelihoods.sum(axis=0).argmax()
    )
    # Words attributed to the top language may fit a language outside the mixture almost as well.
    joint = np.exp(_relative_log_likelihoods(log_likelihoods)) * shares
    scores = (joint[:, best] / joint.sum(axis=1)) @ known_log_likelihoods
    odds_against = np.exp(np.minimum(scores - scores[best], 0))[shares[:-1] == 0].sum()
    labels = [*languages, UNDETERMINED]
    mixture = [
        (labels[i], shares[i]) for i in np.argsort(-shares, kind="stable") if shares[i]
    ]
    return languages[best], min(shares[best], 1.0) / (1 + odds_against), mixture


def _predict_block(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> pa.Array:
    tokenized = _TokenizedTexts(texts)
    log_likelihoods = tokenized.log_likelihoods(profiles.weights.value)
    letter_mask = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
    predictions = [
        (
            _predict_language(
                log_likelihoods.take(word_indices, axis=0), profiles.languages, penalty
            )
            if has_letter and profiles.languages
            else (UNDETERMINED, 0.0, [])
        )
        for word_indices, has_letter in zip(
            tokenized.uses_by_text, letter_mask, strict=True
        )
    ]
    return pa.array(predictions, _PREDICTION_TYPE)


def _prediction_column(profiles: LanguageProfiles, penalty: float) -> Column:
    return map_texts(
        text_or_empty(),
        partial(_predict_block, profiles, penalty),
        _PREDICTION_SCHEMA,
        2 * MEGABYTE,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Identify the languages of each document from its text alone, without a shuffle.

    Each language beyond the first costs ``penalty`` times the logarithm of the word count.
    Returns ``doc_id``, ``lang_pred`` (the trained language with the largest share, ties broken by
    name), ``score`` (that share, reduced if a language outside the mixture fits nearly as well)
    and the ``mixture`` of languages and shares, where 'und' is any language not seen in training.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the profiles
    are empty. Returns one row per input row, including duplicates and rows without an id.
    """
    predictions_df = documents.select(
        document_id(), _prediction_column(profiles, penalty).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def filter_by_language_score(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    penalty: float = 2.0,
) -> DataFrame:
    """Keep the rows that ``identify_languages`` scores above ``min_score``, with all columns.

    Empty profiles cannot reject any language, so in that case every text with a letter is kept.
    """
    if not profiles.languages:
        return documents.filter(text_or_empty().rlike(_LETTER_PATTERN))
    return documents.filter(_prediction_column(profiles, penalty)["score"] > min_score)
