"""Credential detection by known patterns and randomness, using only DataFrame functions.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged if it is much more likely under the first chain.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import array_literal, bind, document_id, text_or_empty
from quayside.llm.spans import Recognizer, find_spans

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# State 0 is the start of a token. A character's state is its 1-based position in the alphabet.
_NUM_STATES = 1 + len(ALPHABET)
_CLASS_BY_STATE = [
    "",
    *(char_class for char_class in _CHARACTER_CLASSES for _ in char_class),
]
# Interpolation weight of character class transitions, which generalize to unseen words.
_CLASS_WEIGHT = 0.25

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def _assigned_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))


BASE = (
    Recognizer(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda v, _: F.when(_assigned_length(v) >= 12, 1.0),
        "[:=]",
    ),
    Recognizer("access", "AKIA[A-Z0-9]{14,}", lambda *_: F.lit(1.0)),
    Recognizer("hex", "[0-9a-f]{16,}", lambda *_: F.lit(1.0)),
)


def _transitions(token: Column) -> Column:
    """Encode each state transition in a token as ``source * _NUM_STATES + target``."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return bind(
        states,
        lambda path: F.transform(
            path,
            lambda state, i: F.coalesce(F.get(path, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in bits, of random strings versus identifiers."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in bits, for a token of ``ALPHABET`` characters."""

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                _transitions(token), F.lit(0.0), lambda acc, i: acc + ratios[i]
            )

        return bind(array_literal(self.log_ratios, "double"), sum_log_ratios)


def _log_probabilities(counts: Counter) -> list[float]:
    """Compute smoothed log2 transition probabilities from (source, target) state counts."""
    source_totals, class_counts = Counter(), Counter()
    for (source, target), count in counts.items():
        source_totals[source] += count
        source_totals[_CLASS_BY_STATE[source]] += count
        class_counts[_CLASS_BY_STATE[source], _CLASS_BY_STATE[target]] += count

    def probability(source: int, target: int) -> float:
        classes = _CLASS_BY_STATE[source], _CLASS_BY_STATE[target]
        class_prob = (
            (class_counts[classes] + 1)
            / (source_totals[classes[0]] + len(_CHARACTER_CLASSES))
            / len(classes[1])
        )
        char_prob = (counts[source, target] + len(ALPHABET) * class_prob) / (
            source_totals[source] + len(ALPHABET)
        )
        return (1 - _CLASS_WEIGHT) * char_prob + _CLASS_WEIGHT * class_prob

    transitions = (divmod(index, _NUM_STATES) for index in range(_NUM_STATES**2))
    return [
        math.log2(probability(source, target)) if target else 0.0
        for source, target in transitions
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``sample`` and ``is_random``, ignoring rows where either is null.

    Characters outside the alphabet act as token separators. Only the transition counts, fewer than
    10,000 rows, are collected to the driver.
    """
    transitions = samples.dropna(subset=["sample", "is_random"]).select(
        F.col("is_random").cast("boolean"),
        F.explode(_transitions(F.col("sample"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    valid_transitions = transitions.filter(F.col("step") % _NUM_STATES > 0)
    for is_random, transition, count in (
        valid_transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    log_probs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False]), strict=True
    )
    return RandomnessModel(
        [round(random - ordinary, 3) for random, ordinary in log_probs]
    )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits_per_character: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets, each with kind, start, end and score.

    The base kinds are password or key assignments (assign), cloud access keys (access) and long
    hexadecimal strings (hex). They are always reported, with a score of 1. The 'random' kind covers
    any other token of at least ``min_length`` characters whose score, the log-likelihood ratio per
    character, reaches ``min_bits_per_character``. Digit-only tokens are never classified as random.

    No shuffle is required. Null or empty text has no spans. Each input row produces one output row,
    including duplicates and null ids. A model trained on no samples reports only the base kinds.
    """

    def score_token(token: Column, _: Column) -> Column:
        bits_per_character = model.log_likelihood_ratio(token) / F.length(token)
        score = bind(
            bits_per_character,
            lambda bits: F.when(bits >= min_bits_per_character, bits),
        )
        return F.when(token.rlike("[A-Za-z]"), score)

    pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}+={{0,2}}"
    random_recognizer = Recognizer("random", pattern, score_token)
    spans = bind(
        text_or_empty(), lambda text: find_spans(text, BASE, [random_recognizer])
    )
    return documents.select(document_id(), spans.alias("spans"))
