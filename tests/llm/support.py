"""Test corpus builders and pure-Python reference implementations of shared operator logic."""

import math
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row place hash chunk recipe kept keep score spans found verdict fingerprint group count "
    "length size ids shard document perplexity component_id offset rank draw"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_corpus(spark, records):
    """Build a corpus from ``(doc_id, text, ...)`` tuples, adding columns with colliding names."""
    return make_df(spark, DOCUMENTS, records).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("x"))
    )


def ascii_lower(text):
    """Lowercase only A-Z, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text):
    """Split text into lowercased words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(
    rng, num_words, syllables=("ka", "lo", "mi", "tu", "ren", "sa", "é", "do")
):
    """Generate text from random words of one to three syllables."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {length: self._discounts(length) for length in self.counts}
        self.total = defaultdict(int)
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def _discounts(self, length):
        n = Counter(self.counts[length].values())
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1.0, 1.5]

    def grams(self, text):
        tokens = [" start"] * (self.order - 1) + split_words(text) + [" end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.total[ngram[:-1]]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / self.total[
            ngram[:-1]
        ]

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )

    def perplexity(self, text):
        return 10 ** (-self.score(text) / (len(split_words(text)) + 1))
