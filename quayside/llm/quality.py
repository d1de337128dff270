"""Perplexity-based quality filtering with a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model whose counts are stored in a table. Counts
are sharded by the last word of the context, so one shard holds every count a token needs above the
unigram level and scoring takes a single join. The join is salted with a stripe id derived from the
input partition, and each shard is replicated per stripe, so frequent words do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quayside.llm import kneser_ney
from quayside.llm.arrays import (
    group_indices,
    pack_columns,
    find_run_starts,
    lengths_to_offsets,
    unpack,
    hash_tokens,
)
from quayside.llm.corpus import (
    MEGABYTE,
    bounded_sample,
    document_id,
    get_shuffle_partitions,
    count_text_bytes,
    text_or_empty,
)
from quayside.llm.kneser_ney import (
    BLOCK_SCHEMA,
    FIRST_WORD,
    START,
    UNKNOWN,
    Counts,
    hash_ngrams,
)
from quayside.llm.tasks import map_batches, iter_text_blocks
from quayside.operators.joins import join_aggregate, join_aggregate_null_safe
from quayside.storage.scratch import materialize

# Approximate amount of text scored by each join task.
TEXT_BYTES_PER_TASK = 32 * MEGABYTE

# Log probabilities are summed as fixed-point integers so the result is order-independent.
_FIXED_POINT_SCALE = 1_000_000
# Quantiles are computed from a histogram with this many bins per factor of ten in perplexity.
_BINS_PER_DECADE = 1_000
_PAIR_FILTER_BITS = 25
_DOCUMENT_SCHEMA = "struct<doc_id: long, lang: string, checksum: int>"


@dataclass(frozen=True)
class TrustedModel:
    """Sharded highest-order n-gram counts, plus the small lookup data that every task needs.

    ``words`` holds the vocabulary hashes in id order and ``unigrams`` the probabilities by id.
    ``pairs`` is a Bloom filter of the observed bigrams. ``discounts`` starts at the bigram level.
    """

    order: int
    shards: int
    counts: DataFrame
    words: Broadcast
    unigrams: Broadcast
    pairs: Broadcast
    discounts: list[tuple[float, ...]]


def _extract_ngrams(
    texts: pa.Array, vocabulary: pd.Index, order: int
) -> tuple[list, np.ndarray]:
    """Return the n-gram at each token and the token count of each text."""
    hashes, lengths = hash_tokens(texts)
    indices = vocabulary.get_indexer(hashes)
    ids = np.where(indices < 0, UNKNOWN, indices + FIRST_WORD)
    return kneser_ney.ngrams(ids, lengths, order), lengths


def _assign_shards(words: list[np.ndarray], shards: int) -> np.ndarray:
    return words[-2] % np.uint32(shards)


def _bloom_filter_positions(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter byte index and bit mask for each word pair."""
    positions = (hash_ngrams(pairs) >> np.uint64(64 - _PAIR_FILTER_BITS)).astype(
        np.int64
    )
    return positions >> 3, (1 << (positions & 7)).astype(np.uint8)


def _orders(blocks: list[bytes], order: int) -> list[Counts]:
    """Return a shard's counts for each n-gram order, starting with bigrams."""
    counts_by_order = [Counts.from_blocks(blocks, order)]
    while len(counts_by_order) < order - 1:
        counts_by_order.insert(0, counts_by_order[0].continuations())
    return counts_by_order


def _rank_words_by_frequency(texts: DataFrame) -> np.ndarray:
    """Return the distinct word hashes in descending order of frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, counts = np.unique(hash_tokens(block["text"])[0], return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "uses": counts})

    partial_counts = map_batches(texts, count_words, "word long, uses long")
    totals = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("word", "ascending")])
    return ranked["word"].to_numpy().view(np.uint64)


def _build_shard_counts(
    texts: DataFrame, words: Broadcast, order: int, shards: int
) -> DataFrame:
    """Build one row per shard with its packed counts, distinct bigrams and counts of counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(words.value)
        for block in iter_text_blocks(batches):
            counts = Counts.of(_extract_ngrams(block["text"], vocabulary, order)[0])
            yield kneser_ney.blocks_to_batch(
                counts.blocks(_assign_shards(counts.words, shards))
            )

    def merge_shard(rows: pa.Table) -> pa.Table:
        counts_by_order = _orders(rows["block"].to_pylist(), order)
        counts_of_counts = [
            kneser_ney.counts_of_counts(counts.values[0]).tolist()
            for counts in counts_by_order
        ]
        merged = kneser_ney.blocks_to_batch(
            counts_by_order[-1].blocks(
                _assign_shards(counts_by_order[-1].words, shards)
            )
        )
        merged = merged.append_column(
            "pairs", pa.array([pack_columns(counts_by_order[0].words)])
        )
        return pa.table(merged.append_column("spectra", pa.array([counts_of_counts])))

    schema = f"{BLOCK_SCHEMA}, pairs binary, spectra array<array<long>>"
    blocks = map_batches(texts, count_ngrams, BLOCK_SCHEMA)
    return materialize(
        blocks.groupBy("shard").applyInArrow(merge_shard, schema), "trusted-counts"
    )


def train_trusted_model(
    trusted: DataFrame, order: int = 3, shards: int = 8
) -> TrustedModel:
    """Fit the model to the ``text`` of a sample small enough to broadcast its vocabulary.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    broadcast = trusted.sparkSession.sparkContext.broadcast
    texts = trusted.select(text_or_empty())
    words = broadcast(_rank_words_by_frequency(texts))
    counts = _build_shard_counts(texts, words, order, shards)

    continuation_counts = np.zeros(FIRST_WORD + len(words.value), np.int64)
    pair_filter = np.zeros(1 << _PAIR_FILTER_BITS - 3, np.uint8)
    np.bitwise_or.at(pair_filter, *_bloom_filter_positions([np.uint8([START])] * 2))
    counts_of_counts = np.zeros((order - 1, 4), np.int64)
    for shard in counts.select("pairs", "spectra").toLocalIterator():
        pairs = unpack(shard.pairs)
        continuation_counts += np.bincount(pairs[1], minlength=len(continuation_counts))
        np.bitwise_or.at(pair_filter, *_bloom_filter_positions(pairs))
        counts_of_counts += shard.spectra

    unigrams = kneser_ney.interpolate(
        1 / (len(words.value) + 1),
        continuation_counts,
        [terms.sum() for terms in kneser_ney.context_terms(continuation_counts)],
        kneser_ney.estimate_discounts(kneser_ney.counts_of_counts(continuation_counts)),
    )
    return TrustedModel(
        order,
        shards,
        counts.select("shard", "block"),
        words,
        broadcast(unigrams),
        broadcast(pair_filter),
        [kneser_ney.estimate_discounts(histogram) for histogram in counts_of_counts],
    )


def _build_score_requests(documents: DataFrame, model: TrustedModel) -> DataFrame:
    """Build one row per document block and shard with the packed n-grams to score there."""
    order = model.order
    shards = model.shards
    words = model.words
    pair_filter = model.pairs

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(words.value)
        for block in iter_text_blocks(batches):
            ngrams, lengths = _extract_ngrams(block["text"], vocabulary, order)
            if order > 2:
                # Contexts ending in an unseen pair have no counts; mask them to reduce shuffle size.
                byte_indices, bit_masks = _bloom_filter_positions(ngrams[-3:-1])
                for ids in ngrams[:-2]:
                    ids[pair_filter.value[byte_indices] & bit_masks == 0] = UNKNOWN
            doc_indices = np.repeat(np.arange(len(lengths)), lengths)
            for shard, token_indices in group_indices(_assign_shards(ngrams, shards)):
                starts = find_run_starts(doc_indices[token_indices])
                shard_docs = block["document"].take(doc_indices[token_indices[starts]])
                columns = {
                    "shard": pa.array([shard], pa.int32()),
                    "documents": pa.ListArray.from_arrays(
                        [0, len(shard_docs)], shard_docs
                    ),
                    "lengths": [
                        pack_columns([np.diff(starts, append=len(token_indices))])
                    ],
                    "grams": [pack_columns([ids[token_indices] for ids in ngrams])],
                }
                yield pa.record_batch(columns)

    document_key = F.struct(document_id(), "lang", F.hash(text_or_empty())).cast(
        _DOCUMENT_SCHEMA
    )
    texts = documents.select(document_key.alias("document"), text_or_empty())
    schema = (
        f"shard int, documents array<{_DOCUMENT_SCHEMA}>, lengths binary, grams binary"
    )
    return map_batches(texts, split_by_shard, schema)


class _CountIndex:
    """Hash index of n-gram counts, used as the build side of the join within a task."""

    def __init__(self, counts: Counts):
        self._keys = pd.Index(hash_ngrams(counts.words))
        # Missing keys map to index -1, so append a zero as their default value.
        self._values = [np.pad(column, (0, 1)) for column in counts.values]

    def __getitem__(self, words: list[np.ndarray]) -> list[np.ndarray]:
        indices = self._keys.get_indexer(hash_ngrams(words))
        return [column[indices] for column in self._values]


def _score_requests(
    unigrams: Broadcast, discounts: list, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return each document's token count and summed log probability for one shard."""
    counts_by_order = _orders(shard["block"].to_pylist(), len(discounts) + 1)
    indexes = [
        (_CountIndex(counts), _CountIndex(counts.contexts()))
        for counts in counts_by_order
    ]
    token_counts, log_sums = [], []
    for packed_lengths, packed_ngrams in zip(
        requests["lengths"], requests["grams"], strict=True
    ):
        (lengths,), ngrams = unpack(packed_lengths.as_py()), unpack(
            packed_ngrams.as_py()
        )
        probabilities = unigrams.value[ngrams[-1]]
        for level, (counts, contexts) in enumerate(indexes):
            words = ngrams[-level - 2 :]
            ngram_stats = counts[words][0], contexts[words[:-1]]
            probabilities = kneser_ney.interpolate(
                probabilities, *ngram_stats, discounts[level]
            )
        log_probs = np.rint(np.log10(probabilities) * _FIXED_POINT_SCALE).astype(
            np.int64
        )
        token_counts.append(lengths.astype(np.int64))
        log_sums.append(
            np.add.reduceat(log_probs, lengths_to_offsets(token_counts[-1]))
        )
    return pa.table(
        {
            "document": requests["documents"].combine_chunks().flatten(),
            "tokens": pa.chunked_array(token_counts, pa.int64()),
            "log_sum": pa.chunked_array(log_sums, pa.int64()),
        }
    )


def _replicate_shards(counts: DataFrame, stripes: int) -> DataFrame:
    """Replicate each shard per stripe, in two stages so that no single task creates every copy."""
    step = math.isqrt(stripes - 1) + 1
    first_stage = counts.withColumn(
        "seed", F.expr(f"explode(sequence(0, {stripes - 1}, {step}))")
    )
    stripe = F.expr(f"explode(sequence(seed, least(seed + {step}, {stripes}) - 1))")
    return first_stage.repartition(step, "shard", "seed").select(
        *counts.columns, stripe.alias("stripe")
    )


def perplexities(
    documents: DataFrame,
    model: TrustedModel,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``perplexity`` per document. Duplicate rows appear once."""
    stripes = count_text_bytes(documents) // (text_bytes_per_task * model.shards) + 1
    requests = _build_score_requests(documents, model).withColumn(
        "stripe", F.spark_partition_id() % stripes
    )
    num_partitions = min(stripes * model.shards, get_shuffle_partitions(documents))
    unigrams = model.unigrams
    discounts = model.discounts

    def group_by_salted_key(df: DataFrame) -> GroupedData:
        # Assign keys round-robin; hash partitioning would give some tasks many and others none.
        keyed = df.withColumn("cell", F.col("stripe") * model.shards + F.col("shard"))
        return keyed.repartitionById(num_partitions, "cell").groupBy("cell")

    def score_group(group_requests: pa.Table, shard: pa.Table) -> pa.Table:
        return _score_requests(unigrams, discounts, group_requests, shard)

    cogrouped = group_by_salted_key(requests).cogroup(
        group_by_salted_key(_replicate_shards(model.counts, stripes))
    )
    partial_scores = cogrouped.applyInArrow(
        score_group, f"document {_DOCUMENT_SCHEMA}, tokens long, log_sum long"
    )
    cross_entropy = -F.sum("log_sum") / F.sum("tokens") / _FIXED_POINT_SCALE
    by_document = partial_scores.groupBy(
        "document.doc_id", "document.lang", "document.checksum"
    )
    return by_document.agg(F.pow(10.0, cross_entropy).alias("perplexity")).drop(
        "checksum"
    )


def apply_perplexity_thresholds(scored: DataFrame, keep_quantile: float) -> DataFrame:
    """Apply per-language thresholds to rows with ``lang``, ``perplexity`` and ``calibrates``.

    ``threshold`` is the ``keep_quantile`` quantile of the language's rows flagged ``calibrates``,
    or of all its rows if none are, rounded up by at most 0.25%. ``bucket`` is the row's perplexity
    tercile within its language: head, middle or tail. Only histogram bins are sorted, never all the
    rows of a language.
    """
    binned = scored.withColumn("bin", F.floor(F.log10("perplexity") * _BINS_PER_DECADE))
    histogram = binned.groupBy("lang", "bin").agg(
        F.count("*").alias("everyone"), F.count_if("calibrates").alias("calibrating")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_fractions = {
        name: F.try_divide(
            F.sum(name).over(lang_window.orderBy("bin")), F.sum(name).over(lang_window)
        )
        for name in ("everyone", "calibrating")
    }

    def quantile_bin(name: str, quantile: float) -> Column:
        return F.min(F.when(F.col(name) >= quantile, F.col("bin")))

    threshold_bin = F.coalesce(
        *(quantile_bin(name, keep_quantile) for name in ("calibrating", "everyone"))
    )
    cutoffs = (
        histogram.withColumns(cumulative_fractions)
        .groupBy("lang")
        .agg(
            threshold_bin.alias("last_kept"),
            quantile_bin("everyone", 1 / 3).alias("head"),
            quantile_bin("everyone", 2 / 3).alias("middle"),
        )
    )
    row_bin = F.col("bin")
    bucket = F.when(row_bin <= F.col("head"), "head").when(
        row_bin <= F.col("middle"), "middle"
    )
    return join_aggregate_null_safe(binned, cutoffs, ["lang"], "inner").select(
        *scored.drop("calibrates").columns,
        bucket.otherwise("tail").alias("bucket"),
        F.pow(10.0, (F.col("last_kept") + 1) / _BINS_PER_DECADE).alias("threshold"),
        (row_bin <= F.col("last_kept")).alias("keep"),
    )


def _sample_training_texts(
    documents: DataFrame, candidates: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole candidate texts in deterministic hash order, up to both limits."""
    sample_key = F.xxhash64("doc_id", F.lit("sample"))
    sampled_ids = F.broadcast(
        bounded_sample(candidates.select("doc_id"), sample_key, max_documents)
    )
    texts = documents.select(document_id(), text_or_empty()).join(
        sampled_ids, "doc_id", "left_semi"
    )
    texts = materialize(texts, "trusted-texts")
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    within_budget = (
        sizes.where(F.col("size") <= max_bytes)
        .withColumn("size", F.sum("size").over(Window.orderBy(sample_key)))
        .where(F.col("size") <= max_bytes)
    )
    return texts.join(F.broadcast(within_budget), "doc_id", "left_semi")


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    keep_quantile: float = 0.99,
    order: int = 3,
    shards: int = 8,
    max_training_documents: int = 5_000,
    max_training_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Score all documents and flag those within the perplexity threshold for their ``lang``.

    ``trusted_ids`` holds the ``doc_id`` of known good documents, split in half by hash. The model
    is trained on a sample of one half, bounded by ``max_training_documents`` and
    ``max_training_bytes``. The entire other half calibrates each language's threshold, so about
    ``keep_quantile`` of good documents are kept regardless of overall corpus quality.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``bucket``, ``threshold`` and ``keep``. Tied
    perplexities are classified alike. A null language forms its own group, null or empty text is a
    single end-of-text token, rows with a null id are scored but never trusted, and duplicate rows
    appear once. Without trusted text, every perplexity is 1 and all documents are kept.
    """
    is_calibration = (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("calibrates")
    trusted = (
        trusted_ids.select(document_id())
        .dropna()
        .distinct()
        .select("doc_id", is_calibration)
    )
    candidates = trusted.where(~F.col("calibrates"))
    sample = _sample_training_texts(
        documents, candidates, max_training_documents, max_training_bytes
    )
    model = train_trusted_model(sample, order, shards)
    scored = materialize(perplexities(documents, model), "perplexities")
    return apply_perplexity_thresholds(
        join_aggregate(scored, trusted, "doc_id", "left"), keep_quantile
    )
