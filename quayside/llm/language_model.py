"""An unpruned Kneser-Ney model of a whole corpus, which workers memory-map to score texts.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above. Each step pre-aggregates within its task and shuffles packed blocks by the hash of the full
n-gram, so frequent words and contexts do not cause skew. The task that aggregates a shard also
writes it. The file depends only on the counts, so task retries are idempotent.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import kneser_ney, shared_files
from quayside.llm.arrays import lengths_to_offsets, hash_tokens
from quayside.llm.corpus import (
    MEGABYTE,
    document_id,
    get_shuffle_partitions,
    count_text_bytes,
    text_or_empty,
)
from quayside.llm.hash_arrays import ShardedHashTable
from quayside.llm.kneser_ney import BLOCK_SCHEMA, Counts, blocks_to_batch, hash_ngrams
from quayside.llm.tasks import map_batches, map_texts, iter_text_blocks

# Bytes of training text per model shard, which bounds memory usage per task.
TEXT_BYTES_PER_SHARD = 8 * MEGABYTE
# Words repeat far more than n-grams and use less memory, so they are aggregated in larger blocks.
_WORD_BLOCK_BYTES = 24 * MEGABYTE
_GRAM_BLOCK_BYTES = 8 * MEGABYTE

_METADATA_FILE = "model.json"
_NUM_CONTEXT_TERMS = 4


@dataclass(frozen=True)
class _ModelTables:
    """The storage layout of a model's count tables."""

    folder: str
    order: int
    shards: int

    @cached_property
    def vocabulary(self) -> ShardedHashTable:
        """The table that maps each word to its count and id."""
        return ShardedHashTable(f"{self.folder}/words", self.shards, 2)

    @cached_property
    def grams(self) -> dict[int, ShardedHashTable]:
        """The n-gram count tables by length. All but the longest also hold summed context terms."""
        widths = dict.fromkeys(range(1, self.order), 1 + _NUM_CONTEXT_TERMS) | {
            self.order: 1
        }
        return {
            n: ShardedHashTable(f"{self.folder}/{n}-grams", self.shards, widths[n])
            for n in widths
        }


@dataclass(frozen=True)
class LanguageModel(_ModelTables):
    """A trained model: the location of its tables and the summary statistics needed for scoring."""

    train_tokens: int
    vocabulary_size: int
    empty_context: list[int]
    discounts: list[list[float]]

    @classmethod
    def load(cls, folder: str) -> "LanguageModel":
        """Load a model saved by ``train_language_model`` from an absolute path."""
        with shared_files.open_file(f"{folder}/{_METADATA_FILE}") as metadata_file:
            return cls(**json.loads(metadata_file.read()) | {"folder": folder})


def _partition_counts(counts: Counts, table: ShardedHashTable) -> pa.RecordBatch:
    return blocks_to_batch(counts.blocks(table.shard_of(hash_ngrams(counts.words))))


def _count_words(
    tables: _ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _WORD_BLOCK_BYTES):
        hashes, counts = np.unique(hash_tokens(block["text"])[0], return_counts=True)
        yield _partition_counts(Counts([hashes], [counts]), tables.vocabulary)


def _store_words(
    tables: _ModelTables, shard: int, blocks: list[bytes]
) -> pa.RecordBatch:
    """Assign word ids and write the shard. Frequent words get small ids for compact packing."""
    word_counts = Counts.from_blocks(blocks, order=1)
    (counts,) = word_counts.values
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
    ids = kneser_ney.FIRST_WORD + ranks * tables.shards + shard
    tables.vocabulary.write(
        shard, hash_ngrams(word_counts.words), [counts, ids], whole_keys=True
    )
    return blocks_to_batch([])


def _count_ngrams(
    tables: _ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _GRAM_BLOCK_BYTES):
        hashes, lengths = hash_tokens(block["text"])
        _, ids = tables.vocabulary.look_up(hash_ngrams([hashes]))
        ngram_counts = Counts.of(kneser_ney.ngrams(ids, lengths, tables.order))
        yield _partition_counts(ngram_counts, tables.grams[tables.order])


def _store_ngrams(
    tables: _ModelTables, length: int, shard: int, blocks: list[bytes]
) -> pa.RecordBatch:
    """Write a shard's n-grams and return their suffix and prefix counts for the order below."""
    table = tables.grams[length]
    ngram_counts = Counts.from_blocks(blocks, length, table.width)
    table.write(shard, hash_ngrams(ngram_counts.words), ngram_counts.values)
    if length == 1:
        return blocks_to_batch([])

    # A sequence of only start tokens is a valid context but never an observed n-gram.
    is_observed = ngram_counts.values[0] > 0
    counts, *words = (
        column[is_observed] for column in [ngram_counts.values[0], *ngram_counts.words]
    )
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = [*words[1:], zeros + 1, *[zeros] * _NUM_CONTEXT_TERMS]
    prefixes = [*words[:-1], zeros, *kneser_ney.context_terms(counts)]
    columns = [np.concatenate(pair) for pair in zip(suffixes, prefixes, strict=True)]
    lower_order_counts = Counts(columns[: length - 1], columns[length - 1 :]).summed()
    return _partition_counts(lower_order_counts, tables.grams[length - 1])


def _map_shards(
    blocks: DataFrame,
    num_shards: int,
    store_shard: Callable[[int, list[bytes]], pa.RecordBatch],
) -> DataFrame:
    """Apply ``store_shard`` to every shard, including empty ones, and return its output blocks."""

    def process_shard(shard_table: pa.Table) -> pa.Table:
        output_batch = store_shard(
            shard_table["shard"][0].as_py(),
            shard_table["block"].drop_null().to_pylist(),
        )
        return pa.Table.from_batches([output_batch])

    shard_ids_df = blocks.sparkSession.range(num_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    all_shards_df = blocks.unionByName(shard_ids_df, allowMissingColumns=True)
    # Assign shards round-robin. Hash partitioning would give some tasks many and others none.
    partitioned_df = all_shards_df.repartitionById(
        min(num_shards, get_shuffle_partitions(blocks)), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(process_shard, BLOCK_SCHEMA)


def _build_vocabulary(texts: DataFrame, tables: _ModelTables) -> None:
    """Count and write the words. The shuffle is not referenced later, so Spark can clean it up."""
    word_blocks_df = map_batches(texts, partial(_count_words, tables), BLOCK_SCHEMA)
    _map_shards(word_blocks_df, tables.shards, partial(_store_words, tables)).count()


def _compute_totals(spark: SparkSession, tables: _ModelTables) -> np.ndarray:
    """Sum the context terms and counts of counts for the vocabulary, then each n-gram length."""

    def iter_shard_totals(shard: int) -> Iterator[int]:
        for table in (tables.vocabulary, *tables.grams.values()):
            counts = table.first_counts(shard)
            yield from (int(terms.sum()) for terms in kneser_ney.context_terms(counts))
            yield from kneser_ney.counts_of_counts(counts).tolist()

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"totals": [[*iter_shard_totals(s)] for s in batch["id"].to_pylist()]}
            )

    shard_totals_df = map_batches(
        spark.range(tables.shards), summarize_shards, "totals array<long>"
    )
    sums = (
        shard_totals_df.select(F.posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    return np.array([total for _, total in sorted(sums)]).reshape(
        tables.order + 1, 2, -1
    )


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Count every n-gram in the ``text`` column and save the model to an empty folder.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A null or
    empty text is just that token, and rows are not deduplicated. Words and n-grams are identified
    by 64-bit hashes. If no folder is given, the model is kept for the lifetime of the application.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = documents.sparkSession
    texts = documents.select(text_or_empty())
    num_shards = count_text_bytes(texts) // text_bytes_per_shard + 1
    tables = _ModelTables(
        shared_files.new_folder(spark, "language-model", folder), order, num_shards
    )

    _build_vocabulary(texts, tables)
    ngram_blocks_df = map_batches(texts, partial(_count_ngrams, tables), BLOCK_SCHEMA)
    for length in range(order, 0, -1):
        ngram_blocks_df = _map_shards(
            ngram_blocks_df, num_shards, partial(_store_ngrams, tables, length)
        )
    ngram_blocks_df.count()

    ((num_tokens, *distinct_word_counts), _), *totals_by_length = _compute_totals(
        spark, tables
    ).tolist()
    model = LanguageModel(
        **asdict(tables),
        train_tokens=num_tokens,
        vocabulary_size=sum(distinct_word_counts),
        empty_context=totals_by_length[0][0],
        discounts=[
            [*kneser_ney.estimate_discounts(count_freqs)]
            for _, count_freqs in totals_by_length
        ],
    )
    shared_files.publish(
        f"{model.folder}/{_METADATA_FILE}", json.dumps(asdict(model)).encode()
    )
    return model


def _score_block(model: LanguageModel, texts: pa.Array) -> pa.Array:
    hashes, lengths = hash_tokens(texts)
    word_counts, ids = model.vocabulary.look_up(hash_ngrams([hashes]))
    stream, positions = kneser_ney.pad_token_stream(ids, lengths, model.order)

    # The n-gram that ends just before a token is its context at the next order.
    probabilities = 1 / (model.vocabulary_size + 1)
    context = model.empty_context
    for (length, table), discounts in zip(
        model.grams.items(), model.discounts, strict=True
    ):
        keys = hash_ngrams([np.roll(stream, lag) for lag in range(length)][::-1])
        counts, *context_sums = table.look_up(keys)
        probabilities = kneser_ney.interpolate(
            probabilities, counts, context, discounts
        )
        context = [np.roll(column, 1) for column in context_sums]

    baseline_probs = (word_counts + 1.0) / (
        model.train_tokens + model.vocabulary_size + 1
    )
    offsets = lengths_to_offsets(lengths)
    columns = {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(word_counts > 0, offsets, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(baseline_probs), offsets),
        "score": np.add.reduceat(np.log10(probabilities[positions]), offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document with the model, without a shuffle.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the
    log10 probability under an add-one unigram baseline), ``score`` (the model's log10 probability)
    and ``perplexity``. There is one row per input row, including duplicates and rows without an
    id. A null or empty text is scored as one end token. A model trained on an empty corpus assigns
    probability 1 to every text.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"
    scores = map_texts(
        text_or_empty(), partial(_score_block, model), schema, 2 * MEGABYTE
    )
    scored_df = documents.select(document_id(), scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
