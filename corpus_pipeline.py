"""Pipeline that turns raw documents into packed training sequences using ``quayside.llm``.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last filter rows without changing the schema. Every stage returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import decontamination, exact_dedup, language_id, packing, simhash
from quayside.sources.tables import table_path
from quayside.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language profile.

    Profiles are trained on the ``lang`` labels, but unlabeled documents can still pass. If no
    document is labeled, every text that contains a letter is kept.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_profiles(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID per group.

    Null text is treated as empty. Rows with a null ID are dropped.
    """
    return exact_dedup.remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Drop rows with a null ID."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.remove_contaminated(docs, benchmark, window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Null text yields only the end-of-text token."""
    return packing.pack_documents(docs, capacity=4096)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
