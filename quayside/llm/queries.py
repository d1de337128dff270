"""Corpus jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    packing,
    personal_data,
    quality,
    secret_samples,
    secret_scan,
    simhash,
    spans,
    training_order,
)
from quayside.sources.tables import table_path


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. False if its id is null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return F.equal_null(assigned_fold, F.lit(fold)).alias("held_out")


def _build_span_report(
    detections: DataFrame, base_recognizers: Sequence[spans.Recognizer]
) -> DataFrame:
    """Report per-kind counts and a digest of the base spans, plus all spans as text with scores."""
    all_spans = F.col("spans")
    kinds = [recognizer.kind for recognizer in base_recognizers]
    return detections.select(
        "doc_id",
        *(
            F.size(spans.filter_spans_by_kind(all_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.listed(spans.filter_spans_by_kind(all_spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        spans.listed(all_spans).alias("spans"),
        all_spans["score"].alias("scores"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, training on documents labelled good."""
    trusted = _read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return quality.classify_quality(_read_table(spark, data_dir), trusted)


def training_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary sequences and return each sequence's location."""
    return training_order.write_training_order(_read_table(spark, data_dir), output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    benchmark = _read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_table(spark, data_dir), benchmark
    )
    max_length = F.array_max("matches.length")
    starts = F.filter("matches", lambda match: match["length"] == max_length)["start"]
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "matches.item_id"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(max_length).alias("longest_match"),
        F.array_min(starts).alias("longest_start"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on the labels of four out of five folds."""
    documents = _read_table(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    profiles = language_id.train_language_profiles(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "mixture")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: addresses and card, phone and account numbers."""
    detections = personal_data.find_personal_data(_read_table(spark, data_dir))
    return _build_span_report(detections, personal_data.BASE_RECOGNIZERS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return document log probabilities from a trigram model trained on six out of seven folds."""
    documents = _read_table(spark, data_dir)
    held_out = _is_held_out(folds=7, fold=2)
    model = language_model.train_language_model(
        documents.filter(~held_out), folder=output_dir
    )
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    return packing.pack_documents(_read_table(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member to keep."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random-looking strings in each document."""
    documents = _read_table(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_samples.build_labelled_samples(documents)
    )
    return _build_span_report(
        secret_scan.find_secrets(documents, model), secret_scan.BASE
    )
