"""Exact document deduplication by content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so shared passages produce identical chunks. Each task's
distinct chunks are shuffled once and compared byte for byte with all others of the same hash. The
hash and the chunk's rank among colliding chunks form a unique id, and documents are compared by
their recipes, which are short ordered lists of these ids. Full documents are never shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import bind, document_id, select_documents_by_id, text_or_empty
from quayside.operators.joins import join_aggregate
from quayside.storage.scratch import materialize

# Text is split into segments that end at a full stop or line feed, or after 256 characters.
_SEGMENT_PATTERN = r"(?s)[^.\n]{0,255}."
# A chunk ends after a segment whose hash is divisible by _MEAN_SEGMENTS, and never contains more
# than _MAX_SEGMENTS segments.
_MEAN_SEGMENTS, _MAX_SEGMENTS = 16, 256


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def content_defined_chunks(text: Column) -> Column:
    """Split text into chunks that concatenate back to it. Empty text yields one empty chunk."""

    def boundary_after(segment: Column, index: Column) -> Column:
        is_boundary = (F.xxhash64(segment) % _MEAN_SEGMENTS == 0) | (
            (index + 1) % _MAX_SEGMENTS == 0
        )
        return F.when(is_boundary, index + 1)

    def merge_segments(segments: Column) -> Column:
        inner_boundaries = F.filter(
            F.transform(segments, boundary_after), lambda pos: pos < F.size(segments)
        )
        return bind(
            inner_boundaries,
            lambda boundaries: F.zip_with(
                F.concat(F.array(F.lit(0)), boundaries),
                F.concat(boundaries, F.array(F.size(segments))),
                lambda start, end: F.concat_ws(
                    "", F.slice(segments, start + 1, end - start)
                ),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), merge_segments)


def _explode_chunks(documents: DataFrame, hash_bits: int) -> DataFrame:
    """Normalize each text and explode it into one row per chunk."""
    normalized = documents.select(
        document_id(), _lowercase_ascii(text_or_empty()).alias("text")
    )
    chunked = normalized.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(F.col("text")).alias("chunks"),
    )
    # The outer variant stops Spark from adding a non-empty filter that would chunk each text twice.
    exploded = F.posexplode_outer("chunks").alias("place", "chunk")
    chunks = chunked.select(
        "doc_id", "text_sha256", F.spark_partition_id().alias("task"), exploded
    )
    return chunks.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return the distinct chunks that share a hash, each with its ``variant`` index."""
    by_hash = chunks.groupBy("hash").agg(F.collect_set("chunk").alias("texts"))
    variants = F.posexplode(F.sort_array("texts")).alias("variant", "chunk")
    return by_hash.filter(F.size("texts") > 1).select("hash", variants)


def build_chunk_recipes(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``recipe`` (the ordered chunk ids) for each row.

    Recipes are equal if and only if the normalized texts are. Lowering ``hash_bits`` only grows
    the collision table, which is otherwise almost always empty.
    """
    chunks = _explode_chunks(documents, hash_bits)
    collisions = materialize(_find_hash_collisions(chunks), "chunk-collisions")
    verified = chunks.join(collisions, ["hash", "chunk"], "left")
    chunk_id = F.struct("hash", F.coalesce("variant", F.lit(0)).alias("variant")).alias(
        "id"
    )
    ordered_chunks = F.sort_array(F.collect_set(F.struct("place", chunk_id)))
    # Duplicate rows within a task collapse into one group, so count them and restore them later.
    grouped = verified.groupBy("doc_id", "text_sha256", "task").agg(
        ordered_chunks["id"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("rows"),
    )
    restored = grouped.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return restored.select("doc_id", "text_sha256", "recipe")


def find_exact_duplicates(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z and mark each group's largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the
    normalized text for every row. Null text is treated as empty. Duplicate rows are each returned
    and counted, and have the same ``kept`` flag. A null id sorts before all other ids.
    """
    recipes = materialize(build_chunk_recipes(documents, hash_bits), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
    members = join_aggregate(recipes, groups, "recipe")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def remove_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each non-null id kept by ``find_exact_duplicates``."""
    return select_documents_by_id(
        documents, find_exact_duplicates(documents).filter("kept")
    )
