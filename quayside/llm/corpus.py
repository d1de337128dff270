"""Column expressions and DataFrame helpers shared by all corpus operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEGABYTE = 1 << 20


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array of numbers or words from one literal instead of one per element."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(
        f"array<{element_type}>"
    )


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per document."""
    return documents.select(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows with the smallest 64-bit ``hash_col`` values.

    Very large hashes are filtered out first. Otherwise every task would send ``limit`` rows to a
    single reducer.
    """
    fraction = min(4 * limit / max(df.count(), 1), 1)
    candidates = df.filter(hash_col <= min(int(fraction * 2**64) - 2**63, 2**63 - 1))
    return candidates.distinct().orderBy(hash_col).limit(limit)


def select_documents_by_id(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one document per ``doc_id`` in ``selected_ids``, shuffling the text only once.

    Duplicate ids are resolved by keeping the first row ordered by the tie-break columns. Rows with
    a null id are dropped.
    """
    tie_break_cols = [
        c for c in ("text", "lang", "source", "n_chars") if c in documents.columns
    ]
    id_window = Window.partitionBy("doc_id").orderBy(*tie_break_cols)
    temp_col = f"place_{uuid.uuid4().hex}"
    deduped = documents.withColumn(temp_col, F.row_number().over(id_window)).filter(
        F.col(temp_col) == 1
    )
    ids = selected_ids.select(F.col("doc_id").alias(temp_col))
    return deduped.drop(temp_col).join(
        ids, F.col("doc_id") == F.col(temp_col), "left_semi"
    )
