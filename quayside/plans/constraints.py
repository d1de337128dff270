"""Enforce key, not-null and string length constraints, which Parquet tables cannot declare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import any_of, count_by
from quayside.operators.joins import join_aggregate_null_safe
from quayside.schemas import Constraints
from quayside.sources.csv_lines import with_reject_origin
from quayside.sources.tables import Tables


def _row_rejection_reason(constraints: Constraints) -> Column:
    """Return the rejection reason for the first failed row-level check, or null if all pass."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(
            any_of(F.isnull(column) for column in constraints.required), "null_required"
        )
        .when(
            any_of(F.length(c) > width for c, width in constraints.widths.items()),
            "too_long",
        )
    )


def _reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection reason on rows that match the condition and are not already rejected."""
    return df.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def _reject_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Reject rows whose key has more than one distinct valid row.

    Both sides of the join read all of ``df``, including null keys and line counts, so they share
    one shuffle and the feed is parsed once.
    """
    valid_count = F.when(F.isnull("reason"), F.col("line_count"))
    keys = df.groupBy(key).agg(
        (F.sum(valid_count) > F.max(valid_count)).alias("contested")
    )
    flagged = join_aggregate_null_safe(df, keys.filter("contested"), [key], "left")
    return _reject_where(flagged, F.col("contested"), "key_conflict").drop("contested")


def _reject_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    flagged = df.join(
        parent_df.select(key, F.lit(True).alias("has_parent")), key, "left"
    )
    return _reject_where(flagged, F.isnull("has_parent"), "orphan").select(*df.columns)


def _mark_duplicates(df: DataFrame) -> DataFrame:
    """Keep the outcome of one line in each set of duplicates and count the rest as 'repeat'."""
    has_duplicates = F.isnull("rawline") & (F.col("line_count") > 1)
    duplicate_flags = F.explode(
        F.when(has_duplicates, F.lit([False, True])).otherwise(F.lit([False]))
    )
    is_duplicate = F.col("is_repeat")
    line_count = F.when(is_duplicate, F.col("line_count") - 1).when(has_duplicates, 1)
    return (
        df.withColumn("is_repeat", duplicate_flags)
        .withColumns(
            {
                "reason": F.when(is_duplicate, "repeat").otherwise(F.col("reason")),
                "line_count": line_count.otherwise(F.col("line_count")),
            }
        )
        .drop("is_repeat")
    )


def enforce_constraints(
    parsed: DataFrame, constraints: Constraints, parents: Tables
) -> DataFrame:
    """Validate parsed lines, adding a rejection ``reason`` (null if valid) and a ``line_count``.

    The first matching reason applies: 'malformed', 'null_required', 'too_long', 'repeat' (exact
    duplicate), 'key_conflict' (all distinct rows sharing a primary key) or 'orphan' (no match in
    the loaded ``parents``). Results do not depend on line order. Lines rejected for the first three
    reasons keep their file name and raw text. Lines are deduplicated before any join.
    """
    lines = with_reject_origin(
        parsed.withColumn("reason", _row_rejection_reason(constraints)).drop(
            "malformed"
        )
    )
    df = _reject_key_conflicts(
        count_by(lines, *lines.columns, name="line_count"), constraints.primary_key
    )
    for key, parent in constraints.foreign_keys.items():
        df = _reject_orphans(df, parents[parent], key)
    return _mark_duplicates(df)
