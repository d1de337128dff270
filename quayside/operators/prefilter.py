"""Bloom filtering to drop non-matching rows before a join shuffles them.

Spark injects a runtime Bloom filter only if the other side of the join is a filtered scan of a few
megabytes. This module applies the same built-in filter explicitly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.operators.joins import reset_partitioning

# Every task holds the filter, so its size is fixed at 2 MB. With this many distinct keys it still
# drops 85% of non-matching rows. More keys only increase the false positive rate.
BLOOM_FILTER_ITEMS = 4_000_000
BLOOM_FILTER_BITS = 16_000_000


def _catalyst_expression(spark: SparkSession, class_name: str, *args: Column) -> Column:
    """Build a Column from a Catalyst expression that has no Python or SQL function."""
    sql = spark._jvm.org.apache.spark.sql
    utils = sql.classic.ExpressionUtils
    expression_class = getattr(sql.catalyst.expressions, class_name)
    return Column(
        utils.column(expression_class(*(utils.expression(arg._jc) for arg in args)))
    )


def bloom_prefilter(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key might exist in ``other_df``.

    Every match is retained, but ``semi_join`` must follow to remove false positives.
    """
    if any(
        side.select(key).schema[0].dataType != StringType() for side in (df, other_df)
    ):
        # Keys that are equal only after a cast or under a collation may hash differently.
        return df
    spark, key_hash = df.sparkSession, F.xxhash64(key)
    size_args = (
        F.lit(size).cast("long") for size in (BLOOM_FILTER_ITEMS, BLOOM_FILTER_BITS)
    )
    # Build the keys exactly as ``semi_join`` does, so that Spark reuses the scan and shuffle.
    keys = reset_partitioning(other_df.select(key).distinct(), key).filter(
        F.isnotnull(key)
    )
    bloom_filter = keys.agg(
        _catalyst_expression(
            spark, "aggregate.BloomFilterAggregate", key_hash, *size_args
        )
    )
    filtered = df.filter(
        _catalyst_expression(
            spark, "BloomFilterMightContain", bloom_filter.scalar(), key_hash
        )
    )
    # Stop Spark from propagating this predicate across the join, which would rescan ``other_df``.
    return reset_partitioning(filtered, key)
