"""Joins that allow adaptive query execution (AQE) to split skewed partitions.

Spark splits a skewed join only if the join runs in its own stage. An aggregation on the join key
immediately before or after it would share that stage and send the entire hot key to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reset_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the existing partitioning on ``keys`` from the planner without changing the data.

    The next operation that needs this partitioning then gets its own shuffle. That shuffle moves
    only aggregated rows, whereas ``repartition`` would move every row.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def repartition_evenly(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition with a salt before aggregating on high-cardinality keys.

    Directly after a join, partial aggregation would run in the join's tasks and hold nearly every
    row of a hot join key in one task's memory. The added salt column ``share`` also spreads
    frequent keys across tasks. Grouping by the keys and that column needs no further shuffle.
    """
    return df.withColumn("share", F.spark_partition_id()).repartition(
        num_partitions, *keys, "share"
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Shuffling the aggregate also gives AQE its actual size, so a small one is broadcast instead.
    """
    joined = df.join(reset_partitioning(agg_df, key), key, how)
    return joined.select(
        *df.columns, *(c for c in joined.columns if c not in df.columns)
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Null keys never match."""
    return join_aggregate(df, other_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Null keys never match."""
    return join_aggregate(df, other_df.select(key).distinct(), key, "left_anti")


def join_aggregate_null_safe(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_aggregate``, but with null-safe equality on the keys."""
    aliases = {key: f"_{key}" for key in keys}
    agg_df = reset_partitioning(agg_df, *keys).withColumnsRenamed(aliases)
    joined = df.join(agg_df, [F.equal_null(*pair) for pair in aliases.items()], how)
    return joined.drop(*aliases.values())


def semi_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys exist in ``other_df``, using null-safe equality."""
    return join_aggregate_null_safe(
        df, other_df.select(*keys).distinct(), keys, "left_semi"
    )


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not exist in ``other_df``, using null-safe equality."""
    return join_aggregate_null_safe(
        df, other_df.select(*keys).distinct(), keys, "left_anti"
    )
