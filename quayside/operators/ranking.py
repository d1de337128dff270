"""Ranking operators that sort a measure's distinct values instead of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.frames import count_by


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(*df.columns)


def top_percent(df: DataFrame, measure: str, percent: int) -> DataFrame:
    """Return the rows in the top ``percent`` of the descending cumulative distribution.

    Tied rows are all included or all excluded. ``measure`` must be a count: k distinct counts sum
    to at least k(k-1)/2, so a total of a trillion leaves fewer than 1.5 million values to sort.
    """
    distribution = count_by(df, measure, name="holders").select(
        measure,
        F.sum("holders").over(Window.orderBy(F.desc(measure))).alias("at_least"),
        F.sum("holders").over(Window.partitionBy()).alias("everyone"),
    )
    threshold = distribution.filter(
        F.col("at_least") * 100 <= F.col("everyone") * percent
    ).agg(F.min(measure))
    return df.filter(F.col(measure) >= threshold.scalar())


def with_rank(df: DataFrame, group_col: str, measure: str, name: str) -> DataFrame:
    """Add each row's descending rank within its group, for a low-cardinality measure."""
    window = Window.partitionBy(group_col).orderBy(F.desc(measure))
    ranks = count_by(df, group_col, measure, name="holders").select(
        group_col,
        measure,
        (F.sum("holders").over(window) - F.col("holders") + 1).alias(name),
    )
    return df.join(ranks, [group_col, measure]).select(*df.columns, name)
