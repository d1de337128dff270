"""Point-in-time features, using only data available when an order was placed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import timestamp_ntz_literal, truncate_to_month
from quayside.functions.terms import is_out_of_stock
from quayside.storage.scratch import materialize

# The number of examples at which a target encoding is shrunk halfway towards 0.
_TARGET_ENCODING_SMOOTHING = 50


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def log_scale(amount: Column | str) -> Column:
    """Return ``log1p(amount)``, treating null and negative amounts as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def split_by_time(df: DataFrame, outcome: Column, start: date) -> DataFrame:
    """Add ``outcome``, the training ``label`` and ``period``, dropping rows with no order date.

    The label is null from ``start`` onward to prevent leakage from scoring rows into training.
    Training rows use their order month as the period, and scoring rows share the last period.
    """
    is_training = F.col("orderdate") < timestamp_ntz_literal(start)
    return df.dropna(subset="orderdate").withColumns(
        {
            "outcome": outcome,
            "label": F.when(is_training, outcome),
            "period": F.when(is_training, truncate_to_month("orderdate")).otherwise(
                F.lit(start)
            ),
        }
    )


def with_target_encodings(examples: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add ``<factor>_record`` target encodings: each level's mean label minus the global mean.

    Level means use only earlier periods, so they exclude a row's own label. The encoding shrinks
    towards 0 for rare levels and is 0 for unseen or null levels. The input is scanned three times
    and should be materialized.
    """
    global_mean = F.zeroifnull(examples.agg(F.avg("label")).scalar())
    prior_periods = (
        Window.partitionBy("factor", "level")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total, count = F.col("total"), F.col("size")
    encodings = (
        examples.unpivot(["period", "label"], list(factors), "factor", "level")
        .groupBy("factor", "level", "period")
        .agg(F.sum("label").alias("total"), F.count("label").alias("size"))
        .withColumns(
            {name: F.sum(name).over(prior_periods) for name in ("total", "size")}
        )
        .withColumn(
            "record",
            (total - count * global_mean) / (count + _TARGET_ENCODING_SMOOTHING),
        )
    )
    encodings = materialize(encodings.drop("total", "size"), "track-records")
    for factor in factors:
        encoding = encodings.filter(F.col("factor") == factor).select(
            "level", "period", "record"
        )
        encoding = encoding.toDF(factor, "period", f"{factor}_record")
        examples = examples.join(encoding, [factor, "period"], "left")
    return examples.fillna(0.0, [f"{factor}_record" for factor in factors])


def availability_counts() -> list[Column]:
    """Return stock availability aggregates for an order's lines joined to their products."""
    return [
        F.count("*").alias("lines"),
        F.count_if(F.col("stockquantity") <= 0).alias("lines_without_stock"),
        F.count_if(F.isnull("stockquantity")).alias("lines_with_unknown_stock"),
        F.count_if(is_out_of_stock()).alias("lines_labelled_out"),
    ]


def availability_features() -> dict[str, Column]:
    """Build features from ``availability_counts``. All are 0 for an order with no lines."""
    return {
        "log_lines": log_scale("lines"),
        "lacks_stock": flag(F.col("lines_without_stock") > 0),
        "stock_unknown": flag(F.col("lines_with_unknown_stock") > 0),
        "labelled_out": flag(F.col("lines_labelled_out") > 0),
    }
