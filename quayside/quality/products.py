"""Data quality checks for product prices and stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.products import NEGATIVE_STOCK_WATCHLIST
from quayside.functions.numbers import percent, two_proportion_z_score
from quayside.operators.joins import semi_join


def negative_price_products(raw_products: DataFrame) -> DataFrame:
    """Return all rows for products that have a negative price in at least one row."""
    return semi_join(
        raw_products, raw_products.filter(F.col("unitprice") < 0), "productid"
    )


def invalid_stock_products(products: DataFrame) -> DataFrame:
    """Return products whose stock quantity is null, zero or negative."""
    is_invalid = F.isnull("stockquantity") | (F.col("stockquantity") <= 0)
    return products.filter(is_invalid).select(
        "productid", "productname", "stockquantity"
    )


def stock_watchlist_check(
    raw_products: DataFrame,
    watchlist: Sequence[str] = NEGATIVE_STOCK_WATCHLIST,
    min_z: float = 3.0,
) -> DataFrame:
    """Return each supplier's negative stock rate and a recommended watchlist action.

    Cleansing treats negative stock as expected only for suppliers on the watchlist, so a stale list
    misses newly affected suppliers. A supplier is an outlier if its negative stock rate is more
    than ``min_z`` standard errors above that of all other suppliers. ``advice`` is 'keep' for
    listed outliers, 'add' for unlisted outliers, 'drop' for listed non-outliers and null otherwise.
    """
    count_exprs = [
        F.count("*").alias("stock_rows"),
        F.count_if(F.col("stockquantity") < 0).alias("negative_rows"),
    ]
    stock_rows = raw_products.filter(
        F.isnotnull("supplierid") & F.isnotnull("stockquantity")
    )
    totals = stock_rows.agg(F.struct(*count_exprs)).scalar()
    negative_count = F.col("negative_rows")
    row_count = F.col("stock_rows")
    other_counts = (
        totals["negative_rows"] - negative_count,
        totals["stock_rows"] - row_count,
    )

    is_listed = F.col("on_watchlist")
    is_outlier = F.col("z_score") > min_z
    advice = (
        F.when(is_outlier & is_listed, "keep")
        .when(is_outlier, "add")
        .when(is_listed, "drop")
    )
    return (
        stock_rows.groupBy("supplierid")
        .agg(*count_exprs)
        .withColumns(
            {
                "negative_percent": percent(negative_count, row_count),
                "z_score": two_proportion_z_score(
                    negative_count, row_count, *other_counts
                ),
                "on_watchlist": F.col("supplierid").isin(list(watchlist)),
            }
        )
        .withColumn("advice", advice)
    )
