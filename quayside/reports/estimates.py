"""Approximate reports built on mergeable sketches, which use bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import minutes_between, truncate_to_month
from quayside.functions.terms import is_cancelled
from quayside.reports.order_lines import stockout_lines

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
_HLL_REGISTER_BITS = 13

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# A frequent-items sketch of this size overcounts by at most 0.035% of all items.
_TRACKED_PRODUCTS = 10_000

# Pre-merge frequent-items sketches into this many groups so no single task receives them all.
_MERGE_GROUPS = 128


def approx_customers_hit_by_stockouts(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the distinct customers who lost an order to a stockout, per supplier and month.

    The 'all' period merges the monthly sketches, so a customer in several months is counted once.
    """
    monthly_sketches = (
        stockout_lines(orders.dropna(subset="orderdate"), items, products, city=None)
        .groupBy("supplierid", truncate_to_month("orderdate").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            # Hash the ID first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customerid"), _HLL_REGISTER_BITS).alias(
                "customers"
            ),
        )
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("supplierid", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_lead_time_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery time in minutes per city and shipping method."""
    minutes = minutes_between("orderdate", "actualdeliverydate")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        minutes, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        orders.filter(F.col("actualdeliverydate") >= F.col("orderdate"))
        .groupBy(
            F.lower("shippingcity").alias("city"),
            F.lower("shippingmethod").alias("shippingmethod"),
        )
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[i].alias(f"p{p}_minutes") for i, p in enumerate(percentiles)),
        )
    )


def approx_top_cancelled_products(
    orders: DataFrame, items: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return products whose estimated share of cancelled order lines is at least ``min_share``.

    The count error is at most 0.035% of all cancelled lines. With the default threshold, every
    product above 0.2% is therefore reported and none below 0.1%.
    """
    cancelled_lines = items.join(orders.filter(is_cancelled()), "orderid", "left_semi")
    sketch_size = _TRACKED_PRODUCTS
    partial_sketches = cancelled_lines.groupBy(
        F.spark_partition_id() % _MERGE_GROUPS
    ).agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(productid, {sketch_size})").alias("sketch"),
    )
    # Group by a constant because an ungrouped merge fails on a partition with no sketches.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("all_lines"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {sketch_size})")
    return (
        merged_sketch.select(
            "all_lines", F.inline(frequent_items).alias("productid", "approx_lines")
        )
        .filter(F.col("approx_lines") >= F.col("all_lines") * min_share)
        .drop("all_lines")
    )
