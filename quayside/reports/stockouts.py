"""Reports on out-of-stock products and their impact on cancellations and revenue."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.cleansing.fixes import standardize_category
from quayside.defaults import MARKET_CITY, TOP_PERCENT
from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import Z_95, percent, sum_if
from quayside.functions.terms import is_cancelled, is_out_of_stock, ships_to
from quayside.operators.coverage import greedy_cover
from quayside.operators.frames import Ranking, literal_frame
from quayside.operators.ordered import with_running_totals
from quayside.operators.ranking import top_percent
from quayside.reports.order_lines import join_order_lines, stockout_lines
from quayside.storage.scratch import materialize

MOST_STOCK_FIRST = Ranking(["outofstockcount"], ["productid"])
MOST_CANCELLED_FIRST = Ranking(["cancelledorders"], ["productname", "category"])


def out_of_stock_products(products: DataFrame) -> DataFrame:
    """Return the products labelled out of stock, sorted by recorded stock quantity, descending."""
    stockout_products = products.filter(is_out_of_stock()).select(
        "productid",
        "productname",
        standardize_category().alias("category"),
        F.col("stockquantity").alias("outofstockcount"),
    )
    return MOST_STOCK_FIRST.sort(stockout_products)


def stockout_cancellations(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    min_orders: int = 100,
) -> DataFrame:
    """Return the out-of-stock product names found in more than ``min_orders`` cancelled orders."""
    normalized_keys = {
        "productname": F.lower("productname"),
        "category": F.lower(standardize_category()),
    }
    return (
        stockout_lines(orders, items, products.withColumns(normalized_keys), city)
        .groupBy(*normalized_keys)
        .agg(F.count_distinct("orderid").alias("cancelledorders"))
        .filter(F.col("cancelledorders") > min_orders)
        .transform(MOST_CANCELLED_FIRST.sort)
    )


def top_seller_stockouts(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    top_seller_percent: int = TOP_PERCENT,
) -> DataFrame:
    """Count monthly out-of-stock lines and their cancellations for the city's top sellers.

    Top sellers are the top ``top_seller_percent`` percent of products by units ordered.
    """
    monthly_sales = (
        join_order_lines(
            items.filter(F.col("quantity") > 0), orders.filter(ships_to(city))
        )
        .groupBy("productid", truncate_to_month("orderdate").alias("order_month"))
        .agg(
            F.sum("quantity").alias("units"),
            F.count("*").alias("lines"),
            F.count_if(is_cancelled()).alias("cancels"),
        )
        .join(
            products.select("productid", is_out_of_stock().alias("stockout")),
            "productid",
        )
    )
    monthly_sales = materialize(monthly_sales, "monthly-sales")
    sales = monthly_sales.groupBy("productid").agg(F.sum("units").alias("units"))
    return (
        monthly_sales.join(
            top_percent(sales, "units", top_seller_percent), "productid", "left_semi"
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("top_seller_lines"),
            sum_if(F.col("stockout"), "lines").alias("stockout_lines"),
            sum_if(F.col("stockout"), "cancels").alias("stockout_cancels"),
        )
        .withColumn(
            "stockout_cancel_percent", percent("stockout_cancels", "top_seller_lines")
        )
    )


def stockout_excess_cancellations(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    prior_orders: int = 20,
) -> DataFrame:
    """Estimate excess cancellations among the city's orders that contain an out-of-stock product.

    The other reports attribute every such cancellation to the stockout, although some orders would
    have been cancelled anyway. ``excess_cancellations`` subtracts the number expected at the
    baseline rate of orders without a stockout. Large orders are more likely to include a stockout
    by chance, so orders are stratified into size buckets starting at ``min_lines`` of 1, 2, 4, 8
    and so on. Only lines with a matching product are counted.

    Each bucket's baseline is smoothed with ``prior_orders`` pseudo-observations at the pooled rate,
    so every bucket has an estimate. ``excess_low`` and ``excess_high`` bound its 95% interval,
    which is wide when the baseline sample is small.
    """
    baskets = (
        join_order_lines(items, orders.filter(ships_to(city)), products)
        .groupBy("orderid", is_cancelled().alias("cancelled"))
        .agg(
            F.count("*").alias("lines"),
            (F.count_if(is_out_of_stock()) > 0).alias("stockout"),
        )
    )
    stockout = F.col("stockout")
    cancelled = F.col("cancelled")
    size_bucket = F.pow(2, F.length(F.bin("lines")) - 1).cast("bigint")
    bucket_counts = baskets.groupBy(size_bucket.alias("min_lines")).agg(
        F.count_if(stockout).alias("stockout_orders"),
        F.count_if(stockout & cancelled).alias("stockout_cancelled"),
        F.count_if(~stockout).alias("other_orders"),
        F.count_if(~stockout & cancelled).alias("other_cancelled"),
    )
    # An unpartitioned window is safe because there are at most 63 buckets. The 0.5 pseudocount
    # keeps the pooled rate defined when there are no baseline orders.
    global_window = Window.partitionBy()
    pooled_cancelled = F.sum("other_cancelled").over(global_window)
    pooled_rate = (pooled_cancelled + 0.5) / (
        F.sum("other_orders").over(global_window) + 1
    )
    n_exposed = F.col("stockout_orders")
    n_baseline = F.col("other_orders") + prior_orders
    base_rate = (F.col("other_cancelled") + prior_orders * pooled_rate) / n_baseline
    excess = F.col("stockout_cancelled") - n_exposed * base_rate
    margin = Z_95 * F.sqrt(
        n_exposed
        * base_rate
        * (1 - base_rate)
        * (n_baseline + n_exposed)
        / (n_baseline + 1)
    )
    return bucket_counts.withColumns(
        {
            "stockout_cancel_rate": percent("stockout_cancelled", "stockout_orders"),
            "other_cancel_rate": percent("other_cancelled", "other_orders"),
            "excess_cancellations": excess,
            "excess_low": excess - margin,
            "excess_high": excess + margin,
        }
    )


def stockout_lost_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, city: str = MARKET_CITY
) -> DataFrame:
    """Rank out-of-stock products by the revenue of their cancelled lines, as a Pareto curve.

    Tied products have the same rank and cumulative percentage.
    """
    quantity = F.col("quantity")
    price = F.col("unitpriceatpurchase_ngn")
    valid_items = items.filter((quantity > 0) & (price > 0))
    cancelled_sales = (
        join_order_lines(valid_items, orders.filter(is_cancelled() & ships_to(city)))
        .groupBy("productid")
        .agg(
            F.sum(quantity).alias("lost_units"),
            F.sum(quantity * price).cast("decimal(30,2)").alias("lost_ngn"),
        )
    )
    stockout_products = products.filter(is_out_of_stock()).select(
        "productid", "supplierid"
    )
    losses = materialize(stockout_products.join(cancelled_sales, "productid"), "losses")

    tie_groups = losses.groupBy("lost_ngn").agg(
        F.count("*").alias("products"), F.sum("lost_ngn").alias("loss")
    )
    pareto_curve = with_running_totals(
        tie_groups,
        [],
        [F.desc("lost_ngn")],
        {"products_so_far": "products", "loss_so_far": "loss"},
    )
    total_loss = losses.agg(F.sum("lost_ngn")).scalar()
    return losses.join(pareto_curve, "lost_ngn").select(
        *losses.columns,
        (F.col("products_so_far") - F.col("products") + 1).alias("loss_rank"),
        percent("loss_so_far", total_loss).alias("cumulative_percent"),
    )


def restock_priority_list(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    max_products: int = 10,
) -> DataFrame:
    """Greedily select products to restock, each covering the most remaining cancelled orders."""
    product_order_pairs = stockout_lines(orders, items, products, city).select(
        "productid", "orderid"
    )
    picks = greedy_cover(product_order_pairs, max_products)
    cumulative_coverage = accumulate(pick.gain for pick in picks)
    rows = [
        (rank, pick.candidate, pick.gain, covered_orders)
        for rank, (pick, covered_orders) in enumerate(
            zip(picks, cumulative_coverage, strict=True), start=1
        )
    ]
    schema = (
        "pick_number int, productid string, new_orders bigint, covered_orders bigint"
    )
    return literal_frame(orders.sparkSession, rows, schema)
