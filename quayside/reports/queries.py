"""Entry points that run each report on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.cleansing.silver import build_silver_tables
from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.reports import (
    baskets,
    comparisons,
    customers,
    delays,
    estimates,
    first_orders,
    gold,
    inventory,
    markets,
    outliers,
    stockouts,
    suppliers,
)
from quayside.sources.tables import bronze_tables, direct_tables
from quayside.storage.scratch import create_scratch_folder
from quayside.storage.snapshots import replace_table


def top_demand_cancelled_products(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Return the market's top-demand, high-cancellation products with stock and payment causes."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.top_demand_cancelled_products(
        silver.orders, silver.order_items, silver.products, city
    )


def top_demand_by_cancel_rate(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Rank the market's top-demand, high-cancellation products by rate instead of volume."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.top_demand_by_cancel_rate(
        silver.orders, silver.order_items, silver.products, city
    )


def order_delivery_status(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Return the market's orders with their cohort, cancellation flag and delivery status.

    Lateness is measured against the mean non-negative delay.
    """
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.order_delivery_status(silver.orders, silver.customers, city, cutoff)


def cohort_behavior(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Compute the market's repeat-purchase, cancellation and late-delivery rates per cohort."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.cohort_behavior(silver.orders, silver.customers, city, cutoff)


def cohort_behavior_all_markets(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Compute repeat-purchase, cancellation and late-delivery rates per cohort over all markets."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.cohort_behavior(
        silver.orders, silver.customers, city=None, cutoff=cutoff
    )


def supplier_fulfillment(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Count stockouts, cancellations by cause and returns per supplier over the market's lines."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.supplier_fulfillment(
        silver.orders, silver.order_items, silver.products, silver.suppliers, city
    )


def supplier_fulfillment_any_payment(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """The supplier report, counting every cancelled line of an active product as unpaid."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    return gold.supplier_fulfillment(
        silver.orders,
        silver.order_items,
        silver.products,
        silver.suppliers,
        city,
        any_payment=True,
    )


def order_line_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized order line fact table for all cities, for use in dashboards."""
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    facts = comparisons.order_line_fact(
        silver.orders, silver.order_items, silver.products
    )
    return replace_table(
        facts, f"{output_dir or create_scratch_folder(spark, 'facts')}/order_line_fact"
    )


def regional_fulfillment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cancellations and late deliveries to city, state and national level."""
    return comparisons.regional_fulfillment_rollup(
        build_silver_tables(bronze_tables(spark, data_dir)).orders
    )


def track_definition_gap(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Compare both tracks' definitions of new, out of stock, late and returned on the same data."""
    return comparisons.track_definition_gap(bronze_tables(spark, data_dir), cutoff)


def out_of_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products labelled out of stock, with their recorded stock quantity."""
    return stockouts.out_of_stock_products(direct_tables(spark, data_dir).products)


def stockout_cancellations(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Return the out-of-stock products that appear in more than 100 cancelled market orders."""
    tables = direct_tables(spark, data_dir)
    return stockouts.stockout_cancellations(
        tables.orders, tables.order_items, tables.products, city
    )


def top_seller_stockouts(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Count monthly out-of-stock lines and their cancellations for the market's top sellers."""
    tables = direct_tables(spark, data_dir)
    return stockouts.top_seller_stockouts(
        tables.orders, tables.order_items, tables.products, city
    )


def stockout_excess_cancellations(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Estimate cancellations above baseline among market orders with an out-of-stock product."""
    tables = direct_tables(spark, data_dir)
    return stockouts.stockout_excess_cancellations(
        tables.orders, tables.order_items, tables.products, city
    )


def stockout_lost_revenue(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Rank out-of-stock products by lost market revenue, with the cumulative percentage."""
    tables = direct_tables(spark, data_dir)
    return stockouts.stockout_lost_revenue(
        tables.orders, tables.order_items, tables.products, city
    )


def restock_priority_list(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Select the top ten products to restock by greedy maximum coverage of cancelled orders."""
    tables = direct_tables(spark, data_dir)
    return stockouts.restock_priority_list(
        tables.orders, tables.order_items, tables.products, city
    )


def stockout_basket_pairs(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Find available products that co-occur with out-of-stock ones in cancelled market orders."""
    tables = direct_tables(spark, data_dir)
    return baskets.stockout_basket_pairs(
        tables.orders, tables.order_items, tables.products, city
    )


def market_average_stock(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """The demand-weighted average stock of the products ordered in the market."""
    tables = direct_tables(spark, data_dir)
    return inventory.market_average_stock(
        tables.orders, tables.order_items, tables.products, city
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of stock cover from demand over the last 90 days."""
    tables = direct_tables(spark, data_dir)
    return inventory.stock_cover_days(
        tables.orders, tables.order_items, tables.products
    )


def backorder_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate current stock to unfulfilled order lines in FIFO order and report any shortfall."""
    tables = direct_tables(spark, data_dir)
    return inventory.backorder_allocation(
        tables.orders, tables.order_items, tables.products
    )


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Report supplier availability, cancellations and returns for new customers' market lines."""
    return suppliers.supplier_scorecard(direct_tables(spark, data_dir), city, cutoff)


def supplier_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by return rate within each category."""
    tables = direct_tables(spark, data_dir)
    return suppliers.supplier_return_ranking(
        tables.orders, tables.order_items, tables.products
    )


def new_customer_count(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Count the customers acquired since the cutoff."""
    return customers.new_customer_count(
        direct_tables(spark, data_dir).customers, cutoff
    )


def new_customer_cancel_rate(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Compute the cancellation rate of new customers' market orders."""
    tables = direct_tables(spark, data_dir)
    return customers.new_customer_cancel_rate(
        tables.orders, tables.customers, city, cutoff
    )


def delay_buckets(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Group new customers' market orders by delay bucket and order status."""
    tables = direct_tables(spark, data_dir)
    return customers.delay_buckets(tables.orders, tables.customers, city, cutoff)


def repeat_rate_by_delay(
    spark: SparkSession,
    data_dir: str,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Compute the repeat-purchase rate of new market customers with and without a late delivery."""
    tables = direct_tables(spark, data_dir)
    return customers.repeat_rate_by_delay(tables.orders, tables.customers, city, cutoff)


def first_order_repeat_rate(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Measure whether a cancelled or late first order lowers the 90-day repeat-purchase rate."""
    tables = direct_tables(spark, data_dir)
    return first_orders.first_order_repeat_rate(tables.orders, tables.customers, cutoff)


def second_order_curve(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Compute the cumulative repeat-purchase rate by day, including the most recent customers."""
    tables = direct_tables(spark, data_dir)
    return first_orders.second_order_curve(tables.orders, tables.customers, cutoff)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by order month for each monthly registration cohort."""
    tables = direct_tables(spark, data_dir)
    return customers.cohort_retention(tables.orders, tables.customers)


def cohort_cancel_gap(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Test, per city, whether new customers have a higher cancellation rate than existing ones."""
    tables = direct_tables(spark, data_dir)
    return customers.cohort_cancel_gap(tables.orders, tables.customers, cutoff)


def cohort_late_gap(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Test, per city, whether new customers have a higher late-delivery rate than existing ones."""
    tables = direct_tables(spark, data_dir)
    return customers.cohort_late_gap(tables.orders, tables.customers, cutoff)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by days of delivery delay to help identify outliers."""
    return delays.delay_histogram(direct_tables(spark, data_dir).orders)


def delay_by_shipping_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of delivery delay per shipping method, including outliers."""
    return delays.delay_by_shipping_method(direct_tables(spark, data_dir).orders)


def trimmed_delay_by_shipping_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of delivery delays within +/-30 days, per shipping method."""
    return delays.trimmed_delay_by_shipping_method(
        direct_tables(spark, data_dir).orders
    )


def delay_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay outlier thresholds per shipping method using three-sigma clipping."""
    return outliers.delay_outlier_clipping(direct_tables(spark, data_dir).orders)


def late_delivery_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late deliveries to handling or transit, per city and shipping method."""
    return delays.late_delivery_stages(direct_tables(spark, data_dir).orders)


def market_order_totals(
    spark: SparkSession, data_dir: str, city: str = MARKET_CITY
) -> DataFrame:
    """Count the market's total and cancelled orders."""
    return markets.market_order_totals(direct_tables(spark, data_dir).orders, city)


def monthly_market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order growth, revenue, buyers and cancellation rate per city and month."""
    return markets.monthly_market_growth(direct_tables(spark, data_dir).orders)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders, and how many of them are overdue, per city and day."""
    return markets.daily_open_backlog(direct_tables(spark, data_dir).orders)


def approx_customers_hit_by_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with a stockout cancellation per supplier, monthly and overall."""
    tables = direct_tables(spark, data_dir)
    return estimates.approx_customers_hit_by_stockouts(
        tables.orders, tables.order_items, tables.products
    )


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail order-to-delivery lead times, to set realistic delivery dates."""
    return estimates.approx_lead_time_percentiles(direct_tables(spark, data_dir).orders)


def approx_top_cancelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) across all cancelled order lines."""
    tables = direct_tables(spark, data_dir)
    return estimates.approx_top_cancelled_products(tables.orders, tables.order_items)
