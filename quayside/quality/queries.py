"""Data quality jobs that run on the tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quayside.cleansing.orders import clean_orders
from quayside.cleansing.products import clean_products
from quayside.quality import (
    audit,
    duplicates,
    keys,
    lines,
    orders,
    previews,
    products,
    values,
)
from quayside.sources.tables import bronze_tables, direct_tables
from quayside.storage.scratch import create_scratch_folder


def bronze_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all seven checks on the bronze tables, write the findings and report which ones fail."""
    output_dir = output_dir or create_scratch_folder(spark, "audit")
    return audit.audit(spark, bronze_tables(spark, data_dir), f"{output_dir}/findings")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs, order IDs, product IDs and supplier emails."""
    return keys.duplicate_keys(bronze_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw orders with no matching cleaned customer and raw products with no supplier."""
    return keys.orphan_rows(bronze_tables(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each key, not-null and length constraint."""
    return keys.constraint_violations(bronze_tables(spark, data_dir))


def padded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw addresses and labels with leading or trailing spaces."""
    return values.padded_values(bronze_tables(spark, data_dir))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the segment and status columns with their frequencies."""
    return values.value_domains(bronze_tables(spark, data_dir))


def date_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order and launch dates in a non-standard format."""
    return values.date_format_violations(bronze_tables(spark, data_dir))


def order_timestamp_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each non-standard order timestamp alongside its parsed value."""
    return previews.order_timestamp_preview(bronze_tables(spark, data_dir).orders)


def order_label_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each status, shipping method and payment label before and after normalization."""
    return previews.order_label_preview(bronze_tables(spark, data_dir).orders)


def amount_rating_phone_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order totals, supplier ratings and supplier phones beside their cleaned forms."""
    bronze = bronze_tables(spark, data_dir)
    return previews.amount_rating_phone_preview(bronze.orders, bronze.suppliers)


def cleansing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that cleansing fills with defaults or discards as unparseable."""
    return previews.cleansing_losses(bronze_tables(spark, data_dir))


def negative_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows for any product that has a negative price."""
    return products.negative_price_products(bronze_tables(spark, data_dir).products)


def invalid_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct-track products whose stock is missing, zero or negative."""
    return products.invalid_stock_products(direct_tables(spark, data_dir).products)


def stock_watchlist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check suppliers that report negative stock unusually often against the watchlist."""
    return products.stock_watchlist_check(bronze_tables(spark, data_dir).products)


def invalid_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with a zero or negative quantity."""
    return lines.invalid_quantity_lines(bronze_tables(spark, data_dir).order_items)


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with an incorrect or missing total."""
    return lines.line_total_mismatches(bronze_tables(spark, data_dir).order_items)


def empty_completed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed returns whose raw line has neither a positive quantity nor a total."""
    return lines.empty_completed_returns(bronze_tables(spark, data_dir).order_items)


def orders_with_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders that have a raw line with a zero or negative quantity."""
    bronze = bronze_tables(spark, data_dir)
    return clean_orders(
        orders.orders_with_invalid_lines(bronze.orders, bronze.order_items)
    )


def order_drilldown(
    spark: SparkSession, data_dir: str, order_ids: Collection[str] = ("ORD00596",)
) -> DataFrame:
    """Join the given orders to their raw lines and cleaned products to debug suspicious totals."""
    bronze = bronze_tables(spark, data_dir)
    return orders.order_drilldown(
        clean_orders(bronze.orders),
        bronze.order_items,
        clean_products(bronze.products),
        order_ids,
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's stored total against its lines, shipping cost and discount."""
    bronze = bronze_tables(spark, data_dir)
    return orders.reconcile_order_totals(
        clean_orders(bronze.orders), bronze.order_items
    )


def missing_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report direct-track orders missing an actual or expected delivery date, by status."""
    return orders.missing_delivery_dates(direct_tables(spark, data_dir).orders)


def undated_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled direct-track orders with all dates missing."""
    return orders.undated_cancellations(direct_tables(spark, data_dir).orders)


def order_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct-track orders with out-of-sequence dates, to distinguish typos from delays."""
    return orders.order_date_conflicts(direct_tables(spark, data_dir).orders)


def market_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of the market name and how many orders the reports miss for each."""
    return orders.market_spelling_variants(bronze_tables(spark, data_dir).orders)


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared email or phone to find duplicates that the ID marker misses."""
    return duplicates.duplicate_customer_clusters(
        bronze_tables(spark, data_dir).customers
    )
