"""Cleansing jobs for the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.cleansing.silver import build_silver_tables
from quayside.sources.tables import bronze_tables


def clean_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null supplier regions, normalize phone numbers, and parse years and ratings."""
    return build_silver_tables(bronze_tables(spark, data_dir)).suppliers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product prices and stock, reconcile status with stock, and flag anomalies."""
    return build_silver_tables(bronze_tables(spark, data_dir)).products


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flagged duplicate customers, parse dates, and normalize segments and phone numbers."""
    return build_silver_tables(bronze_tables(spark, data_dir)).customers


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps, normalize labels, fill nulls with defaults and round totals."""
    return build_silver_tables(bronze_tables(spark, data_dir)).orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative order item quantities and reconcile totals with raw quantity and price."""
    return build_silver_tables(bronze_tables(spark, data_dir)).order_items
