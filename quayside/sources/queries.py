"""CSV ingestion jobs that read the files archived in a data folder's ``source_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import direct_feeds, warehouse_feeds
from quayside.sources.archive import (
    get_archived_lines,
    read_archive,
    restore_to_scratch,
)
from quayside.sources.csv_lines import locate_feed
from quayside.storage.scratch import create_scratch_folder
from quayside.storage.snapshots import replace_table


def _restore_feed(spark: SparkSession, data_dir: str, feed: str) -> str:
    return locate_feed(spark, restore_to_scratch(spark, data_dir, [feed]), feed)


def _read_typed_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = _restore_feed(spark, data_dir, direct_feeds.FEEDS[table])
    return direct_feeds.read_typed_csv(spark, path, table)


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order files with the bronze schema, keeping text verbatim and null distinct from ''."""
    return warehouse_feeds.read_raw_csv(
        spark, _restore_feed(spark, data_dir, "orders"), "orders"
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines rejected by the warehouse load so that senders can correct them."""
    archive = read_archive(spark, data_dir)
    rejected = warehouse_feeds.get_rejected_lines(
        lambda feed: get_archived_lines(archive, feed)
    )
    return replace_table(
        rejected, f"{output_dir or create_scratch_folder(spark, 'rejects')}/quarantine"
    )


def parse_direct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three-column supplier files; ratings that are not whole numbers become null."""
    return _read_typed_feed(spark, data_dir, "suppliers")


def parse_direct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product files; unparseable prices, stock, weights and launch dates become null."""
    return _read_typed_feed(spark, data_dir, "products")


def parse_direct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five-column customer files, which use month-first timestamps."""
    return _read_typed_feed(spark, data_dir, "customers")


def parse_direct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the thirteen-column order files; unparseable dates and amounts become null."""
    return _read_typed_feed(spark, data_dir, "orders")


def parse_direct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order line files; unparseable quantities and prices become null."""
    return _read_typed_feed(spark, data_dir, "order_items")
