"""Run streaming jobs over the available files and updates in a data directory and return results.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
With a trigger interval ``every``, the job keeps polling for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.cleansing.products import clean_products
from quayside.sources.archive import deliver_new_lines, read_archive
from quayside.sources.tables import bronze_tables, table_path
from quayside.storage.scratch import create_scratch_folder
from quayside.streaming.cancellations import DailyCancellations, StockoutCancellations
from quayside.streaming.order_files import OrderFileIngest
from quayside.streaming.order_states import LatestOrderStates, OverdueOrders
from quayside.streaming.runtime import stream_updates


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_updates(spark, table_path(data_dir, "order_updates"))


def stream_order_files_to_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean order files as they arrive and append them to a silver table exactly once."""
    folder = output_dir or create_scratch_folder(spark, "order-files")
    landing_dir = deliver_new_lines(
        read_archive(spark, data_dir), "orders", f"{folder}/inbox"
    )
    job = OrderFileIngest(spark, landing_dir, folder)
    job.start(every).awaitTermination()
    return job.read()


def stream_latest_order_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current status of every order from duplicate and out-of-order updates."""
    job = LatestOrderStates(
        spark, output_dir or create_scratch_folder(spark, "order-states")
    )
    job.start(_read_update_stream(spark, data_dir), every).awaitTermination()
    return job.read()


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track open orders that are more than three days past their expected delivery date."""
    job = OverdueOrders(
        spark, output_dir or create_scratch_folder(spark, "overdue-orders")
    )
    job.start(_read_update_stream(spark, data_dir), every).awaitTermination()
    return job.read()


def stream_daily_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count cancellations and late-arriving updates by city and day."""
    job = DailyCancellations(
        spark, output_dir or create_scratch_folder(spark, "daily-cancellations")
    )
    job.start(_read_update_stream(spark, data_dir), every).awaitTermination()
    return job.read()


def stream_stockout_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Attribute incoming order cancellations in the market city to out-of-stock products."""
    bronze = bronze_tables(spark, data_dir)
    job = StockoutCancellations(
        spark, output_dir or create_scratch_folder(spark, "stockout-hits")
    )
    products = clean_products(bronze.products)
    job.start(
        _read_update_stream(spark, data_dir), bronze.order_items, products, every
    ).awaitTermination()
    return job.read()
