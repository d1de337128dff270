"""Jobs that run on a data directory. Each writes its tables and returns them or control totals.

Without an ``output_dir``, jobs write to a scratch directory. Catalog namespaces are prefixed with a
hash of the output path, so a rerun overwrites its own tables and never those that dashboards read.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.cleansing.silver import build_silver_tables
from quayside.operators.frames import union_labelled
from quayside.plans import history
from quayside.plans.direct import DirectTrack
from quayside.plans.incremental import (
    CurrentOrders,
    SupplierReport,
    split_by_export_time,
)
from quayside.plans.warehouse import Warehouse
from quayside.quality import profiles
from quayside.reports import supplier_counts
from quayside.schemas import TABLE_NAMES
from quayside.sources.archive import restore_to_scratch
from quayside.sources.direct_feeds import FEEDS
from quayside.sources.tables import bronze_tables, direct_tables, order_updates
from quayside.storage.layers import Layer
from quayside.storage.scratch import create_scratch_folder
from quayside.storage.snapshots import replace_table


def _namespace_prefix(root: str) -> str:
    return f"run_{hashlib.sha256(root.encode()).hexdigest()[:12]}_"


def _create_warehouse(
    spark: SparkSession, output_dir: str | None
) -> tuple[Warehouse, str]:
    """Create a warehouse and return it with its export directory."""
    root = output_dir or create_scratch_folder(spark, "warehouse")
    return Warehouse(spark, root, _namespace_prefix(root)), f"{root}/exports"


def _create_direct_pipeline(spark: SparkSession, output_dir: str | None) -> DirectTrack:
    root = output_dir or create_scratch_folder(spark, "direct")
    return DirectTrack(spark, root, _namespace_prefix(root))


def _profile_tables(
    layer: Layer,
    names: Iterable[str],
    label_col: str,
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_labelled(
        label_col, {name: profile_fn(layer.table(name)) for name in names}
    )


def _read_exported_metrics(exports: Mapping[str, DataFrame]) -> DataFrame:
    metrics = {
        view: profiles.unpivot_metrics(report) for view, report in exports.items()
    }
    return union_labelled("view_name", metrics)


def load_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five raw tables from their CSV feeds and return control totals per column."""
    warehouse, _ = _create_warehouse(spark, output_dir)
    warehouse.load_bronze(restore_to_scratch(spark, data_dir, TABLE_NAMES))
    return _profile_tables(
        warehouse.bronze, TABLE_NAMES, "table_name", profiles.content_profile
    )


def load_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five cleaned tables and return null and distinct counts per column."""
    warehouse, _ = _create_warehouse(spark, output_dir)
    warehouse.load_silver(bronze_tables(spark, data_dir))
    silver_tables = {name: warehouse.silver.table(name) for name in TABLE_NAMES}
    return profiles.cardinality_profile(silver_tables)


def publish_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three gold views over silver and return the total of each metric."""
    warehouse, _ = _create_warehouse(spark, output_dir)
    warehouse.load_silver(bronze_tables(spark, data_dir))
    warehouse.publish_gold()
    views = warehouse.gold.view_names()
    return _profile_tables(warehouse.gold, views, "view_name", profiles.measure_totals)


def export_gold_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every gold view as CSV and return the exported data, one row per metric value."""
    warehouse, export_dir = _create_warehouse(spark, output_dir)
    warehouse.load_silver(bronze_tables(spark, data_dir))
    warehouse.publish_gold()
    return _read_exported_metrics(warehouse.export_gold(export_dir))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the warehouse pipeline end to end and return its exports, one row per metric value."""
    warehouse, export_dir = _create_warehouse(spark, output_dir)
    source_dir = restore_to_scratch(spark, data_dir, TABLE_NAMES)
    return _read_exported_metrics(warehouse.full_refresh(source_dir, export_dir))


def load_direct_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five constrained tables and return line counts by feed and load outcome."""
    pipeline = _create_direct_pipeline(spark, output_dir)
    pipeline.load(restore_to_scratch(spark, data_dir, FEEDS.values()))
    return pipeline.load_outcomes()


def apply_direct_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix line totals, ratings and categories, write the tables and return the change log."""
    return _create_direct_pipeline(spark, output_dir).apply_fixes(
        direct_tables(spark, data_dir)
    )


def direct_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the direct pipeline from CSV feeds to twelve reports; return the supplier scorecard."""
    pipeline = _create_direct_pipeline(spark, output_dir)
    pipeline.full_run(restore_to_scratch(spark, data_dir, FEEDS.values()))
    return pipeline.reports.table("supplier_scorecard")


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the update log into the silver orders, batch by batch, and return the final table."""
    orders = CurrentOrders(spark, output_dir or create_scratch_folder(spark, "orders"))
    orders.initialize(build_silver_tables(bronze_tables(spark, data_dir)).orders)
    for batch in split_by_export_time(order_updates(spark, data_dir), batches):
        orders.apply(batch)
        orders.table.expire()
    return orders.read()


def incremental_supplier_fulfillment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Keep the stored supplier report current through batches of updates and return it."""
    output_dir = output_dir or create_scratch_folder(spark, "supplier-report")
    silver = build_silver_tables(bronze_tables(spark, data_dir))
    orders = CurrentOrders(spark, output_dir, supplier_counts.ORDER_COLUMNS)
    report = SupplierReport(spark, f"{output_dir}/supplier_fulfillment", orders, silver)
    orders.initialize(silver.orders)
    report.refresh()
    for batch in split_by_export_time(order_updates(spark, data_dir), batches):
        orders.apply(batch)
        report.refresh()
        orders.table.expire()
    return report.read()


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's status history with validity periods, to help identify bottlenecks."""
    status_history = history.order_status_history(order_updates(spark, data_dir))
    output_dir = output_dir or create_scratch_folder(spark, "history")
    return replace_table(status_history, f"{output_dir}/order_status_history")


def status_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time orders spend in each status, broken down by next status."""
    return history.status_waiting_times(order_updates(spark, data_dir))
