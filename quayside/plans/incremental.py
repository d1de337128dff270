"""Keep the silver orders and the supplier report current from batches of changed orders."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cleansing.orders import clean_orders
from quayside.concurrency import run_in_parallel
from quayside.defaults import MARKET_CITY
from quayside.functions.dates import timestamp_ntz_literal
from quayside.reports import supplier_counts
from quayside.schemas import BRONZE, ORDER_UPDATES, UPDATE_SEQUENCE
from quayside.sources.tables import Tables
from quayside.storage.keyed_tables import KeyedTable
from quayside.storage.scratch import temporary_table
from quayside.storage.snapshots import Snapshots


def split_by_export_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an update log into ``num_batches`` batches that cover equal export time intervals."""
    min_time, max_time = updates.agg(F.min("exportedat"), F.max("exportedat")).first()
    if min_time is None:
        return []
    interval = (max_time - min_time) // num_batches + timedelta(microseconds=1)
    bounds = [
        timestamp_ntz_literal(min_time + interval * i) for i in range(num_batches + 1)
    ]
    exported_at = F.col("exportedat")
    return [
        updates.filter((exported_at >= start) & (exported_at < end))
        for start, end in pairwise(bounds)
    ]


class CurrentOrders:
    """The silver orders table, maintained by upserts instead of full reloads.

    An update replaces all rows of its order unless a newer one has been applied, so batches are
    idempotent and may arrive out of order. Updates without an order id are quarantined. An instance
    that serves a single report can be limited to the ``columns`` that the report reads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] | None = None
    ):
        self._columns = (*(columns or BRONZE["orders"].names), "updateid", "changedat")
        self.table = KeyedTable(spark, f"{folder}/orders", ["orderid"], UPDATE_SEQUENCE)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["updateid"], ["exportedat"]
        )

    def initialize(self, orders: DataFrame) -> None:
        """Store the cleaned starting rows, unless the table exists already."""
        null_sequence_cols = {
            c: F.lit(None).cast(ORDER_UPDATES[c].dataType) for c in UPDATE_SEQUENCE
        }
        self.table.initialize(
            orders.withColumns(null_sequence_cols).select(*self._columns)
        )

    def apply(self, raw_updates: DataFrame) -> None:
        """Clean and upsert one batch."""
        cleaned = clean_orders(raw_updates.filter(F.isnotnull("orderid"))).select(
            *self._columns
        )
        batches = {
            self.table: cleaned,
            self.quarantine: raw_updates.filter(F.isnull("orderid")),
        }
        run_in_parallel(
            self.table.spark, lambda table: table.upsert(batches[table]), batches
        )

    def read(self) -> DataFrame:
        """Return the orders, each with the id and time of its latest applied update, if any."""
        return self.table.read()


class SupplierReport:
    """A stored supplier report that follows ``CurrentOrders``.

    Each copy of the report is stored under the version of the orders that it reflects. A refresh
    compares the partitions rewritten since then, and joins the orders that now count differently to
    their own partitions of the line counts. One that was stopped is made up for by the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: CurrentOrders,
        silver: Tables,
        city: str = MARKET_CITY,
    ):
        self._copies = Snapshots(spark, folder)
        self._orders = orders.table
        self._lines = KeyedTable(
            spark, f"{folder}/line_counts", ["orderid", "supplierid"]
        )
        self._silver, self._city = silver, city

    def refresh(self) -> None:
        """Refresh the report; the first call builds the line counts and processes all orders."""
        report_version = self._copies.latest()
        orders_version = self._orders.version()
        if report_version == orders_version:
            return
        if report_version is None:
            line_counts = supplier_counts.line_counts(self._silver)
            self._lines.initialize(
                line_counts, self._orders.layout(), self._silver.order_items
            )
            after = self._orders.read(orders_version)
            report, before = None, after.limit(0)
        else:
            report = self._copies.read(report_version)
            before, after = self._orders.difference(report_version, orders_version)
        deltas = supplier_counts.compute_order_count_deltas(before, after, self._city)
        with temporary_table(deltas, "order-changes") as staged_deltas:
            updated_report = supplier_counts.apply_report_deltas(
                report, self._lines.near(staged_deltas), staged_deltas
            )
            self._copies.write(updated_report, orders_version)
        self._copies.expire(before=report_version or 0)

    def read(self) -> DataFrame:
        """Return the report as of the last refresh."""
        return self._copies.read()
