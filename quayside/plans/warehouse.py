"""Warehouse pipeline: CSV files to raw bronze tables, clean silver tables, gold views, exports."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.cleansing.silver import build_silver_tables
from quayside.concurrency import run_in_parallel
from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.functions.dates import timestamp_ntz_literal
from quayside.plans.loading import check_cleansing_losses, publish_load
from quayside.reports.gold import view_statements
from quayside.sources import warehouse_feeds
from quayside.sources.csv_export import ReportExport
from quayside.sources.tables import Tables
from quayside.storage.layers import Layer, StagedLoad


class Warehouse:
    """Medallion layers stored under one root directory.

    The catalog namespaces are ``bronze``, ``bronze_quarantine``, ``silver`` and ``gold``. An
    optional namespace ``prefix`` lets several warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.bronze, self.quarantine, self.silver, self.gold = (
            Layer(spark, prefix + name, f"{root}/{name}")
            for name in ("bronze", "bronze_quarantine", "silver", "gold")
        )

    def load_bronze(self, source_dir: str, strict: bool = False) -> None:
        """Reload the five raw tables from their CSV feeds, quarantining rejected lines."""

        def stage_feed(feed: str) -> StagedLoad:
            parsed = warehouse_feeds.parse_feed(self.spark, source_dir, feed)
            columns = schemas.BRONZE[feed].names
            return self.bronze.stage_load(
                feed, parsed, columns, warehouse_feeds.REJECT_COLUMNS
            )

        loads = run_in_parallel(self.spark, stage_feed, schemas.TABLE_NAMES)
        publish_load(loads, self.bronze, self.quarantine, strict)

    def load_silver(
        self,
        bronze: Tables | None = None,
        loaded_at: datetime | None = None,
        max_loss_percent: float | None = None,
    ) -> None:
        """Rebuild the five clean tables from the bronze layer, or from the given raw tables.

        Every row gets the same ``ingestion_time``, which defaults to the current UTC time. If
        ``max_loss_percent`` is set, the load fails when any column's parse failure rate exceeds it.
        """
        bronze = bronze or Tables(self.bronze.table)
        if max_loss_percent is not None:
            check_cleansing_losses(bronze, max_loss_percent)
        silver = build_silver_tables(bronze)
        load_ts = timestamp_ntz_literal(
            loaded_at or datetime.now(UTC).replace(tzinfo=None)
        )
        self.silver.replace(
            schemas.TABLE_NAMES,
            lambda name: silver[name].withColumn("ingestion_time", load_ts),
        )

    def publish_gold(
        self, city: str = MARKET_CITY, cutoff: date = NEW_CUSTOMER_CUTOFF
    ) -> None:
        """Define the three reports as non-materialized views that reflect every silver reload."""
        self.gold.create()
        tables = {name: self.silver.full_name(name) for name in schemas.TABLE_NAMES}
        for name, statement in view_statements(city, cutoff).items():
            self.gold.define_view(name, statement.over_catalog(tables))

    def export_gold(self, export_dir: str) -> dict[str, DataFrame]:
        """Overwrite each gold view's CSV export and return the data read back from the files."""

        def export_view(view: str) -> DataFrame:
            report = self.gold.table(view)
            csv_export = ReportExport(self.spark, export_dir, view)
            csv_export.replace(report)
            return csv_export.read(report.schema)

        return run_in_parallel(self.spark, export_view, self.gold.view_names())

    def full_refresh(
        self,
        source_dir: str,
        export_dir: str,
        city: str = MARKET_CITY,
        cutoff: date = NEW_CUSTOMER_CUTOFF,
        strict: bool = False,
        max_loss_percent: float | None = None,
    ) -> dict[str, DataFrame]:
        """Run every step from CSV ingestion to export and return the exported reports."""
        self.load_bronze(source_dir, strict)
        self.load_silver(max_loss_percent=max_loss_percent)
        self.publish_gold(city, cutoff)
        return self.export_gold(export_dir)
