"""The direct pipeline: load CSVs into constrained tables, apply three fixes, build twelve reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.cleansing import fixes
from quayside.concurrency import run_with_dependencies
from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.operators.frames import union_labelled
from quayside.plans.constraints import enforce_constraints
from quayside.plans.loading import publish_load
from quayside.reports import customers, delays, inventory, markets, stockouts, suppliers
from quayside.sources import direct_feeds
from quayside.sources.tables import Tables
from quayside.storage.layers import Layer, StagedLoad

FIX_LOG = "fix_log"

# Tables are unordered, so each of these reports is a sorted view over the table <name>_rows.
SORTED_REPORTS = {
    "out_of_stock_products": stockouts.MOST_STOCK_FIRST,
    "stockout_cancellations": stockouts.MOST_CANCELLED_FIRST,
    "delay_histogram": delays.MOST_FREQUENT_FIRST,
    "supplier_scorecard": suppliers.MOST_STOCKOUTS_FIRST,
}


def get_report_builders(
    tables: Tables, city: str = MARKET_CITY, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> dict[str, Callable[[], DataFrame]]:
    """Return the builder functions for the twelve reports of a full run, keyed by report name."""
    market_args = (tables.orders, tables.order_items, tables.products, city)
    new_customer_args = (tables.orders, tables.customers, city, cutoff)
    builders = (
        partial(suppliers.supplier_scorecard, tables, city, cutoff),
        partial(stockouts.stockout_cancellations, *market_args),
        partial(stockouts.out_of_stock_products, tables.products),
        partial(inventory.market_average_stock, *market_args),
        partial(markets.market_order_totals, tables.orders, city),
        partial(customers.new_customer_count, tables.customers, cutoff),
        partial(customers.new_customer_cancel_rate, *new_customer_args),
        partial(customers.delay_buckets, *new_customer_args),
        partial(customers.repeat_rate_by_delay, *new_customer_args),
        partial(delays.delay_histogram, tables.orders),
        partial(delays.delay_by_shipping_method, tables.orders),
        partial(delays.trimmed_delay_by_shipping_method, tables.orders),
    )
    return {builder.func.__name__: builder for builder in builders}


class DirectTrack:
    """Manage the direct pipeline's tables under one root directory.

    Tables are registered in the catalog namespaces ``direct``, ``direct_quarantine`` and
    ``direct_reports``, each with the optional ``prefix`` prepended.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.tables, self.quarantine, self.reports = (
            Layer(spark, prefix + name, f"{root}/{name}")
            for name in ("direct", "direct_quarantine", "direct_reports")
        )

    def load(
        self, source_dir: str, strict: bool = False, with_fixes: bool = False
    ) -> None:
        """Reload the five tables, quarantining lines that violate a constraint.

        Parent tables are loaded first, so rejections cascade to child rows. ``with_fixes`` applies
        the fixes during the load and logs their changes, so no table is written twice or is ever
        visible without them.
        """
        enabled_fixes = fixes.FIXES if with_fixes else {}

        def stage_table(name: str, get_load: Callable[[str], StagedLoad]) -> StagedLoad:
            parents = Tables(lambda parent: get_load(parent).accepted.read(self.spark))
            parsed = direct_feeds.parse_feed(self.spark, source_dir, name)
            validated = enforce_constraints(parsed, schemas.CONSTRAINTS[name], parents)
            fixed = (
                fixes.apply_fix(name, validated, F.isnull("reason"))
                if name in enabled_fixes
                else validated
            )
            return self.tables.stage_load(
                name, fixed, schemas.DIRECT[name].names, validated.columns
            )

        loads = run_with_dependencies(self.spark, stage_table, schemas.TABLE_NAMES)
        publish_load(loads, self.tables, self.quarantine, strict)
        if enabled_fixes:
            reader = self.spark.read.schema(fixes.FIX_NOTE_SCHEMA)
            fix_notes = {
                name: reader.parquet(loads[name].accepted.location)
                for name in enabled_fixes
            }
            self.tables.replace([FIX_LOG], lambda _: fixes.build_change_log(fix_notes))

    def load_outcomes(self) -> DataFrame:
        """Count the last load's lines by table and outcome ('loaded' or the rejection reason)."""

        def get_outcomes(name: str) -> DataFrame:
            rejected = self.quarantine.table(name).select("reason", "line_count")
            loaded = self.tables.table(name).select(F.lit("loaded"), F.lit(1))
            return rejected.union(loaded).toDF("outcome", "line_count")

        outcomes = union_labelled(
            "table_name", {name: get_outcomes(name) for name in schemas.TABLE_NAMES}
        )
        return outcomes.groupBy("table_name", "outcome").agg(
            F.sum("line_count").alias("line_count")
        )

    def apply_fixes(self, source: Tables | None = None) -> DataFrame:
        """Fix and write the ``source`` tables (default: the loaded ones); return the change log."""
        source = source or Tables(self.tables.table)
        outputs = {FIX_LOG: fixes.fix_log(source), **fixes.fixed_tables(source)}
        self.tables.replace(outputs, lambda name: outputs[name])
        return self.tables.table(FIX_LOG)

    def deliver_reports(
        self, city: str = MARKET_CITY, cutoff: date = NEW_CUSTOMER_CUTOFF
    ) -> None:
        """Build and write the twelve reports from the current tables."""
        report_builders = get_report_builders(Tables(self.tables.table), city, cutoff)
        table_builders = {
            f"{n}_rows" if n in SORTED_REPORTS else n: builder
            for n, builder in report_builders.items()
        }
        self.reports.replace(table_builders, lambda name: table_builders[name]())
        for name, ranking in SORTED_REPORTS.items():
            table_name = self.reports.full_name(f"{name}_rows")
            self.reports.define_view(
                name, f"SELECT * FROM {table_name} {ranking.sql()}"
            )

    def full_run(
        self,
        source_dir: str,
        city: str = MARKET_CITY,
        cutoff: date = NEW_CUSTOMER_CUTOFF,
        strict: bool = False,
    ) -> None:
        """Run the pipeline end to end, from the CSV feeds to the stored reports."""
        self.load(source_dir, strict, with_fixes=True)
        self.deliver_reports(city, cutoff)
