"""Catalog namespaces whose tables are replaced by pointing them at a new location."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.concurrency import run_in_parallel
from quayside.operators.sql_text import quote_identifier, literal
from quayside.storage import files
from quayside.storage.snapshots import Snapshots

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTable:
    """Fully written table data that has not yet been published to the catalog."""

    location: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the staged data."""
        return spark.read.schema(self.schema).parquet(self.location)


@dataclass(frozen=True)
class StagedLoad:
    """The staged tables of accepted and rejected records from one load."""

    accepted: StagedTable
    rejected: StagedTable


class Layer:
    """A catalog namespace, such as bronze or silver, and its storage directory.

    Tables are staged before they are published, so an interrupted load leaves the previous tables
    in place and can be rerun without cleanup.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self.spark = spark
        self.namespace = namespace
        self.folder = files.qualify_path(spark, folder)

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)}"
            f" LOCATION {literal(self.folder)}"
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, qualified name of a table or view in this layer."""
        return f"{quote_identifier(self.namespace)}.{quote_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view in this layer."""
        return self.spark.table(self.full_name(name))

    def _snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.spark, f"{self.folder}/{name}")

    def stage(self, name: str, df: DataFrame) -> StagedTable:
        """Write the next version of a table without publishing it."""
        snapshots = self._snapshots(name)
        return StagedTable(snapshots.path(snapshots.write(df)), df.schema)

    def stage_load(
        self,
        name: str,
        df: DataFrame,
        accepted_cols: Sequence[str],
        rejected_cols: Sequence[str],
    ) -> StagedLoad:
        """Stage accepted rows (null ``reason``) and rejected rows as two tables in one pass.

        ``accepted_cols`` and ``rejected_cols`` list the columns that each table exposes.
        """
        snapshots = self._snapshots(name)
        outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        version = snapshots.write(
            df.withColumn("outcome", outcome), partition_by=["outcome"]
        )

        def to_table(partition_value: str, columns: Sequence[str]) -> StagedTable:
            location = f"{snapshots.path(version)}/outcome={partition_value}"
            files.make_folder(self.spark, location)
            return StagedTable(location, StructType([df.schema[c] for c in columns]))

        return StagedLoad(
            to_table("accepted", accepted_cols), to_table("rejected", rejected_cols)
        )

    def publish(self, tables: Mapping[str, StagedTable]) -> None:
        """Point each catalog table at its staged location, creating the table if needed."""
        self.create()
        run_in_parallel(
            self.spark, lambda name: self._point(name, tables[name]), tables
        )

    def _point(self, name: str, staged: StagedTable) -> None:
        catalog = self.spark.catalog
        table = self.full_name(name)
        if not catalog.tableExists(table):
            catalog.createTable(table, staged.location, "parquet", staged.schema)
        elif (
            self.spark.table(table).schema.simpleString()
            == staged.schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {literal(staged.location)}"
            )
        else:
            raise ValueError(
                f"{table} exists with other columns; migrate or drop it first."
            )
        log.info("Published %s.%s from %s", self.namespace, name, staged.location)

    def replace(
        self, names: Iterable[str], build_df: Callable[[str], DataFrame]
    ) -> None:
        """Fully refresh tables in parallel, staging all of them before publishing any."""
        self.publish(
            run_in_parallel(
                self.spark, lambda name: self.stage(name, build_df(name)), names
            )
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def view_names(self) -> list[str]:
        """List the views in this layer, excluding tables and temporary views."""
        views = self.spark.sql(
            f"SHOW VIEWS IN {quote_identifier(self.namespace)}"
        ).collect()
        return sorted(view.viewName for view in views if not view.isTemporary)
