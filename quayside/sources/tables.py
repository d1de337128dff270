"""Readers for the shop's Parquet tables in a data folder."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import schemas


class Tables:
    """The five shop tables of one layer or track, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @property
    def suppliers(self) -> DataFrame:
        return self["suppliers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table with an explicit schema, which avoids scanning Parquet footers to infer one."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def bronze_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the warehouse's raw tables, in which any column may contain nulls or duplicates."""
    return Tables(
        lambda name: read_table(spark, data_dir, f"bronze_{name}", schemas.BRONZE[name])
    )


def direct_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the direct track's typed tables, which have unique primary keys."""
    return Tables(
        lambda name: read_table(spark, data_dir, f"direct_{name}", schemas.DIRECT[name])
    )


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order change log."""
    return read_table(spark, data_dir, "order_updates", schemas.ORDER_UPDATES)
