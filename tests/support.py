"""Helpers for building small test tables and collecting results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from quayside import schemas
from quayside.sources.tables import Tables

_STRING_PARSERS = {
    DecimalType: Decimal,
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
}


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts.

    Missing fields are null. Dates, timestamps and decimals may be given as strings.
    """
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]

    def build_column(field):
        parser = _STRING_PARSERS.get(type(field.dataType))
        values = [record.get(field.name) for record in records]
        return [parser(str(v)) if parser and v is not None else v for v in values]

    return pa.table(
        {field.name: build_column(field) for field in schema}, to_arrow_schema(schema)
    )


def make_df(spark, schema, records):
    """Build a DataFrame via ``make_arrow_table``. The schema may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def bronze(spark, **records):
    """Build bronze tables from the given rows. Unspecified tables are empty."""
    return Tables(
        lambda name: make_df(spark, schemas.BRONZE[name], records.get(name, []))
    )


def direct(spark, **records):
    """Build direct-track tables from the given rows. Unspecified tables are empty."""
    return Tables(
        lambda name: make_df(spark, schemas.DIRECT[name], records.get(name, []))
    )


def rows(df, *columns):
    """Collect rows as tuples in result order, optionally selecting ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(result, *columns):
    """Return the rows of a DataFrame or list as a Counter for order-insensitive comparison.

    Floats are rounded to absorb floating-point error.
    """
    records = result if isinstance(result, list) else rows(result, *columns)
    return Counter(
        tuple(round(v, 8) if isinstance(v, float) else v for v in row)
        for row in records
    )


def run_duckdb_query(data_dir, statement):
    """Query the Parquet files in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.toString()


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
