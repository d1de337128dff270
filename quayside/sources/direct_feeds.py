"""Parse the direct track's CSV feeds into typed rows. Unparseable values become null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StructField, TimestampNTZType

from quayside import schemas
from quayside.functions.dates import parse_timestamp
from quayside.functions.numbers import DIGITS_PATTERN, parse_number
from quayside.functions.text import null_if_empty
from quayside.sources import csv_lines

# Source feed for each table. Products and order lines are shared with the warehouse.
FEEDS = {
    "suppliers": "suppliers_slim",
    "products": "products",
    "customers": "customers_slim",
    "orders": "orders_slim",
    "order_items": "order_items",
}

# Per-column overrides of the default parser for each data type.
_COLUMN_PARSERS = {
    "supplierrating": lambda text: parse_number(text, IntegerType(), DIGITS_PATTERN),
    "launchdate": lambda text: parse_timestamp(text, "yyyy/M/d"),
    "expecteddeliverydate": lambda text: parse_timestamp(text, "M/d/yyyy"),
    "productstatus": lambda text: null_if_empty(F.trim(text)),
    "returnstatus": lambda text: null_if_empty(F.trim(text)),
    "paymentstatus": null_if_empty,
    "shippingtype": null_if_empty,
}


def _parse_field(field: StructField) -> Column:
    text = F.col(field.name)
    if field.name in _COLUMN_PARSERS:
        return _COLUMN_PARSERS[field.name](text)
    if isinstance(field.dataType, NumericType):
        return parse_number(text, field.dataType)
    if isinstance(field.dataType, TimestampNTZType):
        return parse_timestamp(text, "M/d/yyyy H:mm")
    return text


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse lines into ``path``, ``rawline``, ``malformed`` and the table's typed columns."""
    schema = schemas.DIRECT[table]
    fields = csv_lines.with_fields(lines, schema.names).fillna("", schema.names)
    return fields.withColumns({field.name: _parse_field(field) for field in schema})


def parse_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the table's feed from a source folder and parse it with ``parse_lines``."""
    path = csv_lines.locate_feed(spark, source_dir, FEEDS[table])
    return parse_lines(csv_lines.read_lines(spark, path), table)


def read_typed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read well-formed lines of a CSV file or folder as typed rows. Constraints are not checked."""
    parsed = parse_lines(csv_lines.read_lines(spark, path), table)
    return parsed.filter(~F.col("malformed")).select(*schemas.DIRECT[table].names)
