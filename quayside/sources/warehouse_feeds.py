"""Parse the warehouse's CSV feeds into raw rows. Text is kept verbatim; only numbers are cast."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StructField

from quayside import schemas
from quayside.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from quayside.operators.frames import any_of, union_all
from quayside.sources import csv_lines

REJECT_COLUMNS = ("feed", "filename", "rawline", "reason")


def _parse_numeric_field(field: StructField) -> Column:
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegerType) else DECIMAL_PATTERN
    )
    return parse_number(F.col(field.name), field.dataType, pattern)


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each line into the feed's bronze columns, with a reject ``reason`` if it is invalid.

    The reason is 'malformed' for an empty line, invalid quoting or a wrong field count, and
    'bad_number' for a numeric field that is neither null nor a number that fits its column type.
    """
    schema = schemas.BRONZE[feed]
    numbers = {
        f.name: _parse_numeric_field(f)
        for f in schema
        if isinstance(f.dataType, NumericType)
    }
    has_bad_number = any_of(
        F.isnotnull(name) & F.isnull(value) for name, value in numbers.items()
    )
    reason = F.when(F.col("malformed"), "malformed").when(has_bad_number, "bad_number")
    fields = csv_lines.with_fields(lines, schema.names)
    typed = fields.withColumns({**numbers, "feed": F.lit(feed), "reason": reason})
    return csv_lines.with_reject_origin(typed).select(*schema.names, *REJECT_COLUMNS)


def filter_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as bronze rows."""
    return parsed.filter(F.isnull("reason")).drop(*REJECT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their feed, filename and reason."""
    return parsed.filter(F.isnotnull("reason")).select(*REJECT_COLUMNS)


def parse_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read one feed from a source folder and parse it with ``parse_lines``."""
    path = csv_lines.locate_feed(spark, source_dir, feed)
    return parse_lines(csv_lines.read_lines(spark, path), feed)


def read_raw_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the valid rows of a CSV file or folder using the feed's bronze schema."""
    return filter_accepted_rows(parse_lines(csv_lines.read_lines(spark, path), feed))


def get_rejected_lines(get_lines: Callable[[str], DataFrame]) -> DataFrame:
    """Return the rejected lines of all five warehouse feeds, reading each with ``get_lines``."""
    parsed = (parse_lines(get_lines(feed), feed) for feed in schemas.TABLE_NAMES)
    return union_all(map(rejected_lines, parsed))
