"""Value-level checks for padding, spelling and date formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.cleansing.orders import TIMESTAMP_COLUMNS
from quayside.functions.text import normalize_text, fullmatch, is_padded
from quayside.operators.frames import count_by, union_labelled
from quayside.sources.tables import Tables

# Free-text columns where leading or trailing spaces create variants of the same value.
PADDING_COLUMNS = {
    "customers": ["address"],
    "orders": ["shippingmethod", "paymentmethod", "shippingstate", "paymentstatus"],
    "suppliers": ["region"],
    "products": ["category"],
}

STANDARD_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
STANDARD_TIMESTAMP_PATTERN = rf"{STANDARD_DATE_PATTERN} \d\d:\d\d:\d\d"

Tests = Mapping[str, Column]


def find_invalid_values(
    df: DataFrame, checks: Tests, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``id_columns``, ``column_name`` and ``raw_value`` for each flagged non-null value."""
    flagged = df.select(
        *id_columns, *(F.when(check, F.col(c)).alias(c) for c, check in checks.items())
    )
    values = flagged.unpivot(list(id_columns), list(checks), "column_name", "raw_value")
    return values.dropna(subset="raw_value")


def padding_tests() -> dict[str, Tests]:
    """Return predicates that flag padded values, keyed by table and column."""
    return {
        name: {column: is_padded(column) for column in columns}
        for name, columns in PADDING_COLUMNS.items()
    }


def date_format_tests() -> dict[str, Tests]:
    """Return predicates that flag non-standard date formats, keyed by table and column."""
    return {
        "orders": {
            **{
                column: ~fullmatch(column, STANDARD_TIMESTAMP_PATTERN)
                for column in TIMESTAMP_COLUMNS
            },
            "expecteddeliverydate": ~fullmatch(
                "expecteddeliverydate", STANDARD_DATE_PATTERN
            ),
        },
        "products": {"launchdate": F.rlike("launchdate", F.lit(r"\A\d\d/\d\d/\d{4}"))},
    }


def padded_values(bronze: Tables) -> DataFrame:
    """Count occurrences of each raw address or label with leading or trailing spaces."""
    findings = {
        name: find_invalid_values(bronze[name], checks)
        for name, checks in padding_tests().items()
    }
    padded = union_labelled("table_name", findings)
    return count_by(padded, *padded.columns)


def date_format_violations(bronze: Tables) -> DataFrame:
    """Return each raw order or launch date in a non-standard format, with its row ID."""

    def find_violations(name: str, checks: Tests) -> DataFrame:
        df = bronze[name].withColumnRenamed(
            schemas.CONSTRAINTS[name].primary_key, "row_id"
        )
        return find_invalid_values(df, checks, ["row_id"])

    findings = {
        name: find_violations(name, checks)
        for name, checks in date_format_tests().items()
    }
    return union_labelled("table_name", findings)


def count_values(df: DataFrame, column: str, normalize: bool = False) -> DataFrame:
    """Return value counts for a column, optionally ignoring case and surrounding spaces."""
    value = normalize_text(column) if normalize else F.col(column)
    counts = count_by(df, value.alias("domain_value"))
    return counts.select(F.lit(column).alias("column_name"), "*")


def value_domains(bronze: Tables) -> DataFrame:
    """Return the distinct values of the segment and status columns with their frequencies."""
    domains = {
        "customers": count_values(bronze.customers, "customersegment", normalize=True),
        "orders": count_values(bronze.orders, "orderstatus", normalize=True),
        "products": count_values(bronze.products, "productstatus"),
        "order_items": count_values(bronze.order_items, "returnstatus"),
    }
    return union_labelled("table_name", domains)
