"""Previews of cleansing results, for validating the rules before loading silver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.cleansing.orders import (
    LABEL_COLUMNS,
    TIMESTAMP_COLUMNS,
    order_rules,
    parse_mixed_timestamp,
)
from quayside.cleansing.silver import COLUMN_RULES, ROW_FILTERS
from quayside.cleansing.suppliers import supplier_rules
from quayside.functions.numbers import sum_if
from quayside.operators.frames import count_by, literal_frame, union_labelled
from quayside.quality.values import date_format_tests, find_invalid_values
from quayside.sources.tables import Tables


def preview_cleansing(
    df: DataFrame, rules: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Return each column's distinct raw values and cleaned values as strings, with row counts.

    Values are aggregated first, so each rule runs once per distinct value and must reference only
    its own column.
    """
    previews = {
        column: count_by(df, column).select(
            F.col(column).cast("string").alias("raw_value"),
            rules[column].cast("string").alias("clean_value"),
            "row_count",
        )
        for column in columns
    }
    return union_labelled("column_name", previews)


def order_label_preview(raw_orders: DataFrame) -> DataFrame:
    """Return each raw status, shipping method and payment label with its normalized value."""
    return preview_cleansing(raw_orders, order_rules(), LABEL_COLUMNS)


def amount_rating_phone_preview(
    raw_orders: DataFrame, raw_suppliers: DataFrame
) -> DataFrame:
    """Every raw order total, supplier rating and supplier phone beside its cleaned form."""
    totals = preview_cleansing(raw_orders, order_rules(), ["totalamount_ngn"])
    suppliers = preview_cleansing(
        raw_suppliers, supplier_rules(), ["supplierrating", "phone"]
    )
    return totals.unionByName(suppliers)


def order_timestamp_preview(raw_orders: DataFrame) -> DataFrame:
    """Return each non-standard order, ship or delivery timestamp with its parsed value."""
    tests = date_format_tests()["orders"]
    invalid = find_invalid_values(raw_orders, {c: tests[c] for c in TIMESTAMP_COLUMNS})
    return count_by(invalid, *invalid.columns).select(
        *invalid.columns,
        parse_mixed_timestamp("raw_value").alias("parsed_value"),
        "row_count",
    )


def _count_null_changes(df: DataFrame, table: str) -> DataFrame:
    """Count rows by column and by the ``kept``, ``was_null`` and ``is_null`` flags.

    Rows are aggregated by null pattern before unpivoting, so each rule runs once per row.
    """
    rules = {c: rule for c, rule in COLUMN_RULES[table]().items() if c in df.columns}
    kept = ROW_FILTERS[table]() if table in ROW_FILTERS else F.lit(True)
    flags = df.withColumns(
        {"kept": kept, **{f"clean_{c}": rule for c, rule in rules.items()}}
    )
    flags = flags.selectExpr(
        "kept", *(f"{c} IS NULL AS {c}" for c in flags.columns if c != "kept")
    )
    stack_args = ", ".join(
        f"'{c}', {c}, {'clean_' if c in rules else ''}{c}" for c in df.columns
    )
    stack_expr = (
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, was_null, is_null)"
    )
    return count_by(flags, *flags.columns).selectExpr("kept", "row_count", stack_expr)


def cleansing_losses(bronze: Tables) -> DataFrame:
    """Count the values that cleansing fills with a default or sets to null, per raw column."""
    changes = {
        name: _count_null_changes(bronze[name], name) for name in schemas.TABLE_NAMES
    }
    changes = union_labelled("table_name", changes)
    all_columns = literal_frame(
        changes.sparkSession,
        [
            (name, column)
            for name in schemas.TABLE_NAMES
            for column in bronze[name].columns
        ],
        "table_name string, column_name string",
    )
    kept, was_null, is_null = map(F.col, ("kept", "was_null", "is_null"))
    measures = {
        "kept_rows": kept,
        "dropped_rows": ~kept,
        "raw_nulls": kept & was_null,
        "filled_values": kept & was_null & ~is_null,
        "lost_values": kept & is_null & ~was_null,
        "clean_nulls": kept & is_null,
    }
    return (
        changes.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(*all_columns.columns)
        .agg(
            *(
                sum_if(condition, "row_count").alias(name)
                for name, condition in measures.items()
            )
        )
    )
