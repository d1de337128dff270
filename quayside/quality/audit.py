"""Audit job that runs the full suite of data quality checks on the raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.concurrency import run_with_dependencies
from quayside.operators.frames import count_by, summary_rows, union_all, union_labelled
from quayside.operators.sql_text import literal
from quayside.quality import keys, lines, products, values
from quayside.sources.tables import Tables
from quayside.storage.scratch import materialize
from quayside.storage.snapshots import replace_table


@dataclass(frozen=True)
class QualityCheck:
    """A data quality check and the tables it covers.

    ``findings`` takes the raw tables. If ``column_tests`` is set, it takes the check's flagged
    values instead, which are collected for all such checks in a single scan per table.
    """

    findings: Callable[[Tables], DataFrame] | Callable[[DataFrame], DataFrame]
    tables: tuple[str, ...]
    column_tests: Callable[[], Mapping[str, values.Tests]] | None = None


CHECKS = {
    "duplicate_keys": QualityCheck(keys.duplicate_keys, tuple(keys.UNIQUE_COLUMNS)),
    "padded_values": QualityCheck(
        lambda flagged: count_by(flagged, "table_name", "column_name", "raw_value"),
        tuple(values.PADDING_COLUMNS),
        values.padding_tests,
    ),
    "orphan_rows": QualityCheck(keys.orphan_rows, ("orders", "products")),
    "date_format_violations": QualityCheck(
        lambda flagged: flagged.select(
            "table_name", "row_id", "column_name", "raw_value"
        ),
        ("orders", "products"),
        values.date_format_tests,
    ),
    "negative_price_products": QualityCheck(
        lambda bronze: products.negative_price_products(bronze.products), ("products",)
    ),
    "invalid_quantity_lines": QualityCheck(
        lambda bronze: lines.invalid_quantity_lines(bronze.order_items),
        ("order_items",),
    ),
    "line_total_mismatches": QualityCheck(
        lambda bronze: lines.line_total_mismatches(bronze.order_items), ("order_items",)
    ),
}

_FLAGGING = "flagging"


def flagged_values(bronze: Tables) -> DataFrame:
    """Return the values flagged by column tests, marking the ``first`` one per row and check."""
    tests = {
        name: check.column_tests()
        for name, check in CHECKS.items()
        if check.column_tests
    }

    def flag_table_values(table: str) -> DataFrame:
        flagged_columns, stack_args = {}, []
        for check, by_table in tests.items():
            previous = ["NULL"]
            for column, condition in by_table.get(table, {}).items():
                alias = f"{check}_{column}"
                is_first = f"coalesce({', '.join(previous)}) IS NULL"
                flagged_columns[alias] = F.when(condition, F.col(column))
                stack_args += [literal(check), literal(column), alias, is_first]
                previous.append(alias)
        stack_expr = f"stack({len(flagged_columns)}, {', '.join(stack_args)})"
        return (
            bronze[table]
            .withColumns(flagged_columns)
            .selectExpr(
                f"{schemas.CONSTRAINTS[table].primary_key} AS row_id",
                f"{stack_expr} AS (check_name, column_name, raw_value, first)",
            )
            .dropna(subset="raw_value")
        )

    tables = dict.fromkeys(table for by_table in tests.values() for table in by_table)
    return union_labelled(
        "table_name", {table: flag_table_values(table) for table in tables}
    )


def _count_checked_rows(bronze: Tables) -> DataFrame:
    """Return each table's row count for every check that covers it, without reading any columns."""

    def count_rows(table: str) -> DataFrame:
        records = (
            {
                "check_name": literal(name),
                "checked_rows": "count(*)",
                "offending_rows": "0",
            }
            for name, check in CHECKS.items()
            if table in check.tables
        )
        return summary_rows(bronze[table], records)

    return union_labelled(
        "table_name", {table: count_rows(table) for table in schemas.TABLE_NAMES}
    )


def _count_failed_rows(findings: DataFrame, check_name: str) -> DataFrame:
    """Return the table name and failed row count for each finding."""

    def get_column_or_default(column: str, default: str | int) -> Column:
        return F.col(column) if column in findings.columns else F.lit(default)

    return findings.select(
        F.lit(check_name).alias("check_name"),
        get_column_or_default("table_name", CHECKS[check_name].tables[0]).alias(
            "table_name"
        ),
        F.lit(0).alias("checked_rows"),
        get_column_or_default("row_count", 1).alias("offending_rows"),
    )


def audit(spark: SparkSession, bronze: Tables, findings_dir: str) -> DataFrame:
    """Write each check's findings under its name and return a summary per check and table."""

    def run_task(name: str, get_result: Callable[[str], DataFrame]) -> DataFrame:
        if name == _FLAGGING:
            return materialize(flagged_values(bronze), "flagged-values")
        check = CHECKS[name]
        output_path = f"{findings_dir}/{name}"
        if not check.column_tests:
            return _count_failed_rows(
                replace_table(check.findings(bronze), output_path), name
            )
        flagged = get_result(_FLAGGING).filter(F.col("check_name") == name)
        replace_table(check.findings(flagged), output_path)
        return _count_failed_rows(flagged.filter("first"), name)

    results = run_with_dependencies(spark, run_task, [_FLAGGING, *CHECKS])
    return (
        union_all([_count_checked_rows(bronze), *(results[name] for name in CHECKS)])
        .groupBy("check_name", "table_name")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("checked_rows", "offending_rows")
            )
        )
        .withColumn("passed", F.col("offending_rows") == 0)
    )
