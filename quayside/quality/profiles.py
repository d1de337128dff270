"""Table profiles and control totals for validating loads and exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from quayside.functions.numbers import sum_if
from quayside.operators.frames import (
    count_by,
    literal_frame,
    summary_rows,
    union_labelled,
)
from quayside.operators.sql_text import quote_identifier, literal


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def content_profile(rows: DataFrame) -> DataFrame:
    """Return each column's row count, null count, and total string length or numeric sum."""

    def build_profile_exprs(field: StructField) -> dict[str, str]:
        column = quote_identifier(field.name)

        def build_sum_expr(expr: str, dtype: type) -> str:
            return (
                f"coalesce(sum({expr}), 0)"
                if isinstance(field.dataType, dtype)
                else "NULL"
            )

        return {
            "column_name": literal(field.name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "total_chars": build_sum_expr(f"length({column})", StringType) + "::BIGINT",
            "total_value": build_sum_expr(column, NumericType) + "::DECIMAL(38, 4)",
        }

    return summary_rows(rows, map(build_profile_exprs, rows.schema))


def _value_counts(rows: DataFrame) -> DataFrame:
    """Return the row count and ``is_null`` flag for each column ``position`` and distinct value.

    Spark computes multiple distinct counts by expanding each full row once per column. This
    unpivots each value into a narrow row instead, with one column per data type to avoid casts.
    """
    types = list(dict.fromkeys(data_type for _, data_type in rows.dtypes))
    stack_args = []
    for position, (name, column_type) in enumerate(rows.dtypes):
        column = quote_identifier(name)
        value_exprs = (
            column if data_type == column_type else "NULL" for data_type in types
        )
        stack_args += [str(position), f"{column} IS NULL", *value_exprs]
    unpivoted = rows.selectExpr(f"stack({len(rows.columns)}, {', '.join(stack_args)})")
    unpivoted = unpivoted.withColumnsRenamed({"col0": "position", "col1": "is_null"})
    return count_by(unpivoted, *unpivoted.columns).select(
        "position", "is_null", "row_count"
    )


def cardinality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count per table and column."""
    counts = (
        union_labelled(
            "table_name", {name: _value_counts(df) for name, df in tables.items()}
        )
        .groupBy("table_name", "position")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_if(F.col("is_null"), "row_count").alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )
    columns = literal_frame(
        counts.sparkSession,
        [
            (name, *column)
            for name, df in tables.items()
            for column in enumerate(df.columns)
        ],
        "table_name string, position int, column_name string",
    )
    return (
        columns.join(counts, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0)
    )


def measure_totals(report: DataFrame) -> DataFrame:
    """Return the row count and sum for each numeric column of a report."""
    records = (
        {
            "measure": literal(measure),
            "row_count": "count(*)",
            "total": f"sum({quote_identifier(measure)})::DECIMAL(30, 2)",
        }
        for measure in numeric_columns(report)
    )
    return summary_rows(report, records)


def unpivot_metrics(report: DataFrame) -> DataFrame:
    """Unpivot a report's metrics, using its first two non-numeric columns as identifiers."""
    measures = numeric_columns(report)
    dimensions = [F.col(column) for column in report.columns if column not in measures]
    row_id, row_name, *_ = dimensions + [F.lit(None)] * 2
    metrics = report.select(
        row_id.cast("string").alias("row_id"),
        row_name.cast("string").alias("row_name"),
        *(F.col(measure).cast("decimal(20,2)") for measure in measures),
    )
    return metrics.unpivot(["row_id", "row_name"], measures, "measure", "measure_value")
