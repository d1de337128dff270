"""Checks for key uniqueness, referential integrity and schema constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.cleansing.customers import is_original_account
from quayside.operators.frames import count_by, summary_rows, union_all, union_labelled
from quayside.operators.joins import anti_join
from quayside.operators.sql_text import literal
from quayside.sources.tables import Tables

# The column expected to be unique in each raw table.
UNIQUE_COLUMNS = {
    "customers": "customerid",
    "orders": "orderid",
    "products": "productid",
    "suppliers": "contactemail",
}

# Constrained columns that are named differently in the raw tables.
_RAW_NAMES = {"unitprice_ngn": "unitprice"}


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's duplicate values with their counts. Nulls form one group."""
    counts = count_by(df, F.col(column).alias("key_value")).filter(
        F.col("row_count") > 1
    )
    return counts.select(F.lit(column).alias("column_name"), "*")


def duplicate_keys(bronze: Tables) -> DataFrame:
    """Return duplicate customer IDs, order IDs, product IDs and supplier emails."""
    findings = {
        name: find_duplicate_values(bronze[name], key)
        for name, key in UNIQUE_COLUMNS.items()
    }
    return union_labelled("table_name", findings)


def orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows with no matching parent, using SQL ``NOT IN`` null semantics.

    If any parent key is null, no rows are returned. A child with a null key is returned only if
    the parent table is empty. Spark's native ``NOT IN`` would broadcast the parent table regardless
    of size; a scalar subquery and a plain anti join give the same result without forcing that.
    Use ``anti_join`` to skip the special null handling.
    """
    has_null_parent_key = parent_df.agg(F.bool_or(F.isnull(key))).scalar()
    parent_is_empty = F.isnull(has_null_parent_key)
    candidates = child_df.filter(
        parent_is_empty | (F.isnotnull(key) & ~has_null_parent_key)
    )
    return anti_join(candidates, parent_df, key)


def orphan_rows(bronze: Tables) -> DataFrame:
    """Return raw orders without a cleaned customer and raw products without a supplier."""

    def find_orphans(
        child_df: DataFrame, id_col: str, parent_df: DataFrame, key: str
    ) -> DataFrame:
        return orphans(child_df.select(id_col, key), parent_df, key).toDF(
            "row_id", "missing_key"
        )

    customers = bronze.customers.filter(is_original_account())
    findings = {
        "orders": find_orphans(bronze.orders, "orderid", customers, "customerid"),
        "products": find_orphans(
            bronze.products, "productid", bronze.suppliers, "supplierid"
        ),
    }
    return union_labelled("table_name", findings)


def _violation_exprs(
    table: str, column: str, rule: str, count_expr: str
) -> dict[str, str]:
    return {
        "table_name": literal(table),
        "column_name": literal(column),
        "rule": literal(rule),
        "violating_rows": f"coalesce({count_expr}, 0)",
    }


def _value_violations(bronze: Tables, table: str) -> DataFrame:
    """Count violations of the table's NOT NULL and maximum length constraints."""
    df = bronze[table]
    rules = schemas.CONSTRAINTS[table]
    required = (_RAW_NAMES.get(column, column) for column in rules.required)
    null_exprs = [
        _violation_exprs(table, c, "not_null", f"count_if({c} IS NULL)")
        for c in required
    ]
    length_exprs = [
        _violation_exprs(
            table, column, "max_length", f"count_if(length({column}) > {max_length})"
        )
        for column, max_length in rules.widths.items()
        if column in df.columns
    ]
    return summary_rows(df, null_exprs + length_exprs)


def _key_violations(bronze: Tables, table: str) -> DataFrame:
    """Count violations of the table's primary key and the foreign keys that reference it.

    Counting each key value's occurrences per table covers all of these checks without a join.
    """
    key = schemas.CONSTRAINTS[table].primary_key
    children = [
        name for name, rules in schemas.CONSTRAINTS.items() if key in rules.foreign_keys
    ]
    sources = [table, *children]
    occurrences = union_all(
        bronze[source].selectExpr(
            key, *(f"{int(name == source)} AS {name}" for name in sources)
        )
        for source in sources
    )
    counts = (
        occurrences.dropna()
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in sources))
    )
    pk_exprs = _violation_exprs(
        table, key, "primary_key", f"sum({table}) FILTER (WHERE {table} > 1)"
    )
    fk_exprs = [
        _violation_exprs(
            child, key, "foreign_key", f"sum({child}) FILTER (WHERE {table} = 0)"
        )
        for child in children
    ]
    return summary_rows(counts, [pk_exprs, *fk_exprs])


def constraint_violations(bronze: Tables) -> DataFrame:
    """Count the raw rows that would violate each constraint of the direct pipeline's schema."""
    checks = (_key_violations, _value_violations)
    return union_all(
        check(bronze, table) for table in schemas.TABLE_NAMES for check in checks
    )
