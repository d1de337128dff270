"""The three idempotent data fixes applied by the direct pipeline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.frames import union_labelled
from quayside.sources.tables import Tables

# Maps lowercase category variants to their canonical names.
CATEGORY_NAMES = {
    "local crafts": "Local Crafts",
    "health & beauty": "Health & Beauty",
    "automotive parts (old)": "Automotive Parts",
}


def backfill_line_total() -> Column:
    """Fill null line totals with quantity times price, unless the result overflows.

    Existing totals are left unchanged, even if incorrect.
    """
    computed_total = F.col("quantity") * F.col("unitpriceatpurchase_ngn")
    return F.coalesce("totalitemprice_ngn", computed_total.try_cast("decimal(10,2)"))


def default_supplier_rating() -> Column:
    """Fill null supplier ratings with 0."""
    return F.coalesce("supplierrating", F.lit(0))


def standardize_category() -> Column:
    """Trim the category and map it to its canonical name, if one is defined."""
    name_map = F.create_map(
        *(F.lit(text) for pair in CATEGORY_NAMES.items() for text in pair)
    )
    category = F.trim("category")
    return F.coalesce(F.try_element_at(name_map, F.lower(category)), category)


# Maps each table to the column to fix and the function that builds its replacement expression.
FIXES = {
    "order_items": ("totalitemprice_ngn", backfill_line_total),
    "suppliers": ("supplierrating", default_supplier_rating),
    "products": ("category", standardize_category),
}

FIX_NOTE_COLUMN = "fix_note"
FIX_NOTE_SCHEMA = (
    f"{FIX_NOTE_COLUMN} struct<row_id: string, old_value: string, new_value: string>"
)


def apply_fix(table: str, df: DataFrame, condition: Column) -> DataFrame:
    """Apply the table's fix where ``condition`` holds, recording changes in ``FIX_NOTE_COLUMN``."""
    column, fix_fn = FIXES[table]
    old = F.col(column)
    new = F.when(condition, fix_fn()).otherwise(F.col(column))
    note = F.struct(
        F.col(schemas.CONSTRAINTS[table].primary_key).alias("row_id"),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
    )
    return df.withColumns(
        {column: new, FIX_NOTE_COLUMN: F.when(~F.equal_null(old, new), note)}
    )


def fixed_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the three tables in ``FIXES`` with their fixes applied."""
    return {
        table: apply_fix(table, tables[table], F.lit(True)).drop(FIX_NOTE_COLUMN)
        for table in FIXES
    }


def build_change_log(annotated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build a change log from the fix notes added by ``apply_fix``.

    Each row holds the table name, primary key, column name, and old and new values as strings.
    """

    def extract_changes(table: str) -> DataFrame:
        notes = (
            annotated_dfs[table]
            .filter(F.isnotnull(FIX_NOTE_COLUMN))
            .select(f"{FIX_NOTE_COLUMN}.*")
        )
        column_name = F.lit(FIXES[table][0]).alias("column_name")
        return notes.select("row_id", column_name, "old_value", "new_value")

    return union_labelled(
        "table_name", {table: extract_changes(table) for table in annotated_dfs}
    )


def fix_log(tables: Tables) -> DataFrame:
    """Return a log of every value the fixes would change in the given tables."""
    return build_change_log(
        {table: apply_fix(table, tables[table], F.lit(True)) for table in FIXES}
    )
