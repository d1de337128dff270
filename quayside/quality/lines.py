"""Data quality checks for raw order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def invalid_quantity_lines(raw_items: DataFrame) -> DataFrame:
    """Return order lines with a zero or negative quantity."""
    return raw_items.filter(F.col("quantity") < 1)


def line_total_mismatches(raw_items: DataFrame) -> DataFrame:
    """Return lines whose total is not quantity times price, or is null with a positive quantity."""
    quantity = F.col("quantity")
    total = F.col("totalitemprice_ngn")
    is_mismatch = total != quantity * F.col("unitpriceatpurchase_ngn")
    return raw_items.filter(
        F.when(F.isnull(total), quantity > 0).otherwise(is_mismatch)
    )


def empty_completed_returns(raw_items: DataFrame) -> DataFrame:
    """Find completed returns that have neither a positive quantity nor a total to refund."""
    completed_returns = raw_items.filter(F.col("returnstatus") == "Completed")
    has_no_units = F.coalesce("quantity", F.lit(0)) <= 0
    return completed_returns.filter(has_no_units & F.isnull("totalitemprice_ngn"))
