"""Cleansing rules for raw order items."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clamp_quantity(quantity: Column) -> Column:
    """Clamp negative quantities to 0, preserving nulls."""
    return F.when(F.isnotnull(quantity), F.greatest(quantity, F.lit(0)))


def reconcile_line_total(quantity: Column, price: Column, total: Column) -> Column:
    """Replace a null or mismatched total with quantity times price, rounded to two decimals.

    This uses the raw, unclamped quantity, so a negative quantity produces a negative total.
    """
    computed_total = quantity * price
    correction = F.when(
        ~F.equal_null(computed_total, total), F.round(computed_total, 2)
    )
    return F.coalesce(correction, total).cast("decimal(28,4)")


@cache
def order_item_rules() -> dict[str, Column]:
    """Return the order item cleansing expressions, keyed by output column."""
    quantity = F.col("quantity")
    price = F.col("unitpriceatpurchase_ngn")
    return {
        "quantity": clamp_quantity(quantity),
        "unitpriceatpurchase_ngn": price.cast("decimal(18,2)"),
        "totalitemprice_ngn": reconcile_line_total(
            quantity, price, F.col("totalitemprice_ngn")
        ),
        "returnstatus": F.coalesce("returnstatus", F.lit("Unknown")),
    }


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Clamp quantities, round prices and recompute incorrect or null totals."""
    return raw.withColumns(order_item_rules())
