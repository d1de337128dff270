"""Joins of the direct track's order lines to their orders and products.

Both joins sit directly between shuffles, regardless of downstream aggregation, so adaptive query
execution (AQE) can split partitions skewed by a hot order or product key. AQE also broadcasts a
side that it measures as small at runtime; no broadcast is forced.
"""

from pyspark.sql import DataFrame

from quayside.functions.terms import is_cancelled, is_out_of_stock, ships_to
from quayside.operators.joins import reset_partitioning


def join_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Inner join order lines to orders and, optionally, to products, keeping all columns."""
    lines = items.join(orders, "orderid")
    if products is None:
        return reset_partitioning(lines, "orderid")
    return reset_partitioning(lines.join(products, "productid"), "productid")


def stockout_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame, city: str | None
) -> DataFrame:
    """Return the city's cancelled order lines for out-of-stock products.

    Pass ``city=None`` to include all cities. There is no stock history, so this is the closest
    available proxy for "cancelled due to a stockout".
    """
    cancelled_orders = orders.filter(
        is_cancelled() if city is None else is_cancelled() & ships_to(city)
    )
    return join_order_lines(items, cancelled_orders, products.filter(is_out_of_stock()))
