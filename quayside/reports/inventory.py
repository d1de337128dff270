"""Inventory reports: average stock, days of cover and backorder allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import MARKET_CITY
from quayside.functions.numbers import ratio
from quayside.functions.terms import ships_to, stock_on_hand
from quayside.functions.text import is_label
from quayside.operators.frames import count_by
from quayside.operators.ordered import with_running_totals
from quayside.reports.order_lines import join_order_lines
from quayside.storage.scratch import materialize


def market_average_stock(
    orders: DataFrame, items: DataFrame, products: DataFrame, city: str = MARKET_CITY
) -> DataFrame:
    """Compute mean stock weighted by the city's order line counts, including negative stock."""
    demand = count_by(
        join_order_lines(items, orders.filter(ships_to(city))),
        "productid",
        name="lines",
    )
    demand_with_stock = demand.join(
        products.dropna(subset="stockquantity"), "productid"
    )
    weighted_stock_sum = F.sum(
        F.col("stockquantity").cast("decimal(10,0)") * F.col("lines")
    )
    return demand_with_stock.agg(
        ratio(weighted_stock_sum, F.sum("lines")).alias("avg_stock")
    )


def stock_cover_days(
    orders: DataFrame, items: DataFrame, products: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover from demand over the latest ``window_days``.

    Cancelled orders count as demand. Cover is null for products with no demand in the window.
    """
    max_order_date = orders.agg(F.max("orderdate")).scalar()
    recent_orders = orders.filter(F.datediff(max_order_date, "orderdate") < window_days)
    demand = (
        join_order_lines(items.filter(F.col("quantity") > 0), recent_orders)
        .groupBy("productid")
        .agg(F.sum("quantity").alias("units"))
    )
    cover_days = ratio(
        stock_on_hand().cast("bigint") * window_days, F.col("units"), 18, 1
    )
    return products.join(demand, "productid", "left").select(
        "productid",
        "supplierid",
        stock_on_hand().alias("stock_on_hand"),
        F.zeroifnull("units").alias("demand_units"),
        cover_days.alias("cover_days"),
    )


def backorder_allocation(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Allocate each product's stock to its pending and processing order lines in FIFO order.

    A line may be partially filled. Orders with a null order date are allocated last.
    """
    unfulfilled_orders = orders.filter(is_label("orderstatus", "pending", "processing"))
    line_columns = ["orderitemid", "orderid", "productid", "quantity"]
    quantity = F.col("quantity")
    lines = join_order_lines(
        items.filter(quantity > 0), unfulfilled_orders, products
    ).select(*line_columns, "orderdate", stock_on_hand().alias("stock"))
    fifo_order = [F.asc_nulls_last("orderdate"), "orderitemid"]
    lines = with_running_totals(
        materialize(lines, "queue"), ["productid"], fifo_order, {"asked": "quantity"}
    )
    shortfall = F.least(
        quantity, F.greatest(F.col("asked") - F.col("stock"), F.lit(0))
    ).cast("int")
    return lines.select(
        *line_columns,
        (quantity - shortfall).alias("allocated_units"),
        shortfall.alias("short_units")
    )
