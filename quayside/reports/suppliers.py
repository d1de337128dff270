"""Reports that attribute availability and quality problems to suppliers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.fixes import standardize_category
from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.functions.numbers import percent, sum_if
from quayside.functions.terms import (
    is_cancelled,
    is_out_of_stock,
    is_returned,
    was_delivered,
)
from quayside.functions.text import is_label
from quayside.operators.frames import Ranking
from quayside.operators.joins import join_aggregate
from quayside.operators.ranking import with_rank
from quayside.reports.customers import new_customer_orders
from quayside.reports.order_lines import join_order_lines
from quayside.sources.tables import Tables
from quayside.storage.scratch import materialize

MOST_STOCKOUTS_FIRST = Ranking(
    ["cancelledduetostockout", "productsoutofstock"], ["supplierid"]
)


def supplier_scorecard(
    tables: Tables, city: str = MARKET_CITY, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Summarize availability, cancellations and returns per supplier for new customers in the city.

    ``productssupplied`` counts products; all other metrics count order lines. In this report, an
    order is delayed if it arrived any time after the start of the expected delivery day.
    """
    delayed = F.col("actualdeliverydate") > F.col("expecteddeliverydate")
    orders = new_customer_orders(tables.orders, tables.customers, city, cutoff).select(
        "orderid", is_cancelled().alias("cancelled"), delayed.alias("delayed")
    )
    per_product = (
        join_order_lines(tables.order_items, orders)
        .groupBy("productid")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("cancelled").alias("cancels"),
            F.count_if(F.col("cancelled") & F.col("delayed")).alias("delayed_cancels"),
            F.count_if(is_label("returnstatus", "approved")).alias("approved"),
            F.count_if(is_label("returnstatus", "completed")).alias("completed"),
        )
    )
    per_supplier = (
        per_product.join(tables.products, "productid")
        .groupBy("supplierid")
        .agg(
            F.count("*").alias("productssupplied"),
            sum_if(is_out_of_stock(), "lines").alias("productsoutofstock"),
            sum_if(F.col("stockquantity") < 0, "lines").alias("negativestockcases"),
            F.sum("cancels").alias("cancelledorders"),
            sum_if(is_out_of_stock(), "cancels").alias("cancelledduetostockout"),
            F.sum("delayed_cancels").alias("cancelledduetodelay"),
            (F.sum("approved") + F.sum("completed")).alias("totalreturns"),
            F.sum("approved").alias("approvedreturns"),
            F.sum("completed").alias("completedreturns"),
        )
    )
    return (
        tables.suppliers.select("supplierid", "suppliername")
        .join(per_supplier, "supplierid")
        .transform(MOST_STOCKOUTS_FIRST.sort)
    )


def supplier_return_ranking(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank suppliers by return rate within each category, alongside the category's overall rate.

    The category rate helps distinguish poor supplier quality from a category with frequent returns.
    """
    per_product = (
        join_order_lines(items, orders.filter(was_delivered()))
        .groupBy("productid")
        .agg(
            F.count("*").alias("delivered"), F.count_if(is_returned()).alias("returned")
        )
    )
    rates = (
        per_product.join(products, "productid")
        .groupBy(F.lower(standardize_category()).alias("category"), "supplierid")
        .agg(
            F.sum("delivered").alias("delivered_lines"),
            F.sum("returned").alias("returned_lines"),
        )
        .withColumn("return_rate", percent("returned_lines", "delivered_lines"))
    )
    rates = materialize(rates, "return-rates")
    category_rates = rates.groupBy("category").agg(
        percent(F.sum("returned_lines"), F.sum("delivered_lines")).alias(
            "category_return_rate"
        )
    )
    ranked = with_rank(rates, "category", "return_rate", "return_rank")
    return join_aggregate(ranked, category_rates, "category").select(
        *rates.columns, "category_return_rate", "return_rank"
    )
