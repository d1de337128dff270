"""Warehouse reports that compare markets and metric definitions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.products import product_rules
from quayside.cleansing.silver import build_silver_tables
from quayside.defaults import LATE_AFTER_DAYS, NEW_CUSTOMER_CUTOFF
from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import percent
from quayside.functions.terms import delivery_delay, is_out_of_stock, is_returned
from quayside.functions.text import normalize_text
from quayside.operators.frames import count_by, union_labelled
from quayside.reports.gold import with_lateness
from quayside.sources.tables import Tables


def order_line_fact(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the order line fact table with the order and product dimensions used by dashboards."""
    line_columns = (
        "orderitemid orderid productid quantity totalitemprice_ngn returnstatus".split()
    )
    order_columns = ["customerid", "shippingcity", "orderstatus", "paymentstatus"]
    product_columns = ["supplierid", "productstatus", "stockhealth"]
    time_columns = {
        "order_month": truncate_to_month("orderdate"),
        "delay_days": delivery_delay(),
    }
    return (
        items.select(*line_columns)
        .join(products.select("productid", *product_columns), "productid")
        .join(
            orders.withColumns(time_columns).select(
                "orderid", *order_columns, *time_columns
            ),
            "orderid",
        )
        .select(*line_columns, *order_columns, *product_columns, *time_columns)
    )


def regional_fulfillment_rollup(
    orders: DataFrame, late_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute cancellation and late delivery rates per city, per state and overall.

    Orders are pre-aggregated by city, so the rollup expands only city totals into the three levels.
    """
    counts = {
        "total_orders": F.count("*"),
        "cancelled_orders": F.count_if(F.col("orderstatus") == "CANCELLED"),
        "dated_orders": F.count("delay"),
        "late_orders": F.count_if(F.col("delay") > late_days),
    }
    city_totals = (
        orders.withColumn("delay", delivery_delay())
        .groupBy(
            normalize_text("shippingstate").alias("state"),
            normalize_text("shippingcity").alias("city"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    level = F.when(F.grouping("state") == 1, "all").when(
        F.grouping("city") == 1, "state"
    )
    return (
        city_totals.rollup("state", "city")
        .agg(
            level.otherwise("city").alias("level"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select(
            "level",
            "state",
            "city",
            *counts,
            percent("cancelled_orders", "total_orders").alias("cancel_rate"),
            percent("late_orders", "dated_orders").alias("late_rate"),
        )
    )


def track_definition_gap(
    bronze: Tables, cutoff: date = NEW_CUSTOMER_CUTOFF, late_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Cross-tabulate the two tracks' new customer, out-of-stock, late and returned flags."""

    def select_flags(
        df: DataFrame, warehouse_flag: Column, direct_flag: Column
    ) -> DataFrame:
        flags = df.select(
            warehouse_flag.alias("warehouse_flag"), direct_flag.alias("direct_flag")
        )
        return flags.fillna(False)

    silver = build_silver_tables(bronze)
    registration_date = F.col("registrationdate")
    products = bronze.products.select(
        product_rules()["productstatus"].alias("reconciled"),
        F.trim("productstatus").alias("productstatus"),
    )
    items = bronze.order_items.select(
        F.col("returnstatus").alias("as_sent"),
        F.trim("returnstatus").alias("returnstatus"),
    )
    flags_by_topic = {
        "new_customer": select_flags(
            silver.customers, registration_date > cutoff, registration_date >= cutoff
        ),
        "out_of_stock": select_flags(
            products, F.col("reconciled") == "OUTOFSTOCK", is_out_of_stock()
        ),
        "late_order": select_flags(
            with_lateness(silver.orders),
            F.col("is_late"),
            F.col("delay_days") > late_days,
        ),
        "returned_line": select_flags(
            items, F.col("as_sent") == "Completed", is_returned()
        ),
    }
    flags = union_labelled("topic", flags_by_topic)
    return count_by(flags, *flags.columns)
