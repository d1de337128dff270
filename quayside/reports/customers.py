"""Reports on fulfillment issues and retention among new customers.

A guest account can hold a large share of all orders, causing data skew. To avoid sorting its orders
in a single task, they are pre-aggregated or joined in a way that adaptive query execution can split.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import LATE_AFTER_DAYS, MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import percent, two_proportion_z_score
from quayside.functions.terms import (
    delivery_delay,
    is_cancelled,
    registered_since,
    ships_to,
)
from quayside.functions.text import is_label
from quayside.operators.frames import count_by

# Inclusive upper bound in days for each delay bucket; LONGEST_DELAY_BUCKET is unbounded.
DELAY_BUCKETS = {"On time / Early": 0, "0-3 days late": 3, "4-7 days late": 7}
LONGEST_DELAY_BUCKET = "8+ days late"


def new_customer_orders(
    orders: DataFrame, customers: DataFrame, city: str, cutoff: date
) -> DataFrame:
    """Return the city's orders from customers who registered on or after ``cutoff``."""
    new_customers = customers.filter(registered_since(cutoff))
    return orders.filter(ships_to(city)).join(new_customers, "customerid", "left_semi")


def new_customer_count(
    customers: DataFrame, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Count customers in all cities who registered on or after ``cutoff``."""
    return count_by(
        customers.filter(registered_since(cutoff)), name="customer_acquired_2024"
    )


def new_customer_cancel_rate(
    orders: DataFrame,
    customers: DataFrame,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Compute the percentage of new customers' orders in the city that were cancelled."""
    rate = percent(F.count_if(is_cancelled()), F.count("*"))
    return new_customer_orders(orders, customers, city, cutoff).agg(
        rate.alias("cancellation_rate")
    )


def delay_buckets(
    orders: DataFrame,
    customers: DataFrame,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Count new customers' orders in the city by delay bucket and order status."""
    delay = delivery_delay()
    bucket = F.coalesce(
        *(
            F.when(delay <= upper_bound, label)
            for label, upper_bound in DELAY_BUCKETS.items()
        ),
        F.lit(LONGEST_DELAY_BUCKET),
    )
    return count_by(
        new_customer_orders(orders.filter(F.isnotnull(delay)), customers, city, cutoff),
        bucket.alias("delay_bucket"),
        F.lower("orderstatus").alias("orderstatus"),
        name="total_orders",
    )


def repeat_rate_by_delay(
    orders: DataFrame,
    customers: DataFrame,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
    late_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Compute the repeat purchase rate in the city for new customers with and without a delay.

    Delays are taken from delivered or shipped orders to any city. Customers without such an order
    are excluded. This comparison is descriptive; see ``models.retention`` for the effect of a delay.
    """
    delay = F.when(is_label("orderstatus", "delivered", "shipped"), delivery_delay())
    customer_stats = (
        orders.groupBy("customerid")
        .agg(
            F.count_if(ships_to(city)).alias("market_orders"),
            F.max(delay).alias("worst_delay"),
        )
        .filter((F.col("market_orders") > 0) & F.isnotnull("worst_delay"))
    )
    return (
        customer_stats.join(
            customers.filter(registered_since(cutoff)), "customerid", "left_semi"
        )
        .groupBy((F.col("worst_delay") > late_days).cast("int").alias("had_delay"))
        .agg(
            F.count("*").alias("total_customers"),
            F.count_if(F.col("market_orders") > 1).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_purchase_rate", percent("repeat_customers", "total_customers")
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the percentage of each registration-month cohort that orders in each month."""
    cohorts = customers.select(
        "customerid", truncate_to_month("registrationdate").alias("cohort_month")
    )
    activity = orders.select(
        "customerid", truncate_to_month("orderdate").alias("order_month")
    ).distinct()
    active_counts = count_by(
        activity.join(cohorts, "customerid").filter(
            F.col("order_month") >= F.col("cohort_month")
        ),
        "cohort_month",
        "order_month",
        name="active_customers",
    )
    cohort_sizes = count_by(cohorts, "cohort_month", name="cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since"),
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_percent"),
    )


def _cohort_gap(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date,
    flag_name: str,
    condition: Column,
) -> DataFrame:
    """Count total and flagged orders per city and cohort, with a z-score for the rate difference."""
    is_new_expr = F.coalesce(registered_since(cutoff), F.lit(False))
    order_flags = orders.select(
        "customerid", F.lower("shippingcity").alias("city"), condition.alias(flag_name)
    )
    is_new = F.col("is_new")
    is_flagged = F.col(flag_name)
    counts = (
        order_flags.join(
            customers.select("customerid", is_new_expr.alias("is_new")), "customerid"
        )
        .groupBy("city")
        .agg(
            F.count_if(is_new).alias("new_orders"),
            F.count_if(is_new & is_flagged).alias(f"new_{flag_name}"),
            F.count_if(~is_new).alias("existing_orders"),
            F.count_if(~is_new & is_flagged).alias(f"existing_{flag_name}"),
        )
    )
    count_columns = map(
        F.col,
        (f"new_{flag_name}", "new_orders", f"existing_{flag_name}", "existing_orders"),
    )
    return counts.withColumn("z_score", two_proportion_z_score(*count_columns))


def cohort_cancel_gap(
    orders: DataFrame, customers: DataFrame, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> DataFrame:
    """Run a two-proportion z-test of new vs. existing customers' cancellation rates per city."""
    return _cohort_gap(orders, customers, cutoff, "cancelled", is_cancelled())


def cohort_late_gap(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
    late_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Run the cohort z-test for delays over ``late_days``, on orders with both delivery dates."""
    dated_orders = orders.filter(F.isnotnull(delivery_delay()))
    return _cohort_gap(
        dated_orders, customers, cutoff, "late", delivery_delay() > late_days
    )
