"""Repeat purchase rates and time to second order, by first-order outcome."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import LATE_AFTER_DAYS, NEW_CUSTOMER_CUTOFF
from quayside.functions.numbers import percent
from quayside.functions.terms import delivery_delay, is_cancelled, registered_since

_GROUP = ("cohort", "first_outcome")


def first_orders(
    orders: DataFrame, customers: DataFrame, cutoff: date, late_days: int
) -> DataFrame:
    """Return one row per known customer with a dated order, describing their first order.

    ``days_to_second`` is null if there is no second order. ``days_watched`` is the follow-up time up
    to the latest order in the table. Orders are aggregated by day before sorting, so each window
    partition has at most one row per calendar day, even for heavily skewed accounts.
    """
    outcome = (
        F.when(is_cancelled(), "cancelled")
        .when(delivery_delay() > late_days, "late")
        .when(delivery_delay() <= late_days, "on_time")
        .otherwise("unknown")
    )
    daily_orders = (
        orders.dropna(subset="orderdate")
        .groupBy("customerid", F.to_date("orderdate").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.min_by(outcome, F.struct("orderdate", "orderid")).alias("first_outcome"),
        )
    )
    customer_window = Window.partitionBy("customerid").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(customer_window), "day")
    first_order_days = daily_orders.withColumns(
        {
            "is_first": F.row_number().over(customer_window) == 1,
            "days_to_second": F.when(F.col("orders") > 1, 0).otherwise(days_to_next),
        }
    ).filter("is_first")

    max_order_date = orders.agg(F.max("orderdate")).scalar()
    return first_order_days.join(customers, "customerid").select(
        F.when(registered_since(cutoff), "New").otherwise("Existing").alias("cohort"),
        "first_outcome",
        "days_to_second",
        F.datediff(max_order_date, "day").alias("days_watched"),
    )


def first_order_repeat_rate(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
    late_days: int = LATE_AFTER_DAYS,
    within_days: int = 90,
) -> DataFrame:
    """Compute the repeat purchase rate within ``within_days`` per cohort and first-order outcome.

    Customers whose first order is less than ``within_days`` old are excluded because their
    follow-up period is incomplete.
    """
    is_repeat = F.col("days_to_second") <= within_days
    return (
        first_orders(orders, customers, cutoff, late_days)
        .filter(F.col("days_watched") >= within_days)
        .groupBy(*_GROUP)
        .agg(
            F.count("*").alias("total_customers"),
            F.count_if(is_repeat).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", percent("repeat_customers", "total_customers"))
    )


def second_order_curve(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
    late_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Estimate the cumulative share of repeat customers by day, per cohort and first-order outcome.

    A fixed follow-up period excludes the newest customers, who are the population of interest. This
    Kaplan-Meier estimate instead includes every customer until they reorder or are censored. There
    is one row per day offset with a second order. ``waiting_customers`` is the number at risk: those
    still under observation and without a second order at the start of that day.
    """
    repeat_count = F.count("days_to_second")
    event_table = (
        first_orders(orders, customers, cutoff, late_days)
        .groupBy(
            *_GROUP,
            F.coalesce("days_to_second", "days_watched").alias("days_after_first")
        )
        .agg(F.count("*").alias("leaving"), repeat_count.alias("repeat_customers"))
    )
    cumulative_window = Window.partitionBy(*_GROUP).orderBy("days_after_first")
    at_risk_window = Window.partitionBy(*_GROUP).orderBy(F.desc("days_after_first"))
    conditional_survival = 1 - F.col("repeat_customers") / F.col("waiting_customers")
    return (
        event_table.withColumn(
            "waiting_customers", F.sum("leaving").over(at_risk_window)
        )
        .filter(F.col("repeat_customers") > 0)
        .select(*_GROUP, "days_after_first", "waiting_customers", "repeat_customers")
        .withColumn(
            "repeat_share", 1 - F.product(conditional_survival).over(cumulative_window)
        )
    )
