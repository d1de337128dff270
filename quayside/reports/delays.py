"""Delivery delay reports.

Statistics are computed from exact sums of whole days, so they do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import LATE_AFTER_DAYS, MAX_PLAUSIBLE_DELAY_DAYS
from quayside.functions.dates import minutes_between
from quayside.functions.numbers import (
    EXACT_INTEGER_TYPE,
    population_stddev,
    ratio,
    sum_if,
)
from quayside.functions.terms import delivery_delay
from quayside.operators.frames import Ranking, count_by
from quayside.storage.scratch import materialize

MOST_FREQUENT_FIRST = Ranking(["frequency"], ["delivery_delay"])


def with_delay(orders: DataFrame) -> DataFrame:
    """Keep orders with both delivery dates, add ``delay`` and lowercase the shipping method."""
    dated_orders = orders.filter(
        F.isnotnull("actualdeliverydate") & F.isnotnull("expecteddeliverydate")
    )
    method = F.lower("shippingmethod")
    return dated_orders.withColumns(
        {"delay": delivery_delay(), "shippingmethod": method}
    )


def _delay_stats_by_method(
    orders: DataFrame, days: Column, mean_name: str, stddev_name: str
) -> DataFrame:
    """Compute the mean and population stddev of non-null ``days`` per method, to two decimals."""
    sums = orders.groupBy("shippingmethod").agg(
        F.count(days).alias("n"),
        F.sum(days).alias("total"),
        F.sum((days.cast("bigint") * days).cast(EXACT_INTEGER_TYPE)).alias("squares"),
    )
    n, total, sum_squares = map(F.col, ("n", "total", "squares"))
    return sums.select(
        "shippingmethod",
        ratio(total, n).alias(mean_name),
        population_stddev(n, total, sum_squares)
        .cast("decimal(12,2)")
        .alias(stddev_name),
    )


def delay_histogram(orders: DataFrame) -> DataFrame:
    """Count orders by delay in days, sorted by descending frequency."""
    counts = count_by(
        with_delay(orders), F.col("delay").alias("delivery_delay"), name="frequency"
    )
    return MOST_FREQUENT_FIRST.sort(counts)


def delay_by_shipping_method(orders: DataFrame) -> DataFrame:
    """Compute the mean and population stddev of delays per shipping method, including outliers."""
    days = F.col("delay")
    return _delay_stats_by_method(
        with_delay(orders), days, "avg_delivery_delay", "stddev_delivery_delay"
    )


def trimmed_delay_by_shipping_method(
    orders: DataFrame, max_days: int = MAX_PLAUSIBLE_DELAY_DAYS
) -> DataFrame:
    """Compute per-method statistics for delays within +/- ``max_days``, or nulls if none qualify."""
    days = F.when(F.abs("delay") <= max_days, F.col("delay"))
    return _delay_stats_by_method(
        with_delay(orders), days, "avg_delay_capped", "stddev_delay_capped"
    )


def late_delivery_stages(
    orders: DataFrame, late_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Attribute late deliveries to handling or transit for each route (city and shipping method).

    All orders with a known delay are included, even outliers. Handling is the time from order to
    shipment, and transit from shipment to delivery. Mean hours per stage are reported for on-time
    and late orders, excluding ``untimed_orders``, whose dates are missing or out of sequence.

    The ``bottleneck`` is the stage where late orders exceed the on-time mean the most, if any.
    Routes with no on-time baseline fall back to the on-time mean across all routes.
    """
    stages = {
        "handling": ("orderdate", "shipdate"),
        "transit": ("shipdate", "actualdeliverydate"),
    }
    groups = {
        "on_time": F.col("delay") <= late_days,
        "late": F.col("delay") > late_days,
    }
    has_valid_dates = F.col("shipdate").between(
        F.col("orderdate"), F.col("actualdeliverydate")
    )
    route_keys = {
        "city": F.lower(F.trim("shippingcity")),
        "shippingmethod": F.trim("shippingmethod"),
    }
    routes = (
        with_delay(orders)
        .withColumns(
            route_keys
            | {stage: minutes_between(*bounds) for stage, bounds in stages.items()}
        )
        .groupBy(*route_keys)
        .agg(
            *(
                F.count_if(condition).alias(f"{group}_orders")
                for group, condition in groups.items()
            ),
            (F.count("*") - F.count_if(has_valid_dates)).alias("untimed_orders"),
            *(
                F.count_if(has_valid_dates & condition).alias(group)
                for group, condition in groups.items()
            ),
            *(
                sum_if(has_valid_dates & condition, stage).alias(f"{group}_{stage}")
                for stage in stages
                for group, condition in groups.items()
            ),
        )
    )
    routes = materialize(routes, "routes")

    def mean_hours(group: str, stage: str) -> Column:
        return ratio(F.col(f"{group}_{stage}"), F.col(group) * 60)

    def excess_hours(stage: str) -> Column:
        global_baseline = routes.agg(
            ratio(F.sum(f"on_time_{stage}"), F.sum("on_time") * 60)
        ).scalar()
        return mean_hours("late", stage) - F.coalesce(
            mean_hours("on_time", stage), global_baseline
        )

    handling_excess, transit_excess = map(F.col, stages)
    bottleneck = F.when(handling_excess > transit_excess, "handling").otherwise(
        "transit"
    )
    return routes.withColumns({stage: excess_hours(stage) for stage in stages}).select(
        *route_keys,
        *(f"{group}_orders" for group in (*groups, "untimed")),
        *(
            mean_hours(g, stage).alias(f"{g}_{stage}_hours")
            for stage in stages
            for g in groups
        ),
        F.when(F.greatest(handling_excess, transit_excess) > 0, bottleneck).alias(
            "bottleneck"
        ),
    )
