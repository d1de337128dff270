"""Order volume and backlog by city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import MARKET_CITY
from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import percent, sum_if
from quayside.functions.terms import is_cancelled, ships_to


def market_order_totals(orders: DataFrame, city: str = MARKET_CITY) -> DataFrame:
    """Count the city's total and cancelled orders."""
    return orders.filter(ships_to(city)).agg(
        F.count("*").alias("totalorders"),
        F.count_if(is_cancelled()).alias("cancelledorders"),
    )


def monthly_market_growth(orders: DataFrame) -> DataFrame:
    """Compute orders, buyers, revenue, cancellation rate and order growth per city and month.

    Revenue excludes cancelled orders. Growth is null if the previous month had no orders.
    """
    monthly_metrics = (
        orders.dropna(subset="orderdate")
        .groupBy(
            F.lower("shippingcity").alias("city"),
            truncate_to_month("orderdate").alias("order_month"),
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customerid").alias("buyers"),
            sum_if(~is_cancelled(), "totalamount_ngn")
            .cast("decimal(25,4)")
            .alias("revenue_ngn"),
            percent(F.count_if(is_cancelled()), F.count("*")).alias("cancel_rate"),
        )
    )
    month_index = F.year("order_month") * 12 + F.month("order_month")
    prev_month_window = (
        Window.partitionBy("city").orderBy(month_index).rangeBetween(-1, -1)
    )
    growth = percent(F.col("total_orders") - F.col("before"), "before", precision=18)
    return monthly_metrics.withColumn(
        "before", F.sum("total_orders").over(prev_month_window)
    ).select(*monthly_metrics.columns, growth.alias("growth_percent"))


def daily_open_backlog(orders: DataFrame) -> DataFrame:
    """Count open orders, and how many of them are overdue, per city and day.

    An order is open from its order date through the day before delivery, or through the latest
    order date in the table. Only state changes are aggregated, and a running sum per city fills in
    the days between them, so an order left open for years costs no more than any other.
    """
    end_date_exclusive = orders.agg(
        F.date_add(F.to_date(F.max("orderdate")), 1)
    ).scalar()
    intervals = orders.filter(F.isnotnull("orderdate") & ~is_cancelled()).select(
        F.lower("shippingcity").alias("city"),
        F.to_date("orderdate").alias("opened"),
        F.least(F.to_date("actualdeliverydate"), end_date_exclusive).alias("closed"),
        F.date_add(F.to_date("expecteddeliverydate"), 1).alias("missed"),
    )

    def build_event(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("opens"),
            overdue_delta.alias("overdue"),
        )

    open_date, close_date, overdue_date = map(F.col, ("opened", "closed", "missed"))
    overdue_flag = F.when(overdue_date < close_date, 1).otherwise(0)
    events = F.array(
        build_event(open_date, 1, F.lit(0)),
        build_event(
            F.least(F.greatest(open_date, overdue_date), close_date), 0, overdue_flag
        ),
        build_event(close_date, -1, -overdue_flag),
    )
    daily_deltas = (
        intervals.filter(open_date < close_date)
        .select("city", F.inline(events))
        .groupBy("city", "day")
        .agg(F.sum("opens").alias("opens"), F.sum("overdue").alias("overdue"))
    )

    city_window = Window.partitionBy("city").orderBy("day")
    running_totals = daily_deltas.select(
        "city",
        "day",
        F.date_sub(F.lead("day").over(city_window), 1).alias("until"),
        F.sum("opens").over(city_window).alias("open_orders"),
        F.sum("overdue").over(city_window).alias("overdue_orders"),
    )
    return running_totals.filter(F.col("open_orders") > 0).select(
        "city",
        F.explode(F.sequence("day", "until")).alias("backlog_date"),
        "open_orders",
        "overdue_orders",
    )
