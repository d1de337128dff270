"""Predict repeat purchases and estimate the effect of late deliveries on retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import (
    LATE_AFTER_DAYS,
    MARKET_CITY,
    NEW_CUSTOMER_CUTOFF,
    SCORING_START,
)
from quayside.functions.numbers import Z_95, sum_if
from quayside.functions.terms import (
    delivery_delay,
    is_cancelled,
    registered_since,
    ships_to,
)
from quayside.functions.text import normalize_text
from quayside.models.features import flag, log_scale
from quayside.models.regression import fit_logistic
from quayside.operators.frames import count_by, union_labelled
from quayside.storage.scratch import materialize


def predict_repeat_purchase(
    orders: DataFrame,
    customers: DataFrame,
    start: date = SCORING_START,
    horizon_months: int = 3,
    training_periods: int = 2,
) -> DataFrame:
    """Return each prior buyer's reorder outcome and probability for the horizon from ``start``.

    Training uses snapshots taken one or more horizons before ``start``. Features describe each
    buyer as of the snapshot date, and the label is whether they ordered in the following horizon.
    """
    order_date = F.to_date("orderdate")
    origin = F.col("origin")
    origins = [
        F.add_months(F.lit(start), -horizon_months * n)
        for n in range(training_periods + 1)
    ]
    is_prior = order_date < origin
    age_days = F.datediff(origin, order_date)
    snapshots = (
        orders.withColumn("origin", F.explode(F.array(*origins)))
        .filter(order_date < F.add_months(origin, horizon_months))
        .groupBy("customerid", "origin")
        .agg(
            F.max(flag(~is_prior)).alias("ordered_again"),
            F.count_if(is_prior).alias("orders"),
            F.count_if(is_prior & (age_days <= 90)).alias("recent_orders"),
            F.count_if(is_prior & is_cancelled()).alias("cancelled"),
            F.count_if(is_prior & (delivery_delay() > LATE_AFTER_DAYS)).alias("late"),
            F.min(F.when(is_prior, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
        )
        .filter(F.col("orders") > 0)
        .join(customers.select("customerid", "registrationdate"), "customerid", "left")
    )
    features = {
        "log_orders": log_scale("orders"),
        "log_recent_orders": log_scale("recent_orders"),
        "log_days_since_last": log_scale("days_since_last"),
        "log_days_known": log_scale(
            F.greatest("days_since_first", F.datediff(origin, "registrationdate"))
        ),
        "cancelled_share": F.col("cancelled") / F.col("orders"),
        "late_share": F.col("late") / F.col("orders"),
    }
    label = F.when(origin < F.lit(start), F.col("ordered_again"))
    examples = snapshots.withColumns({**features, "label": label})
    examples = materialize(
        examples.select("customerid", "ordered_again", "label", *features), "examples"
    )
    probability = fit_logistic(examples, list(features)).probability()
    return examples.filter(F.isnull("label")).select(
        "customerid", "ordered_again", probability.alias("probability")
    )


def _pooled_risk_difference(
    buyers: DataFrame, late_col: str, repeat_col: str, strata: Sequence[str]
) -> DataFrame:
    """Return the late minus on-time repeat rate, pooled over strata, per cohort and overall.

    This is the Mantel-Haenszel risk difference with the variance of Greenland and Robins (1985).
    A stratum missing either group has zero weight.
    """
    was_late = F.col(late_col)
    reordered = F.col(repeat_col)
    counts = buyers.groupBy("cohort", *strata).agg(
        F.count_if(was_late).alias("n1"),
        F.count_if(was_late & reordered).alias("y1"),
        F.count_if(~was_late).alias("n0"),
        F.count_if(~was_late & reordered).alias("y0"),
    )
    counts = counts.withColumn("cohort", F.explode(F.array("cohort", F.lit("All"))))
    n1, n0 = F.col("n1"), F.col("n0")
    p1 = F.try_divide("y1", n1)
    p0 = F.try_divide("y0", n0)
    weight = F.try_divide(n1, n1 + n0) * n0
    variance = F.try_divide(p1 * (1 - p1), n1) + F.try_divide(p0 * (1 - p0), n0)
    pooled = counts.groupBy("cohort").agg(
        F.sum(n1).alias("late_customers"),
        F.sum(n0).alias("on_time_customers"),
        F.try_divide(F.sum(weight * p1), F.sum(weight)).alias("late_repeat_rate"),
        F.try_divide(F.sum(weight * p0), F.sum(weight)).alias("on_time_repeat_rate"),
        F.try_divide(F.sqrt(F.sum(weight * weight * variance)), F.sum(weight)).alias(
            "std_error"
        ),
    )
    effect = F.col("late_repeat_rate") - F.col("on_time_repeat_rate")
    margin = F.col("std_error") * Z_95
    interval = {
        "effect": effect,
        "effect_low": effect - margin,
        "effect_high": effect + margin,
    }
    return pooled.withColumns(interval).drop("std_error")


def late_delivery_effect(
    orders: DataFrame,
    customers: DataFrame,
    city: str = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
    late_after_days: int = LATE_AFTER_DAYS,
    follow_up_days: int = 90,
) -> DataFrame:
    """Estimate the effect of a late delivery on the repeat purchase rate using two methods.

    'any_delivery' compares customers who ever had a late delivery with those who never did. It is
    biased, because frequent buyers have more exposure to delays, and is included for comparison.

    'first_delivery' uses only each customer's first delivery as the exposure. Both groups are
    observed for ``follow_up_days`` from the date that delivery would count as late, and are
    stratified by cohort, market, shipping method, quarter and order count up to that date.

    Extreme delays are not filtered out. Rates are fractions; ``effect_low`` and ``effect_high``
    bound a 95% confidence interval.
    """
    dated_orders = orders.dropna(subset="orderdate")
    deliveries = dated_orders.filter(~is_cancelled() & F.isnotnull(delivery_delay()))
    is_late = delivery_delay() > late_after_days
    delivery = F.struct(
        is_late.alias("first_late"),
        F.date_add(F.to_date("expecteddeliverydate"), late_after_days).alias(
            "deadline"
        ),
        ships_to(city).alias("in_market"),
        normalize_text("shippingmethod").alias("method"),
        F.trunc(F.to_date("orderdate"), "quarter").alias("quarter"),
    )
    first_deliveries = deliveries.groupBy("customerid").agg(
        F.min_by(delivery, F.struct("orderdate", "orderid")).alias("first"),
        F.bool_or(is_late).alias("ever_late"),
    )
    first_deliveries = first_deliveries.select("customerid", "ever_late", "first.*")

    daily = count_by(
        dated_orders, "customerid", F.to_date("orderdate").alias("day"), name="orders"
    )
    days_after_deadline = F.datediff("day", "deadline")
    buyers = (
        first_deliveries.join(daily, "customerid")
        .groupBy(*first_deliveries.columns)
        .agg(
            (F.sum("orders") > 1).alias("ever_repeats"),
            F.bool_or(days_after_deadline.between(1, follow_up_days)).alias(
                "comes_back"
            ),
            F.floor(F.log2(sum_if(days_after_deadline <= 0, "orders"))).alias(
                "activity"
            ),
        )
        .join(customers.select("customerid", "registrationdate"), "customerid", "left")
        .withColumn(
            "cohort", F.when(registered_since(cutoff), "New").otherwise("Existing")
        )
    )
    buyers = materialize(buyers, "buyers")

    last_order_date = orders.agg(F.max("orderdate")).scalar()
    uncensored = buyers.filter(
        F.datediff(last_order_date, "deadline") >= follow_up_days
    )
    strata = ["in_market", "method", "quarter", "activity"]
    estimates = {
        "any_delivery": _pooled_risk_difference(
            buyers, "ever_late", "ever_repeats", []
        ),
        "first_delivery": _pooled_risk_difference(
            uncensored, "first_late", "comes_back", strata
        ),
    }
    return union_labelled("comparison", estimates)
