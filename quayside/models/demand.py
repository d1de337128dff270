"""Forecast weekly demand per product for inventory replenishment."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_if, sum_or_zero
from quayside.storage.scratch import materialize

FORECAST_START = date(2024, 9, 30)

# Candidate smoothing half-lives for the backtest, in weeks.
HALF_LIVES = (2, 4, 8, 16)

# Shop-wide demand is far less noisy than per-product demand, so it uses the shortest half-life.
_SHOP_HALF_LIFE = min(HALF_LIVES)

# Weights and levels are fixed-point numbers, so that sums do not depend on task order.
_FIXED_POINT_SCALE = 1_000_000


def _smoothed_level(origin: int, half_life: int) -> Column:
    """Aggregate exponentially weighted weekly units before week ``origin``, in fixed point."""
    decay = 0.5 ** (1 / half_life)
    age_discount = F.exp((origin - 1 - F.col("week")) * math.log(decay))
    weight = F.floor(age_discount * ((1 - decay) * _FIXED_POINT_SCALE))
    return sum_or_zero(F.when(F.col("week") < origin, F.col("units") * weight))


def _backtest(demand: DataFrame, horizon: int) -> tuple[int, float]:
    """Return the best half-life on the latest observed weeks and its level-to-units scale."""
    totals = demand.agg(
        F.min("first_week").alias("first_week"),
        F.sum("latest").alias("latest"),
        *(
            F.sum(f"{at}_{n}").alias(f"{at}_{n}")
            for at in ("then", "now")
            for n in HALF_LIVES
        ),
    ).first()
    if totals["first_week"] is None:
        return _SHOP_HALF_LIFE, 0.0

    def sum_absolute_errors(half_life: int) -> Column:
        share = F.col(f"then_{half_life}") / max(totals[f"then_{half_life}"], 1)
        return F.sum(
            F.floor(F.abs(share * totals["latest"] - F.col("latest")) * 1000 / horizon)
        )

    errors = demand.agg(*map(sum_absolute_errors, HALF_LIVES)).first()
    _, best_half_life = min(zip(errors, HALF_LIVES, strict=True))
    # Bias correction: with a short history, the weights of the observed weeks sum to less than 1.
    observed_weight = 1 - 0.5 ** (-totals["first_week"] / _SHOP_HALF_LIFE)
    shop_units = totals[f"now_{_SHOP_HALF_LIFE}"] / observed_weight / _FIXED_POINT_SCALE
    return best_half_life, shop_units / max(totals[f"now_{best_half_life}"], 1)


def weekly_demand_forecast(
    orders: DataFrame,
    order_items: DataFrame,
    start: date = FORECAST_START,
    horizon: int = 4,
) -> DataFrame:
    """Return weekly forecast and actual units from ``start`` for each product with prior demand.

    Weekly demand per product is mostly noise, so the forecast is top-down: the shop's recent weekly
    units are allocated by each product's smoothed share. The smoothing half-life is selected by
    backtesting on the last ``horizon`` weeks before ``start``.
    """
    week = F.col("week")
    dated_orders = orders.withColumn(
        "week", F.floor(F.datediff("orderdate", F.lit(start)) / 7)
    )
    demand = (
        order_items.filter(F.col("quantity") > 0)
        .join(dated_orders.filter(week < horizon), "orderid")
        .groupBy("productid", "week")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("productid")
        .agg(
            F.min("week").alias("first_week"),
            sum_if(week.between(-horizon, -1), "units").alias("latest"),
            F.array(*(sum_if(week == step, "units") for step in range(horizon))).alias(
                "actuals"
            ),
            *(_smoothed_level(-horizon, n).alias(f"then_{n}") for n in HALF_LIVES),
            *(_smoothed_level(0, n).alias(f"now_{n}") for n in HALF_LIVES),
        )
    )
    demand = materialize(demand.filter(F.col("first_week") < 0), "demand")
    half_life, scale_factor = _backtest(demand, horizon)
    return demand.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "productid",
        F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
        "actual_units",
        (F.col(f"now_{half_life}") * scale_factor).alias("forecast_units"),
    )
