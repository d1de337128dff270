"""Estimate the delivery delay attributable to each supplier, shipping method and city."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import MAX_PLAUSIBLE_DELAY_DAYS
from quayside.functions.terms import delivery_delay
from quayside.operators import linear_system
from quayside.reports.order_lines import join_order_lines
from quayside.storage.scratch import materialize


def _effect_id(factor: Column, level: Column | str) -> Column:
    return F.concat(factor, F.lit(":"), level)


def supplier_delay_effects(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    max_days: int = MAX_PLAUSIBLE_DELAY_DAYS,
) -> DataFrame:
    """Return each factor level's order line count and effect in days, relative to the mean delay.

    A supplier's raw average is confounded by its shipping routes, so all three factors are fitted
    jointly by ridge regression with a penalty of 1. The fit needs only the line count and total
    delay per combination of levels, so the order lines are scanned once.
    """
    factors = {
        "supplier": F.col("supplierid"),
        "method": F.lower("shippingmethod"),
        "city": F.lower("shippingcity"),
    }
    delivered = orders.withColumn("delay", delivery_delay()).filter(
        F.abs("delay") <= max_days
    )
    group_stats = (
        join_order_lines(order_items, delivered, products)
        .groupBy(*(level.alias(factor) for factor, level in factors.items()))
        .agg(F.count("*").alias("lines"), F.sum("delay").alias("delay"))
    )
    group_stats = materialize(group_stats, "cells")

    mean_delay = group_stats.agg(F.sum("delay") / F.sum("lines")).scalar()
    levels = (
        group_stats.unpivot(["lines", "delay"], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(F.sum("lines").alias("line_count"), F.sum("delay").alias("delay"))
        .withColumns(
            {
                "id": _effect_id(F.col("factor"), "level"),
                "diagonal": F.col("line_count") + 1,
                "target": F.col("delay") - F.col("line_count") * mean_delay,
            }
        )
    )
    levels = materialize(levels, "levels")

    ids = [_effect_id(F.lit(factor), factor) for factor in factors]
    level_pairs = [
        F.struct(a.alias("id"), b.alias("other")) for a, b in permutations(ids, 2)
    ]
    cooccurrences = (
        group_stats.select("lines", F.inline(F.array(*level_pairs)))
        .groupBy("id", "other")
        .agg(F.sum("lines").alias("weight"))
    )
    # The penalty keeps every eigenvalue at 1 or more, so the residual bounds each effect's error.
    effects = linear_system.solve(levels, cooccurrences)
    return levels.join(effects, "id").select(
        "factor", "level", "line_count", F.col("solution").alias("effect_days")
    )
