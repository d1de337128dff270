"""Outlier thresholds for delivery delays, computed by sigma clipping.

Orders are scanned once to build a delay histogram per shipping method. Clipping then iterates on
that histogram, whose size is bounded by the date range regardless of order count. All comparisons
use integer arithmetic, so an order exactly on the threshold is never dropped by a rounding error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import (
    EXACT_INTEGER_TYPE,
    population_stddev,
    scaled_variance,
)
from quayside.operators.frames import count_by
from quayside.reports.delays import with_delay

_MOMENTS = ("n", "total", "squares")


def _build_histograms(orders: DataFrame) -> DataFrame:
    """Return an ``all_orders`` count and a ``bins`` array of (delay, orders) per shipping method."""
    counts = count_by(with_delay(orders), "shippingmethod", "delay", name="orders")
    return counts.groupBy("shippingmethod").agg(
        F.sum("orders").alias("all_orders"),
        F.collect_list(F.struct("delay", "orders")).alias("bins"),
    )


def _compute_moments(
    bins: Column | str, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Compute the count (``n``), sum (``total``) and sum of squares (``squares``) of order delays."""

    def add_bin(acc: Column, delay_bin: Column) -> Column:
        order_count = delay_bin["orders"].cast(EXACT_INTEGER_TYPE)
        delay = delay_bin["delay"]
        return F.struct(
            (acc["n"] + order_count).alias("n"),
            (acc["total"] + order_count * delay).alias("total"),
            (acc["squares"] + order_count * delay * delay).alias("squares"),
        )

    zero = F.struct(
        *(F.lit(0).cast(EXACT_INTEGER_TYPE).alias(name) for name in _MOMENTS)
    )
    return F.aggregate(bins, zero, add_bin, finish)


def _filter_inliers(bins: Column, sigmas: int) -> Column:
    """Keep the bins within ``sigmas`` standard deviations of the histogram's mean, inclusive."""

    def filter_bins(moments: Column) -> Column:
        n, total, sum_squares = (moments[name] for name in _MOMENTS)

        def is_inlier(delay_bin: Column) -> Column:
            scaled_deviation = n * delay_bin["delay"] - total
            return (
                scaled_deviation * scaled_deviation
                <= scaled_variance(n, total, sum_squares) * sigmas**2
            )

        return F.filter(bins, is_inlier)

    return _compute_moments(bins, filter_bins)


def _sigma_clip(bins: Column, sigmas: int) -> Column:
    """Clip to convergence, returning the ``kept`` bins and how many ``rounds`` removed outliers."""

    def build_state(inliers: Column, iterations: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"),
            iterations.alias("rounds"),
            converged.alias("settled"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        inliers = _filter_inliers(state["kept"], sigmas)
        converged = F.size(inliers) == F.size(state["kept"])
        next_state = build_state(
            inliers, state["rounds"] + F.when(converged, 0).otherwise(1), converged
        )
        return F.when(state["settled"], state).otherwise(next_state)

    # Each iteration before convergence drops at least one bin, so one iteration per bin is enough.
    return F.aggregate(bins, build_state(bins, F.lit(0), F.lit(False)), clip_once)


def delay_outlier_clipping(orders: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute sigma-clipped delay statistics per shipping method, for use as outlier thresholds.

    Orders more than ``sigmas`` standard deviations from the mean are removed iteratively until no
    outliers remain. ``rounds`` is the number of iterations that removed orders.
    """
    clipped = _build_histograms(orders).withColumn(
        "clipped", _sigma_clip(F.col("bins"), sigmas)
    )
    n, total, sum_squares = (F.col(f"moments.{name}") for name in _MOMENTS)
    return clipped.withColumn("moments", _compute_moments("clipped.kept")).select(
        "shippingmethod",
        n.cast("bigint").alias("kept_orders"),
        (F.col("all_orders") - n).cast("bigint").alias("dropped_orders"),
        "clipped.rounds",
        F.array_min("clipped.kept.delay").alias("min_delay"),
        F.array_max("clipped.kept.delay").alias("max_delay"),
        (total.cast("double") / n).alias("mean_delay"),
        population_stddev(n, total, sum_squares).alias("stddev_delay"),
    )
