"""Basket analysis of available products cancelled together with out-of-stock products.

Each order's products are split into tiles of bounded size, so no task holds an entire large order.
All pairs are generated only for single-tile orders and for cancelled orders, where every pair
appears in the report. Other large orders are searched only for pairs already in the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import MARKET_CITY
from quayside.functions.numbers import percent
from quayside.functions.terms import is_cancelled, is_out_of_stock, ships_to
from quayside.operators.frames import count_by
from quayside.operators.joins import join_aggregate
from quayside.reports.order_lines import join_order_lines
from quayside.storage.scratch import materialize

_STOCKOUT, _COMPANION = _PAIR = ("stockout_productid", "companion_productid")


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the pairs in the cross product of each row's ``stockouts`` and ``companions``."""
    return (
        tiles.select("cancelled", "companions", F.explode("stockouts").alias(_STOCKOUT))
        .select("cancelled", _STOCKOUT, F.explode("companions").alias(_COMPANION))
        .groupBy(*_PAIR)
        .agg(
            F.count("*").alias("shared_orders"),
            F.count_if("cancelled").alias("cancelled_orders"),
        )
    )


def _count_small_order_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs in orders that fit in a single tile."""
    is_stockout = F.col("stockout")
    product_id = F.col("productid")
    tiles = basket_items.groupBy("orderid", "cancelled").agg(
        F.collect_list(F.when(is_stockout, product_id)).alias("stockouts"),
        F.collect_list(F.when(~is_stockout, product_id)).alias("companions"),
    )
    return _count_pairs(tiles)


def _count_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count pairs in large orders, tiling each into stockout rows and companion columns."""
    is_stockout = F.col("stockout")
    grid_shapes = basket_items.groupBy("orderid").agg(
        F.ceil(F.count_if(is_stockout) / tile_size).alias("tiles_down"),
        F.ceil(F.count_if(~is_stockout) / tile_size).alias("tiles_across"),
    )
    basket_items = join_aggregate(
        basket_items,
        grid_shapes.filter("tiles_down > 0 AND tiles_across > 0"),
        "orderid",
    )
    join_keys = ["orderid", "cancelled", "down", "across"]

    def build_tiles(
        products: DataFrame, name: str, axis: str, other_axis: str
    ) -> DataFrame:
        tile_index = F.pmod(F.xxhash64("productid"), F.col(f"tiles_{axis}")).alias(axis)
        return (
            products.groupBy("orderid", "cancelled", f"tiles_{other_axis}", tile_index)
            .agg(F.collect_list("productid").alias(name))
            .withColumn(
                other_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"tiles_{other_axis}") - 1)),
            )
            .select(*join_keys, name)
        )

    stockouts = build_tiles(
        basket_items.filter(is_stockout), "stockouts", "down", "across"
    )
    companions = build_tiles(
        basket_items.filter(~is_stockout), "companions", "across", "down"
    )
    # Use a sort-merge join so the shuffle distributes each order's grid cells across the cluster.
    return _count_pairs(stockouts.join(companions.hint("merge"), join_keys))


def _count_large_uncancelled_pairs(
    basket_items: DataFrame, reported_pairs: DataFrame, tile_size: int
) -> DataFrame:
    """Count pairs in large uncancelled orders. Only ``reported_pairs`` are guaranteed full counts.

    Each stockout in an order is joined to the smaller of two sets: its reported companions or the
    order's products. This limits join fan-out from best sellers and very large orders.
    """
    companion_counts = count_by(
        reported_pairs, F.col(_STOCKOUT).alias("productid"), name="partners"
    )
    stockouts = join_aggregate(basket_items, companion_counts, "productid")
    companions = basket_items.filter(~F.col("stockout"))
    has_few_companions = F.col("partners") < F.col("size")

    lookup_counts = (
        stockouts.filter(has_few_companions)
        .select("orderid", F.col("productid").alias(_STOCKOUT))
        .join(reported_pairs, _STOCKOUT)
        .join(
            companions.withColumnRenamed("productid", _COMPANION),
            ["orderid", _COMPANION],
        )
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("shared_orders"), F.lit(0).alias("cancelled_orders"))
    )
    items_to_tile = (
        stockouts.filter(~has_few_companions).drop("partners").unionByName(companions)
    )
    return lookup_counts.unionByName(
        _count_tiled_pairs(materialize(items_to_tile, "searched"), tile_size)
    )


def _merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("shared_orders", "cancelled_orders"))
    return left.unionByName(right).groupBy(*_PAIR).agg(*totals)


def stockout_basket_pairs(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    tile_size: int = 256,
) -> DataFrame:
    """Count the city's total and cancelled orders containing each stockout-companion pair.

    Only pairs with a cancelled order are reported. ``tile_size`` does not affect the result.
    """
    basket_items = (
        join_order_lines(items, orders.filter(ships_to(city)), products)
        .select(
            "orderid",
            "productid",
            is_cancelled().alias("cancelled"),
            is_out_of_stock().alias("stockout"),
        )
        .fillna(False)
        .distinct()
    )
    basket_items = materialize(basket_items, "baskets")
    large_orders = count_by(basket_items, "orderid", name="size").filter(
        F.col("size") > tile_size
    )
    has_cancellations = F.col("cancelled_orders") > 0

    if large_orders.isEmpty():
        counts = _count_small_order_pairs(basket_items)
    else:
        small_baskets = join_aggregate(
            basket_items, large_orders, "orderid", "left_anti"
        )
        large_baskets = materialize(
            join_aggregate(basket_items, large_orders, "orderid"), "large-baskets"
        )
        cancelled = large_baskets.filter("cancelled")
        uncancelled = large_baskets.filter("NOT cancelled")
        counts = _merge_counts(
            _count_small_order_pairs(small_baskets),
            _count_tiled_pairs(cancelled, tile_size),
        )
        counts = materialize(counts.filter(has_cancellations), "pairs")
        counts = _merge_counts(
            counts, _count_large_uncancelled_pairs(uncancelled, counts, tile_size)
        )
    cancel_rate = percent("cancelled_orders", "shared_orders")
    return counts.filter(has_cancellations).withColumn("cancel_rate", cancel_rate)
