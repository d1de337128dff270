"""Recommend in-stock substitutes for out-of-stock products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.cleansing.fixes import standardize_category
from quayside.functions.terms import is_out_of_stock
from quayside.functions.text import is_label
from quayside.operators.frames import count_by
from quayside.operators.joins import join_aggregate
from quayside.reports.order_lines import join_order_lines
from quayside.storage.scratch import materialize

# Capped below 1 so that popularity keeps some weight and can rank products with no votes.
_MAX_PREFERENCE_CORRELATION = 0.99


def _top_n_per_group(
    df: DataFrame, group_col: str, measure: str, limit: int
) -> DataFrame:
    """Return the top substitutes per group. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy(group_col).orderBy(F.desc(measure), "substitute")
    return df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def _compute_popularity(
    favourites: DataFrame, available_products: DataFrame
) -> DataFrame:
    """Compute each available product's share of the customer favourites in its category.

    ``chance_agreement`` is the probability that two random customers have the same favourite.
    Counts use add-one smoothing so that unsold products can also be recommended.
    """
    counts = favourites.select("category", "substitute").union(available_products)
    counts = count_by(counts, "category", "substitute", name="fans")
    category_stats = counts.groupBy("category").agg(
        F.sum("fans").alias("all_fans"),
        (F.sum(F.pow("fans", 2)) / F.pow(F.sum("fans"), 2)).alias("chance_agreement"),
    )
    popularity = (F.col("fans") / F.col("all_fans")).alias("popularity")
    return join_aggregate(counts, category_stats, "category").select(
        "category", "substitute", popularity, "chance_agreement"
    )


def _estimate_preference_correlation(votes: DataFrame) -> float:
    """Estimate the correlation, from 0 to 1, between the votes of buyers of the same product.

    This is the method-of-moments estimate for a Dirichlet-multinomial model. It compares the
    distance between each product's votes and category popularity with that expected by chance.
    """
    vote_count, total_votes, baseline = map(
        F.col, ("votes", "turnout", "chance_agreement")
    )
    vote_stats = votes.groupBy("productid", "chance_agreement").agg(
        F.sum(vote_count).alias("turnout"),
        F.sum(vote_count * (vote_count - 1.0)).alias("agreeing_pairs"),
        F.sum(vote_count * F.col("popularity")).alias("conformity"),
    )
    distance = (
        F.col("agreeing_pairs") / (total_votes - 1) - 2 * F.col("conformity")
    ) / total_votes + baseline
    estimate = F.try_divide(
        F.sum((total_votes - 1) * distance), F.sum((total_votes - 1) * (1 - baseline))
    )
    (correlation,) = (
        vote_stats.filter(total_votes > 1)
        .agg(F.round(F.zeroifnull(estimate), 4))
        .first()
    )
    return min(max(correlation, 0.0), _MAX_PREFERENCE_CORRELATION)


def stockout_substitutes(
    orders: DataFrame, items: DataFrame, products: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Rank active, in-stock substitutes from the same category for each out-of-stock product.

    A customer's favourite in a category is the available product they ordered most often, with ties
    broken by recency. Each customer who ordered an out-of-stock product casts one vote for their
    favourite. ``score`` estimates the probability that the next such customer prefers the
    substitute. It shrinks the votes towards category popularity by a weight estimated from the
    data: if buyers of the same product have uncorrelated preferences, only popularity counts.

    One vote per customer keeps the cost linear, unlike pairing all of a customer's purchases, and
    makes a shared guest account count as a single customer.
    """
    is_available = is_label("productstatus", "active") & (F.col("stockquantity") > 0)
    catalogue = products.filter(is_available | is_out_of_stock()).select(
        "productid",
        F.lower(standardize_category()).alias("category"),
        is_available.alias("available"),
    )
    purchases = (
        join_order_lines(items, orders, catalogue)
        .groupBy("customerid", "category", "productid", "available")
        .agg(F.count("*").alias("lines"), F.max("orderdate").alias("last_ordered"))
    )
    purchases = materialize(purchases, "purchases")
    favourite = F.max_by("productid", F.struct("lines", "last_ordered", "productid"))
    favourites = purchases.filter("available").groupBy("customerid", "category")
    favourites = materialize(
        favourites.agg(favourite.alias("substitute")), "favourites"
    )
    available_products = catalogue.filter("available").select("category", "productid")
    popularity = materialize(
        _compute_popularity(favourites, available_products), "popularity"
    )

    # Among products with no votes, only the most popular can reach the top N, so pruning is safe.
    fallbacks = catalogue.filter(~F.col("available")).join(
        _top_n_per_group(popularity, "category", "popularity", max_suggestions).hint(
            "rebalance"
        ),
        "category",
    )
    customer_votes = purchases.filter(~F.col("available")).join(
        favourites, ["customerid", "category"]
    )
    votes = (
        customer_votes.select("productid", "substitute", F.lit(1).alias("votes"))
        .union(fallbacks.select("productid", "substitute", F.lit(0)))
        .groupBy("productid", "substitute")
        .agg(F.sum("votes").alias("votes"))
    )
    votes = materialize(votes.join(popularity, "substitute"), "votes")

    correlation = _estimate_preference_correlation(votes)
    vote_totals = votes.groupBy("productid").agg(F.sum("votes").alias("turnout"))
    smoothed_votes = F.col("votes") * correlation + F.col("popularity") * (
        1 - correlation
    )
    score = smoothed_votes / (F.col("turnout") * correlation + (1 - correlation))
    scored = join_aggregate(votes, vote_totals, "productid").withColumn("score", score)
    return _top_n_per_group(scored, "productid", "score", max_suggestions).select(
        F.col("productid").alias("stockout_productid"),
        F.col("rank").alias("suggestion_rank"),
        F.col("substitute").alias("substitute_productid"),
        "category",
        "votes",
        "score",
    )
