"""Order-level data quality checks and diagnostic queries."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.orders import normalize_order_status
from quayside.defaults import MARKET_CITY
from quayside.functions.terms import is_cancelled, ships_to
from quayside.operators.frames import count_by
from quayside.operators.joins import join_aggregate, semi_join
from quayside.operators.prefilter import bloom_prefilter
from quayside.quality.lines import invalid_quantity_lines
from quayside.storage.scratch import materialize

# Date ordering rules: in each pair, the first date must not precede the second.
DATE_CONFLICTS = {
    "shipped_before_ordered": ("shipdate", "orderdate"),
    "promised_before_ordered": ("expecteddeliverydate", "orderdate"),
    "delivered_before_ordered": ("actualdeliverydate", "orderdate"),
    "delivered_before_shipped": ("actualdeliverydate", "shipdate"),
}


def orders_with_invalid_lines(orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Return orders that have a raw line with a zero or negative quantity."""
    invalid_lines = invalid_quantity_lines(raw_items)
    # Order rows are wide and few match, so apply a Bloom filter before the shuffle.
    return semi_join(
        bloom_prefilter(orders, invalid_lines, "orderid"), invalid_lines, "orderid"
    )


def lookup_rows(df: DataFrame, key: str, values: Collection[str]) -> DataFrame:
    """Return rows with the given key values. The predicate is pushed down to the Parquet reader."""
    return df.filter(F.col(key).isin(list(values)))


def order_drilldown(
    orders: DataFrame,
    raw_items: DataFrame,
    products: DataFrame,
    order_ids: Collection[str],
) -> DataFrame:
    """Left join the selected orders to their raw lines and product details."""
    amounts = lookup_rows(orders, "orderid", order_ids).select(
        "orderid", "paymentstatus", "discountamount_ngn", "totalamount_ngn"
    )
    # Materialize the lines so Spark knows they are small and filters products without a shuffle.
    lines = materialize(lookup_rows(raw_items, "orderid", order_ids), "chosen-lines")
    product_details = products.select(
        "productid", "productname", "unitprice", "productstatus"
    )
    product_details = product_details.join(lines, "productid", "left_semi")
    columns = dict.fromkeys(amounts.columns + lines.columns + product_details.columns)
    joined = amounts.join(lines, "orderid", "left").join(
        product_details, "productid", "left"
    )
    return joined.select(*columns)


def reconcile_order_totals(orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Reconcile each order's stored total with its line totals plus shipping minus discount."""
    line_totals = raw_items.groupBy("orderid").agg(
        F.count("*").alias("line_count"),
        F.sum("totalitemprice_ngn").alias("line_sum_ngn"),
    )
    line_sum = F.zeroifnull("line_sum_ngn")
    expected_total = line_sum + F.col("shippingcost_ngn") - F.col("discountamount_ngn")
    return join_aggregate(orders, line_totals, "orderid", "left").select(
        "orderid",
        "paymentstatus",
        F.zeroifnull("line_count").alias("line_count"),
        line_sum.alias("line_sum_ngn"),
        "shippingcost_ngn",
        "discountamount_ngn",
        "totalamount_ngn",
        (F.col("totalamount_ngn") - expected_total)
        .cast("decimal(30,4)")
        .alias("difference_ngn"),
    )


def missing_delivery_dates(orders: DataFrame) -> DataFrame:
    """Count orders with a null actual or expected delivery date, grouped by status."""
    incomplete = orders.filter(
        F.isnull("actualdeliverydate") | F.isnull("expecteddeliverydate")
    )
    status = F.lower("orderstatus").alias("orderstatus")
    return count_by(incomplete, status, name="missing_delivery_dates")


def undated_cancellations(orders: DataFrame) -> DataFrame:
    """Return the ID and payment status of cancelled orders whose dates are all null."""
    any_date = F.coalesce(
        "orderdate", "shipdate", "expecteddeliverydate", "actualdeliverydate"
    )
    return orders.filter(F.isnull(any_date) & is_cancelled()).select(
        "orderid", "paymentstatus"
    )


def order_date_conflicts(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated date ordering rule, with the gap in calendar days.

    Unlike a long delay, which may be real, these violations are always data errors.
    """
    gaps = (
        F.datediff(start, end).alias(name)
        for name, (end, start) in DATE_CONFLICTS.items()
    )
    return (
        orders.select("orderid", *gaps)
        .unpivot("orderid", list(DATE_CONFLICTS), "conflict", "days_too_early")
        .filter(F.col("days_too_early") > 0)
    )


def market_spelling_variants(
    raw_orders: DataFrame, city: str = MARKET_CITY, max_edit_distance: int = 2
) -> DataFrame:
    """Count orders per city spelling and fuzzy match each spelling against the market city.

    Neither pipeline normalizes the city, so every market report misses some orders. The result
    shows which pipelines include each spelling in the market. Matching uses only the letters a-z,
    ignoring case. ``match_kind`` is the first match among 'same_letters', 'initials',
    'starts_with', 'typo' (Levenshtein distance up to ``max_edit_distance``) and 'other'.
    """

    def normalize(text: Column | str) -> Column:
        return F.lower(F.regexp_replace(text, "[^A-Za-z]", ""))

    spelling = normalize("shippingcity")
    target = normalize(F.lit(city))
    initials = normalize(F.lit("".join(word[0] for word in city.split())))
    edit_distance = F.levenshtein(spelling, target)
    match_kind = (
        F.when(spelling == target, "same_letters")
        .when(spelling == initials, "initials")
        .when(spelling.startswith(target), "starts_with")
        .when(edit_distance <= max_edit_distance, "typo")
        .otherwise("other")
    )
    cancelled = normalize_order_status("orderstatus") == "CANCELLED"
    return (
        raw_orders.groupBy("shippingcity")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(cancelled).alias("cancelled_orders"),
        )
        .withColumns(
            {
                "edits": edit_distance,
                "match_kind": match_kind,
                "in_warehouse_market": F.col("shippingcity") == city,
                "in_direct_market": ships_to(city),
            }
        )
    )
