"""Models that predict order cancellations, delivery delays and returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.fixes import standardize_category
from quayside.defaults import MAX_PLAUSIBLE_DELAY_DAYS, SCORING_START
from quayside.functions.terms import (
    delivery_delay,
    is_cancelled,
    is_returned,
    was_delivered,
)
from quayside.functions.text import normalize_text
from quayside.models.features import (
    availability_counts,
    availability_features,
    flag,
    log_scale,
    split_by_time,
    with_target_encodings,
)
from quayside.models.regression import fit_linear, fit_logistic
from quayside.sources.tables import Tables
from quayside.storage.scratch import materialize

# An account is considered new for this many days after registration.
_NEW_ACCOUNT_DAYS = 180


def _route_factors() -> dict[str, Column]:
    return {
        "city": normalize_text("shippingcity"),
        "method": normalize_text("shippingmethod"),
    }


def _build_examples(
    df: DataFrame, key: str, features: dict[str, Column], factors: dict[str, Column]
) -> tuple[DataFrame, list[str]]:
    """Return the feature table, including target encodings, and its feature column names."""
    columns = (expr.alias(name) for name, expr in {**features, **factors}.items())
    examples = materialize(
        df.select(key, "outcome", "label", "period", *columns), "examples"
    )
    feature_cols = [*features, *(f"{factor}_record" for factor in factors)]
    return with_target_encodings(examples, list(factors)), feature_cols


def _select_predictions(
    df: DataFrame, key: str, outcome_col: str, prediction: Column
) -> DataFrame:
    holdout = df.filter(F.isnull("label"))
    return holdout.select(key, F.col("outcome").alias(outcome_col), prediction)


def cancellation_risk(shop: Tables, start: date = SCORING_START) -> DataFrame:
    """Return the cancellation outcome and predicted ``risk`` for orders from ``start`` onward.

    Features are stock availability, order size, account age, and target encodings of city and
    shipping method.
    """
    order_stats = (
        shop.order_items.join(shop.products, "productid")
        .groupBy("orderid")
        .agg(*availability_counts())
    )
    orders = (
        split_by_time(shop.orders, flag(is_cancelled()), start)
        .join(
            shop.customers.select("customerid", "registrationdate"),
            "customerid",
            "left",
        )
        .join(order_stats, "orderid", "left")
    )
    features = {
        **availability_features(),
        "log_amount": log_scale("totalamount_ngn"),
        "young_account": flag(
            F.datediff("orderdate", "registrationdate") <= _NEW_ACCOUNT_DAYS
        ),
    }
    examples, feature_cols = _build_examples(
        orders, "orderid", features, _route_factors()
    )
    risk = fit_logistic(examples, feature_cols).probability()
    return _select_predictions(examples, "orderid", "cancelled", risk.alias("risk"))


def delivery_delay_forecast(
    shop: Tables, start: date = SCORING_START, max_days: int = MAX_PLAUSIBLE_DELAY_DAYS
) -> DataFrame:
    """Return actual and predicted delay in days for delivered orders placed from ``start`` onward.

    Features are stock availability, promised lead time, and target encodings of supplier, city and
    shipping method. Delays beyond ``max_days`` are excluded as data errors. Delays are
    right-skewed, so predictions are shifted from the mean to the median, which minimizes the mean
    absolute error.
    """
    valid_orders = shop.orders.filter(F.abs(delivery_delay()) <= max_days)
    orders = split_by_time(valid_orders, delivery_delay(), start)
    lines = (
        shop.order_items.join(orders, "orderid")
        .join(shop.products, "productid")
        .select(
            "orderid", "label", "period", "supplierid", "stockquantity", "productstatus"
        )
    )
    order_stats = (
        with_target_encodings(materialize(lines, "lines"), ["supplierid"])
        .groupBy("orderid")
        .agg(
            *availability_counts(), F.max("supplierid_record").alias("slowest_supplier")
        )
    )
    features = {
        **availability_features(),
        "slowest_supplier": F.zeroifnull("slowest_supplier"),
        "log_promised_days": log_scale(F.datediff("expecteddeliverydate", "orderdate")),
    }
    orders = orders.join(order_stats, "orderid", "left")
    examples, feature_cols = _build_examples(
        orders, "orderid", features, _route_factors()
    )
    mean_delay = fit_linear(examples, feature_cols).score()
    # Residuals rounded to 0.1 day have low cardinality, so their exact median needs little memory.
    median_residual = examples.agg(
        F.median(F.round(F.col("label") - mean_delay, 1))
    ).scalar()
    prediction = (mean_delay + F.zeroifnull(median_residual)).alias("predicted_delay")
    return _select_predictions(examples, "orderid", "delay_days", prediction)


def return_risk(shop: Tables, start: date = SCORING_START) -> DataFrame:
    """Score return risk for delivered lines ordered from ``start`` onward, with actual outcomes.

    Features are supplier rating, line quantity and price, and target encodings of product,
    category and supplier.
    """
    catalogue = shop.products.join(shop.suppliers, "supplierid", "left")
    lines = shop.order_items.join(shop.orders.filter(was_delivered()), "orderid")
    lines = split_by_time(lines, flag(is_returned()), start).join(
        catalogue, "productid", "left"
    )
    features = {
        "rating": F.zeroifnull("supplierrating"),
        "rated": flag(F.col("supplierrating") > 0),
        "no_units": flag(F.col("quantity") <= 0),
        "log_quantity": log_scale("quantity"),
        "log_price": log_scale("unitpriceatpurchase_ngn"),
    }
    factors = {
        "product": F.col("productid"),
        "category": F.lower(standardize_category()),
        "supplier": F.col("supplierid"),
    }
    examples, feature_cols = _build_examples(lines, "orderitemid", features, factors)
    risk = fit_logistic(examples, feature_cols).probability()
    return _select_predictions(examples, "orderitemid", "returned", risk.alias("risk"))
