"""Cleansing rules for raw orders."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_iso_timestamp, parse_timestamp
from quayside.functions.text import normalize_text, label_by_prefix

TIMESTAMP_COLUMNS = ("orderdate", "shipdate", "actualdeliverydate")
LABEL_COLUMNS = ("orderstatus", "shippingmethod", "paymentmethod", "paymentstatus")

# Non-ISO source formats for order, ship and delivery timestamps.
TIMESTAMP_FORMATS = ("MM/dd/yyyy HH:mm", "dd-MMM-yyyy hh:mma", "yyyyMMddHHmmss")

# Mappings from raw text prefixes to canonical labels.
ORDER_STATUSES = {
    "DELIVERED": "DELIVERED",
    "CANCEL": "CANCELLED",
    "PENDING": "PENDING",
    "RETURNED": "RETURNED",
    "SHIPPED": "SHIPPED",
    "PARTIALLY SHIPPED": "PARTIALLY SHIPPED",
    "PROCESSING": "PROCESSING",
}
SHIPPING_METHODS = {
    "STANDARD": "STANDARD",
    "INTERSTATE BUS": "INTERSTATE BUS",
    "EXPRESS": "EXPRESS",
    "LOCAL PICKUP (PH ONLY)": "LOCAL PICKUP (PH ONLY)",
}
PAYMENT_METHODS = {
    "CREDIT": "CREDIT CARD",
    "CASH": "CASH ON DELIVERY (PH ONLY)",
    "BANK": "BANK TRANSFER",
    "USSD": "USSD",
    "CARD": "CARD(PAYSTACK/FLUTTERWAVE)",
    "PAYPAL": "PAYPAL",
}
PAYMENT_STATUSES = {
    "AUTHORIZED": "AUTHORIZED",
    "PAID": "PAID",
    "FAILED": "FAILED",
    "PENDING": "PENDING PAYMENT",
    "REFUNDED": "REFUNDED",
}


def parse_mixed_timestamp(text: Column | str) -> Column:
    """Parse an order timestamp in any supported format, returning null if none matches."""
    return F.coalesce(
        parse_iso_timestamp(text), parse_timestamp(text, *TIMESTAMP_FORMATS)
    )


def normalize_order_status(status: Column | str) -> Column:
    """Return the canonical order status, or null if unrecognized."""
    return label_by_prefix(normalize_text(status), ORDER_STATUSES)


def normalize_shipping_method(method: Column | str) -> Column:
    """Return the canonical shipping method. Unrecognized values are only trimmed and uppercased."""
    text = normalize_text(method)
    return (
        label_by_prefix(text, SHIPPING_METHODS)
        .when(text == "STD.", "STANDARD")
        .otherwise(text)
    )


def normalize_payment_method(method: Column | str) -> Column:
    """Return the canonical payment method, or 'UNKNOWN' if unrecognized."""
    return label_by_prefix(normalize_text(method), PAYMENT_METHODS).otherwise("UNKNOWN")


def normalize_payment_status(status: Column | str) -> Column:
    """Return the canonical payment status, or 'UNKNOWN' if unrecognized."""
    return label_by_prefix(normalize_text(status), PAYMENT_STATUSES).otherwise(
        "UNKNOWN"
    )


@cache
def order_rules() -> dict[str, Column]:
    """Return the order cleansing expressions, keyed by output column.

    The shipping city is deliberately left unchanged.
    """
    return {
        **{column: parse_mixed_timestamp(column) for column in TIMESTAMP_COLUMNS},
        "expecteddeliverydate": parse_mixed_timestamp("expecteddeliverydate").cast(
            "date"
        ),
        "orderstatus": normalize_order_status("orderstatus"),
        "shippingmethod": normalize_shipping_method("shippingmethod"),
        "paymentmethod": normalize_payment_method("paymentmethod"),
        "paymentstatus": normalize_payment_status("paymentstatus"),
        "shippingcost_ngn": F.coalesce("shippingcost_ngn", F.lit(0)),
        "discountcode": F.coalesce("discountcode", F.lit("UNAVAILABLE")),
        "discountamount_ngn": F.coalesce("discountamount_ngn", F.lit(0)),
        "totalamount_ngn": F.col("totalamount_ngn").cast("decimal(18,2)"),
    }


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse timestamps, normalize labels, fill defaults and round totals.

    Extra columns pass through unchanged.
    """
    return raw.withColumns(order_rules())
