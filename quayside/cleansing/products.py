"""Cleansing rules for raw products."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date

# Suppliers known to report negative stock.
NEGATIVE_STOCK_WATCHLIST = ("S002", "S004", "S005", "S006", "S007")


def repair_unit_price(price: Column | str) -> Column:
    """Return the absolute value of the price, rounded to two decimals."""
    return F.abs(price).cast("decimal(18,2)")


def clamp_stock(stock: Column) -> Column:
    """Clamp null and negative stock to 0 and round to an integer using half-even rounding."""
    return F.bround(F.greatest(stock, F.lit(0))).try_cast("int")


def reconcile_product_status(status: Column | str, stock: Column) -> Column:
    """Uppercase the status, overriding it when it conflicts with a non-null stock quantity."""
    label = F.upper(status)
    is_restocked = (label == "OUTOFSTOCK") & (stock > 0)
    return (
        F.when(stock <= 0, "OUTOFSTOCK").when(is_restocked, "ACTIVE").otherwise(label)
    )


def classify_stock_health(stock: Column) -> Column:
    """Classify the raw, unclamped stock as healthy, zero, negative or null."""
    return (
        F.when(stock > 0, "Healthy Stock")
        .when(stock == 0, "Zero Stock")
        .when(stock < 0, "Negative Stock")
        .otherwise("Null Stock")
    )


def flag_stock_anomaly(
    stock: Column, supplier_id: Column, watchlist: Sequence[str]
) -> Column:
    """Flag stock as valid, missing or negative, splitting negatives by the supplier watchlist."""
    negative_flag = F.when(
        supplier_id.isin(list(watchlist)), "Supplier-specific Negative Stock"
    ).otherwise("Unexpected Negative stock")
    return (
        F.when(stock >= 0, "Valid").when(stock < 0, negative_flag).otherwise("Missing")
    )


def parse_launch_date(text: Column | str) -> Column:
    """Parse a year-first date, falling back to a leading ``dd/MM/yyyy`` date.

    The fallback is day-first, whereas customer dates are month-first.
    """
    day_first = parse_date(F.substring(text, 1, 10), "dd/MM/yyyy")
    return F.coalesce(parse_date(text, "yyyy/M/d", "yyyy-M-d"), day_first)


@cache
def product_rules(
    watchlist: tuple[str, ...] = NEGATIVE_STOCK_WATCHLIST,
) -> dict[str, Column]:
    """Return the product cleansing expressions, keyed by output column."""
    stock = F.col("stockquantity")
    return {
        "category": F.trim("category"),
        "unitprice": repair_unit_price("unitprice"),
        "stockquantity": clamp_stock(stock),
        "productstatus": reconcile_product_status("productstatus", stock),
        "stockhealth": classify_stock_health(stock),
        "stockanomalyflag": flag_stock_anomaly(stock, F.col("supplierid"), watchlist),
        "launchdate": parse_launch_date("launchdate"),
    }


def clean_products(
    raw: DataFrame, watchlist: Sequence[str] = NEGATIVE_STOCK_WATCHLIST
) -> DataFrame:
    """Clean price, stock and status, and add two data quality columns after ``productstatus``."""
    columns = list(raw.columns)
    insert_index = columns.index("productstatus") + 1
    columns[insert_index:insert_index] = ["stockhealth", "stockanomalyflag"]
    return raw.withColumns(product_rules(tuple(watchlist))).select(*columns)
