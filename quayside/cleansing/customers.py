"""Cleansing rules for raw customer accounts."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date, parse_timestamp
from quayside.functions.text import normalize_text, extract_digits, label_by_prefix

# The source system flags a duplicate account by including this letter in its ID.
DUPLICATE_MARKER = "D"

# Loyalty tiers.
SEGMENTS = ("VIP", "PLATINUM", "GOLD", "NEW", "STANDARD", "SILVER", "BRONZE")


def is_original_account(marker: str = DUPLICATE_MARKER) -> Column:
    """Return whether the customer ID is non-null and does not contain the duplicate marker."""
    return F.isnotnull("customerid") & ~F.contains("customerid", F.lit(marker))


def parse_customer_date(text: Column | str) -> Column:
    """Parse the month-first date before the first space, ignoring any time component."""
    return parse_date(F.substring_index(F.trim(text), " ", 1), "M/d/yyyy")


def normalize_segment(segment: Column | str) -> Column:
    """Map a segment to a loyalty tier by prefix. Unknown tiers are only trimmed and uppercased."""
    text = normalize_text(segment)
    return (
        label_by_prefix(text, {tier: tier for tier in SEGMENTS})
        .when(text == "STD.", "STANDARD")
        .otherwise(F.coalesce(text, F.lit("UNCLASSIFIED")))
    )


def _strip_international_prefix(digits: Column) -> Column:
    """Remove the international prefix 001, if present."""
    return F.substr(digits, F.when(digits.startswith("001"), 4).otherwise(1))


def normalize_customer_phone(phone: Column | str) -> Column:
    """Normalize a phone number to ten digits, prefixed with '+1' if it starts with 1 or 001.

    Returns null if the number is too short. A leading 1 is also retained as the first of the ten
    digits, to match the format of stored numbers.
    """
    digits = extract_digits(phone)
    country_code = F.when(
        digits.startswith("1") | digits.startswith("001"), "+1"
    ).otherwise("")
    # Keep the number outside the conditional so Spark extracts the digits once, not per reference.
    return F.concat(
        F.when(F.length(digits) >= 10, country_code),
        F.substring(_strip_international_prefix(digits), 1, 10),
    )


def extract_phone_extension(phone: Column | str) -> Column:
    """Extract the digits after the ten-digit number; return a space for ten or fewer digits."""
    digits = extract_digits(phone)
    return F.when(
        F.length(digits) > 10, F.substr(_strip_international_prefix(digits), F.lit(11))
    ).otherwise(" ")


@cache
def customer_rules() -> dict[str, Column]:
    """Return the customer cleansing expressions, keyed by output column."""
    return {
        "address": F.trim("address"),
        "postalcode": F.coalesce("postalcode", F.lit("NA")),
        "registrationdate": parse_customer_date("registrationdate"),
        "lastlogindate": parse_timestamp("lastlogindate", "M/d/yyyy H:mm"),
        "customersegment": normalize_segment("customersegment"),
        "dateofbirth": parse_customer_date("dateofbirth"),
        "phone": normalize_customer_phone("phone"),
        "phone_extension": extract_phone_extension("phone"),
    }


def clean_customers(raw: DataFrame, marker: str = DUPLICATE_MARKER) -> DataFrame:
    """Drop flagged duplicates and accounts with a null ID, then apply the cleansing rules.

    Rows without the duplicate marker are not deduplicated.
    """
    return raw.filter(is_original_account(marker)).withColumns(customer_rules())
