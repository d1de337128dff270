"""Cleansing rules for raw suppliers."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quayside.functions.numbers import parse_number
from quayside.functions.text import extract_digits


def normalize_supplier_phone(phone: Column | str) -> Column:
    """Normalize a phone number to at most ten digits plus an optional country code.

    When followed by a full ten-digit number, a leading 0 is dropped and a leading 1 becomes '+1 '.
    """
    digits = extract_digits(phone)
    pattern = r"\A([01](?=\d{10}))?(\d{0,10})"
    country_code = F.when(F.regexp_extract(digits, pattern, 1) == "1", "+1 ").otherwise(
        ""
    )
    return F.concat(country_code, F.regexp_extract(digits, pattern, 2))


def parse_years_in_business(text: Column) -> Column:
    """Parse years in business as an integer, defaulting to 0 for null or non-numeric text."""
    return F.coalesce(parse_number(text, IntegerType()), F.lit(0))


def extract_rating(text: Column | str) -> Column:
    """Extract the first digit and up to one decimal place, e.g. 4.7 from '4.75 stars'.

    Returns 0 if the text contains no digits.
    """
    rating = F.regexp_substr(text, F.lit(r"\d(\.\d)?"))
    return F.coalesce(rating, F.lit("0")).cast("decimal(2,1)")


@cache
def supplier_rules() -> dict[str, Column]:
    """Return the supplier cleansing expressions, keyed by output column."""
    return {
        "region": F.coalesce("region", F.lit("Unknown")),
        "phone": normalize_supplier_phone("phone"),
        "yearsinbusiness": parse_years_in_business(F.col("yearsinbusiness")),
        "supplierrating": extract_rating("supplierrating"),
    }


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Fill null regions, normalize phone numbers, and parse years and ratings from free text."""
    return raw.withColumns(supplier_rules())
