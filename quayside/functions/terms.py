"""Business definitions as column expressions.

Labels are matched case-insensitively but otherwise exactly, as the direct pipeline's tables are
never normalized.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.text import is_label


def delivery_delay() -> Column:
    """Return the calendar days from expected to actual delivery, or null if either date is null."""
    return F.datediff("actualdeliverydate", "expecteddeliverydate")


def ships_to(city: str) -> Column:
    """Return whether the order ships to ``city``."""
    return is_label("shippingcity", city)


def is_cancelled() -> Column:
    """Return whether the order was cancelled."""
    return is_label("orderstatus", "cancelled")


def was_delivered() -> Column:
    """Return whether the order was delivered, even if it was later returned."""
    return is_label("orderstatus", "delivered", "returned")


def is_out_of_stock() -> Column:
    """Return whether the product status is out of stock, regardless of stock quantity."""
    return is_label("productstatus", "outofstock")


def stock_on_hand() -> Column:
    """Return the units available to ship, treating null and negative stock as 0."""
    return F.greatest("stockquantity", F.lit(0))


def is_returned() -> Column:
    """Return whether the order item has an approved or completed return."""
    return is_label("returnstatus", "approved", "completed")


def registered_since(cutoff: date) -> Column:
    """Return whether the registration date is on or after ``cutoff``, or null if it is missing."""
    return F.col("registrationdate") >= timestamp_ntz_literal(cutoff)
