"""Bronze-to-silver cleansing for all five tables, keyed by table name."""

from quayside.cleansing.customers import (
    clean_customers,
    customer_rules,
    is_original_account,
)
from quayside.cleansing.order_items import clean_order_items, order_item_rules
from quayside.cleansing.orders import clean_orders, order_rules
from quayside.cleansing.products import clean_products, product_rules
from quayside.cleansing.suppliers import clean_suppliers, supplier_rules
from quayside.sources.tables import Tables

CLEANERS = {
    "suppliers": clean_suppliers,
    "products": clean_products,
    "customers": clean_customers,
    "orders": clean_orders,
    "order_items": clean_order_items,
}

COLUMN_RULES = {
    "suppliers": supplier_rules,
    "products": product_rules,
    "customers": customer_rules,
    "orders": order_rules,
    "order_items": order_item_rules,
}

# Tables not listed here are not filtered.
ROW_FILTERS = {"customers": is_original_account}


def build_silver_tables(bronze: Tables) -> Tables:
    """Return the silver tables, built lazily from the bronze tables on access."""
    return Tables(lambda name: CLEANERS[name](bronze[name]))
