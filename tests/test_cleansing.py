"""Test cleansing rules against hand-computed results. All phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.cleansing import fixes
from quayside.cleansing.products import clean_products
from quayside.cleansing.silver import build_silver_tables
from quayside.sources.tables import Tables
from tests.support import row_multiset, bronze, direct, rows

EXPECTED_TIMESTAMP = datetime(2024, 3, 5, 13, 30)

SINGLE_COLUMN_CASES = {
    ("orders", "orderdate"): {
        "03/05/2024 13:30": EXPECTED_TIMESTAMP,
        "05-Mar-2024 01:30PM": EXPECTED_TIMESTAMP,
        " 05-MAR-2024 01:30pm ": EXPECTED_TIMESTAMP,
        "20240305133000": EXPECTED_TIMESTAMP,
        "2024-03-05 13:30:00": EXPECTED_TIMESTAMP,
        " 2024-03-05t13:30:00": EXPECTED_TIMESTAMP,
        "2024-03-05": datetime(2024, 3, 5),
        "05-Mar-2024 12:05AM": datetime(2024, 3, 5, 0, 5),
        "05-Mar-2024 12:05PM": datetime(2024, 3, 5, 12, 5),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "05-Mar-2024 13:05PM": None,
        "05-Mar-2024 00:05AM": None,
        "05-Anf-2024 01:05AM": None,
        "3/5/2024 13:30": None,
        "2024-03-05 13:30": None,
        "2024-03-05 24:00:00": None,
        "2024-03-05 23:59:60": None,
        "2023-02-29": None,
        "0000-01-01": None,
        "2024-03-05\n": None,
        "\t2024-03-05": None,
        "Invalid Date String": None,
        None: None,
    },
    ("orders", "expecteddeliverydate"): {
        "05-Mar-2024 11:30PM": date(2024, 3, 5),
        "soon": None,
    },
    ("orders", "orderstatus"): {
        "canceled": "CANCELLED",
        " Partially shipped!": "PARTIALLY SHIPPED",
        "\tdelivered": None,
        "lost": None,
    },
    ("orders", "shippingmethod"): {
        "Std.": "STANDARD",
        "std": "STD",
        "local pickup (ph only) 2": "LOCAL PICKUP (PH ONLY)",
        " bike ": "BIKE",
        None: None,
    },
    ("orders", "paymentmethod"): {
        "credit card": "CREDIT CARD",
        "card": "CARD(PAYSTACK/FLUTTERWAVE)",
        "Cash": "CASH ON DELIVERY (PH ONLY)",
        "barter": "UNKNOWN",
        None: "UNKNOWN",
    },
    ("orders", "paymentstatus"): {"pending": "PENDING PAYMENT", "unpaid": "UNKNOWN"},
    ("orders", "discountcode"): {None: "UNAVAILABLE", "": ""},
    ("orders", "shippingcity"): {" port harcourt": " port harcourt"},
    ("orders", "totalamount_ngn"): {
        "0.125": Decimal("0.13"),
        "-0.125": Decimal("-0.13"),
    },
    ("customers", "customersegment"): {
        " vip member": "VIP",
        "Std.": "STANDARD",
        "std": "STD",
        "": "",
        None: "UNCLASSIFIED",
    },
    ("customers", "registrationdate"): {
        "03/04/2024": date(2024, 3, 4),
        " 3/4/2024 at some point": date(2024, 3, 4),
        "2/30/2024": None,
        "3/4/24": None,
    },
    ("customers", "lastlogindate"): {
        "3/5/2024 13:30 ": EXPECTED_TIMESTAMP,
        "3/5/2024": None,
    },
    ("suppliers", "phone"): {
        "1-555-010-4567": "+1 5550104567",
        "08030104567": "8030104567",
        "1555010456": "1555010456",
        "555-010-4567x89": "5550104567",
        "12345": "12345",
        "none": "",
        None: None,
    },
    ("suppliers", "yearsinbusiness"): {
        "12.0": 12,
        " 12.5 ": 13,
        "-2.5": -3,
        "ten": 0,
        "1e2": 0,
        "9999999999": 0,
        None: 0,
    },
    ("suppliers", "supplierrating"): {
        "4.75 stars": Decimal("4.7"),
        "10/10": 1,
        "n/a": 0,
        None: 0,
    },
    ("products", "launchdate"): {
        "03/04/2024": date(2024, 4, 3),
        "03/04/2024 or so": date(2024, 4, 3),
        " 2024/4/3 ": date(2024, 4, 3),
        "2024-04-03": date(2024, 4, 3),
        "2024/04-03": None,
        "3/4/2024": None,
    },
    ("products", "stockquantity"): {
        "2.5": 2,
        "3.5": 4,
        "-1": 0,
        None: 0,
        "3000000000": None,
    },
    ("products", "unitprice"): {"-129048.655": Decimal("129048.66"), None: None},
}


@pytest.mark.parametrize(("table", "column"), SINGLE_COLUMN_CASES)
def test_single_column_cleansing_rule(spark, table, column):
    cases = SINGLE_COLUMN_CASES[table, column]
    raw = bronze(
        spark, **{table: [{"customerid": "C1", column: value} for value in cases]}
    )
    results = [value for (value,) in rows(build_silver_tables(raw)[table], column)]
    assert dict(zip(cases, results, strict=True)) == cases


def test_drops_only_customers_with_duplicate_suffix_or_null_id(spark):
    ids = ["C001", "C001", "c001d", "C001D", "C001_DUP", None]
    customers = build_silver_tables(
        bronze(spark, customers=[(i,) for i in ids])
    ).customers
    assert rows(customers, "customerid") == [("C001",), ("C001",), ("c001d",)]


def test_customer_phone_is_split_from_its_extension(spark):
    cases = {
        "555-010-4567": ("5550104567", " "),
        "555-010-4567x89": ("5550104567", "89"),
        "1-555-010-4567": ("+11555010456", "7"),
        "001-555-010-4567": ("+15550104567", ""),
        "001-555-010-4567x2": ("+15550104567", "2"),
        "0015550104": ("+15550104", " "),
        "12345": (None, " "),
        None: (None, " "),
    }
    raw = bronze(
        spark, customers=[{"customerid": "C1", "phone": phone} for phone in cases]
    )
    assert rows(build_silver_tables(raw).customers, "phone", "phone_extension") == list(
        cases.values()
    )


def test_product_rules_use_raw_stock_quantity(spark):
    cases = {
        ("S001", 5, "outofstock"): (5, "ACTIVE", "Healthy Stock", "Valid"),
        ("S001", 5, " outofstock"): (5, " OUTOFSTOCK", "Healthy Stock", "Valid"),
        ("S001", 0.4, "outofstock"): (0, "ACTIVE", "Healthy Stock", "Valid"),
        ("S001", 0, "discontinued"): (0, "OUTOFSTOCK", "Zero Stock", "Valid"),
        ("S001", None, "outofstock"): (0, "OUTOFSTOCK", "Null Stock", "Missing"),
        ("S002", -1, None): (
            0,
            "OUTOFSTOCK",
            "Negative Stock",
            "Supplier-specific Negative Stock",
        ),
        (None, -1, "active"): (
            0,
            "OUTOFSTOCK",
            "Negative Stock",
            "Unexpected Negative stock",
        ),
    }
    input_columns = ("supplierid", "stockquantity", "productstatus")
    raw = bronze(
        spark, products=[dict(zip(input_columns, case, strict=True)) for case in cases]
    )
    output_columns = (
        "stockquantity",
        "productstatus",
        "stockhealth",
        "stockanomalyflag",
    )
    assert rows(build_silver_tables(raw).products, *output_columns) == list(
        cases.values()
    )


def test_watchlist_can_be_overridden(spark):
    raw = bronze(spark, products=[{"supplierid": "S002", "stockquantity": -1}]).products
    flags = rows(clean_products(raw, watchlist=["S100"]), "stockanomalyflag")
    assert flags == [("Unexpected Negative stock",)]


def test_line_totals_use_raw_quantity(spark):
    cases = {
        (2, 10, 25): (2, 20),
        (2, 10, None): (2, 20),
        (-2, 10, 20): (0, -20),
        (None, 10, 30): (None, 30),
        (2, None, None): (2, None),
        (1, "0.1234", "0.1234"): (1, Decimal("0.1234")),
        (1, "0.1250", "9"): (1, Decimal("0.13")),
    }
    raw = bronze(spark, order_items=[("L", "O", "P", *case) for case in cases])
    assert rows(
        build_silver_tables(raw).order_items, "quantity", "totalitemprice_ngn"
    ) == list(cases.values())


def test_direct_fixes_are_logged_and_idempotent(spark):
    tables = direct(
        spark,
        suppliers=[("S1", "Acme", None), ("S2", "Best", 4)],
        products=[
            ("P1", "", " local crafts"),
            ("P2", "", "Local Crafts"),
            ("P3", "", "toys "),
        ],
        order_items=[
            ("L1", "O", "P", 3, "0.50", None),
            ("L2", "O", "P", 3, "0.50", "9.00"),
            ("L3", "O", "P", 1000, "99999999.99", None),
        ],
    )
    assert row_multiset(
        fixes.fix_log(tables), "row_id", "old_value", "new_value"
    ) == row_multiset(
        [
            ("S1", None, "0"),
            ("P1", " local crafts", "Local Crafts"),
            ("P3", "toys ", "toys"),
            ("L1", None, "1.50"),
        ]
    )
    fixed = fixes.fixed_tables(tables)
    assert all(fixed[name].dtypes == tables[name].dtypes for name in fixed)
    assert fixes.fix_log(Tables(fixed.get)).isEmpty()
