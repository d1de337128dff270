"""Tests for data quality checks and reports on small inputs with hand-calculated results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.jobs import get_all_jobs
from tests import odd_shop
from tests.support import row_multiset, rows

MARKET = {"shippingcity": "Port Harcourt"}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on a data directory containing only the given rows."""

    def run_job(name, **tables):
        return get_all_jobs()[name](
            spark, odd_shop.write(tmp_path_factory.mktemp("case"), tables)
        )

    return run_job


def column(name, *values):
    return [{name: value} for value in values]


def order(order_id, status="Delivered", **overrides):
    return {"orderid": order_id, "orderstatus": status, **MARKET, **overrides}


def arriving(days_late):
    delivery_date = f"2024-06-{10 + days_late:02}"
    return {"expecteddeliverydate": "2024-06-10", "actualdeliverydate": delivery_date}


def product(product_id, status="active", stock=5, **overrides):
    defaults = {
        "productid": product_id,
        "productname": product_id,
        "category": "c",
        "supplierid": "S",
    }
    return {**defaults, "productstatus": status, "stockquantity": stock, **overrides}


def line(order_id, product_id, quantity=1, **overrides):
    return {
        "orderid": order_id,
        "productid": product_id,
        "quantity": quantity,
        **overrides,
    }


def test_counts_violating_rows_per_constraint(run):
    suppliers = [("S", "😀" * 100), ("S", "x" * 101), (None, ""), (None, None)]
    required = {"unitprice": 1, "launchdate": ""}
    products = [product("P1", **required), product("P2", supplierid="s", **required)]
    result = run(
        "constraint_violations", bronze_suppliers=suppliers, bronze_products=products
    )
    assert result.count() == 5 + 4 + 20 + 20
    assert sorted(rows(result.filter("violating_rows > 0"))) == [
        ("products", "supplierid", "foreign_key", 1),
        ("suppliers", "supplierid", "not_null", 2),
        ("suppliers", "supplierid", "primary_key", 2),
        ("suppliers", "suppliername", "max_length", 1),
        ("suppliers", "suppliername", "not_null", 1),
    ]


def test_value_domains_normalize_only_segments_and_order_statuses(run):
    result = run(
        "value_domains",
        bronze_customers=column("customersegment", " vip", "VIP", "", None),
        bronze_orders=column("orderstatus", "shipped\t"),
        bronze_products=column("productstatus", "active", "Active "),
        bronze_order_items=column("returnstatus", "approved", "approved"),
    )
    normalized = [("VIP", 2), ("", 1), (None, 1), ("SHIPPED\t", 1)]
    unchanged = [("active", 1), ("Active ", 1), ("approved", 2)]
    assert row_multiset(result, "domain_value", "row_count") == row_multiset(
        normalized + unchanged
    )


def test_date_formats_are_validated_by_pattern_only(run):
    dates = {"shipdate": "", "expecteddeliverydate": "2024-01-02\n"}
    orders = [order("O", orderdate="0000-00-00 00:00:00", **dates)]
    products = [
        product("P1", launchdate="31/12/2023 x"),
        product("P2", launchdate="junk"),
    ]
    result = run(
        "date_format_violations", bronze_orders=orders, bronze_products=products
    )
    assert sorted(rows(result)) == [
        ("orders", "O", "expecteddeliverydate", "2024-01-02\n"),
        ("orders", "O", "shipdate", ""),
        ("products", "P1", "launchdate", "31/12/2023 x"),
    ]


def test_timestamp_preview_parses_only_nonstandard_formats(run):
    raw_timestamps = [
        "2024-03-05 13:30:00",
        None,
        "05-mar-2024 12:05AM",
        "20240230000000",
    ]
    raw_timestamps += ["03/05/2024 13:30"] * 2
    result = run(
        "order_timestamp_preview", bronze_orders=column("shipdate", *raw_timestamps)
    )
    assert sorted(rows(result)) == [
        ("shipdate", "03/05/2024 13:30", datetime(2024, 3, 5, 13, 30), 2),
        ("shipdate", "05-mar-2024 12:05AM", datetime(2024, 3, 5, 0, 5), 1),
        ("shipdate", "20240230000000", None, 1),
    ]


def test_label_preview_shows_each_normalization_rule(run):
    labels = {
        "orderstatus": " canceled",
        "shippingmethod": "Std.",
        "paymentmethod": "card x",
    }
    assert sorted(rows(run("order_label_preview", bronze_orders=[labels] * 2))) == [
        ("orderstatus", " canceled", "CANCELLED", 2),
        ("paymentmethod", "card x", "CARD(PAYSTACK/FLUTTERWAVE)", 2),
        ("paymentstatus", None, "UNKNOWN", 2),
        ("shippingmethod", "Std.", "STANDARD", 2),
    ]


def test_number_preview_formats_decimals_with_fixed_scale(run):
    # The phone number is synthetic.
    supplier = {"supplierrating": "4.75 stars", "phone": "1-555-010-0199"}
    totals = column("totalamount_ngn", "0.505", None)
    result = run(
        "amount_rating_phone_preview", bronze_orders=totals, bronze_suppliers=[supplier]
    )
    numbers = [("0.5050", "0.51"), (None, None), ("4.75 stars", "4.7")]
    phone = "1-555-010-0199", "+1 5550100199"
    assert row_multiset(result, "raw_value", "clean_value") == row_multiset(
        [*numbers, phone]
    )


def test_stock_is_invalid_when_non_positive_or_null(run):
    products = [product("P", "outofstock", stock) for stock in (1, 0, -2, None)]
    result = run("invalid_stock_products", direct_products=products)
    assert row_multiset(result, "stockquantity") == row_multiset([(0,), (-2,), (None,)])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("invalid_quantity_lines", ["emptied", "negative", "other case"]),
        ("line_total_mismatches", ["negative", "no total", "slightly off"]),
        ("empty_completed_returns", ["emptied", "no quantity"]),
    ],
)
def test_order_line_checks_handle_boundary_values(run, name, expected):
    lines = {
        "sound": (1, "2.5", "2.5", "Completed"),
        "slightly off": (3, "0.3333", 1, None),
        "no total": (1, None, None, "Completed"),
        "no price": (1, None, 5, None),
        "negative": (-1, 2, 2, "Completed"),
        "emptied": (0, 2, None, "Completed"),
        "other case": (0, 2, None, "completed"),
        "no quantity": (None, 2, None, "Completed"),
    }
    items = [(line_id, "O", "P", *values) for line_id, values in lines.items()]
    assert (
        sorted(row[0] for row in rows(run(name, bronze_order_items=items))) == expected
    )


def test_multiple_invalid_lines_do_not_duplicate_order_rows(run):
    result = run(
        "orders_with_invalid_lines",
        bronze_orders=[order(order_id) for order_id in ("O1", "O1", "O2", "O3", None)],
        bronze_order_items=[
            line(order_id, "P", quantity)
            for order_id, quantity in [
                ("O1", 0),
                ("O1", -1),
                ("O2", None),
                ("O3", 1),
                (None, 0),
            ]
        ],
    )
    assert rows(result, "orderid", "orderstatus") == [("O1", "DELIVERED")] * 2


def test_drilldown_keeps_lines_without_a_product_and_orders_without_lines(run):
    orders = [order("ORD00596", paymentstatus="paid"), order("ORD00597")]
    lines = [line("ORD00596", "P1", -2), line("ORD00596", "?"), line("ORD00597", "P1")]
    result = run(
        "order_drilldown",
        bronze_orders=orders,
        bronze_order_items=lines,
        bronze_products=[
            product("P1", unitprice=-3),
            product("P1", unitprice=4),
            product("P2"),
        ],
    )
    columns = "paymentstatus", "quantity", "unitprice"
    assert row_multiset(result, *columns) == row_multiset(
        [("PAID", -2, 3), ("PAID", -2, 4), ("PAID", 1, None)]
    )
    assert rows(run("order_drilldown", bronze_orders=orders), *columns) == [
        ("PAID", None, None)
    ]


def test_missing_dates_are_counted_per_status_spelling(run):
    orders = [order("O1", "CANCELLED"), order("O2", "Cancelled", shipdate="2024-01-01")]
    orders += [order("O3", "Canceled"), order("O4", **arriving(0))]
    orders += [order("O5", "Cancelled ", expecteddeliverydate="2024-01-01")]
    assert sorted(rows(run("missing_delivery_dates", direct_orders=orders))) == [
        ("canceled", 1),
        ("cancelled", 2),
        ("cancelled ", 1),
    ]
    assert rows(run("undated_cancellations", direct_orders=orders)) == [("O1", None)]


def test_warehouse_treats_cutoff_day_registrations_as_existing_in_all_markets(run):
    customers = [
        {"customerid": c, "registrationdate": f"3/{day}/2024"}
        for c, day in ["A1", "B2"]
    ]
    orders = [
        order("O1", customerid="A", shippingcity=None, **arriving(0)),
        order("O2", customerid="B", shippingcity="Aba", **arriving(4)),
        order("O3", "Cancelled", customerid="B"),
        order("O4", customerid="B", **arriving(2)),
    ]
    result = run(
        "cohort_behavior_all_markets", bronze_orders=orders, bronze_customers=customers
    )
    assert sorted(rows(result)) == [
        ("Existing", 1, 0, 0, 1, 0, 0, None),
        ("New", 1, 1, 100, 3, 1, Decimal("33.33"), Decimal("33.33")),
    ]


def test_order_line_fact_drops_unmatched_lines_and_fans_out_on_duplicate_keys(run):
    result = run(
        "order_line_fact",
        bronze_orders=[order("O1", orderdate="05/31/2024 23:59", **arriving(-2))] * 2,
        bronze_order_items=[line("O1", "P1", -4), line("O1", "P2"), line("O2", "P1")],
        bronze_products=[product("P1", stock=0)],
    )
    columns = "quantity", "productstatus", "stockhealth", "order_month", "delay_days"
    assert (
        rows(result, *columns)
        == [(0, "OUTOFSTOCK", "Zero Stock", date(2024, 5, 1), -2)] * 2
    )


def test_rollup_distinguishes_null_city_from_subtotal(run):
    orders = [
        order("O1", shippingstate="abia ", shippingcity="aba", **arriving(3)),
        order("O2", shippingstate="Abia", shippingcity=" Aba", **arriving(4)),
        order("O3", "Cancelled", shippingstate="Abia", shippingcity=None),
    ]
    totals = 3, 1, 2, 1, Decimal("33.33"), 50
    assert row_multiset(
        run("regional_fulfillment_rollup", bronze_orders=orders)
    ) == row_multiset(
        [
            ("city", "ABIA", "ABA", 2, 0, 2, 1, 0, 50),
            ("city", "ABIA", None, 1, 1, 0, 0, 100, None),
            ("state", "ABIA", None, *totals),
            ("all", None, None, *totals),
        ]
    )


def test_track_definitions_differ_on_each_topic(run):
    result = run(
        "track_definition_gap",
        bronze_customers=[{"customerid": "C1", "registrationdate": "3/1/2024"}],
        bronze_products=[product("P1", "active", 0), product("P2", "OutOfStock", 3)],
        bronze_orders=[order("O1", **arriving(0)), order("O2", **arriving(2))],
        bronze_order_items=column("returnstatus", "Completed", " approved", None),
    )
    assert sorted(rows(result.filter("row_count = 1").drop("row_count"))) == [
        ("late_order", False, False),
        ("late_order", True, False),
        ("new_customer", False, True),
        ("out_of_stock", False, True),
        ("out_of_stock", True, False),
        ("returned_line", False, False),
        ("returned_line", False, True),
        ("returned_line", True, True),
    ]


def test_stockout_report_requires_at_least_101_cancelled_orders(run):
    products = [
        product(p, "OutOfStock", productname=name) for p, name in ["1A", "2a", "3B"]
    ]
    lines = [line(f"O{n}", product_id) for n in range(100) for product_id in "133"]
    result = run(
        "stockout_cancellations",
        direct_orders=[order(f"O{n}", "cancelled") for n in range(101)],
        direct_order_items=[*lines, line("O100", "2")],
        direct_products=products,
    )
    assert rows(result) == [("a", "c", 101)]


def test_top_sellers_are_ranked_by_units_and_reported_by_month(run):
    statuses = {"O0": "Cancelled", "O1": "Shipped", "O2": "Pending"}
    orders = [order(*pair, orderdate="2024-05-20") for pair in statuses.items()]
    lines = [line(order_id, "P0", 3) for order_id in ("O0", "O1", "O2", "undated")]
    lines += [line("O0", "P0", 0), *(line("O1", f"P{n}") for n in [*[1] * 9, 2, 3, 4])]
    result = run(
        "top_seller_stockouts",
        direct_orders=[*orders, order("undated")],
        direct_order_items=lines,
        direct_products=[product(f"P{n}", "outofstock") for n in range(5)],
    )
    assert row_multiset(result) == row_multiset(
        [(date(2024, 5, 1), 3, 3, 1, Decimal("33.33")), (None, 1, 1, 0, 0)]
    )


def test_average_stock_is_weighted_by_market_order_lines(run):
    result = run(
        "market_average_stock",
        direct_orders=[order("O1"), order("O2", shippingcity="Port Harcourt ")],
        direct_order_items=[
            *(line("O1", product_id) for product_id in "aabc"),
            line("O2", "a"),
        ],
        direct_products=[
            product(p, stock=n) for p, n in [("a", 10), ("b", -3), ("c", None)]
        ],
    )
    assert rows(result) == [(Decimal("5.67"),)]


def test_stock_cover_uses_90_day_demand_window(run):
    order_dates = {
        "last": "2024-12-31 08:00",
        "first": "2024-10-03",
        "early": "2024-10-02 23:59",
    }
    order_dates["undated"] = None
    result = run(
        "stock_cover_days",
        direct_orders=[
            order(order_id, "Cancelled", orderdate=day)
            for order_id, day in order_dates.items()
        ],
        direct_order_items=[
            *(line(order_id, "P1", 4) for order_id in order_dates),
            line("last", "P2", -1),
        ],
        direct_products=[product("P1", stock=5), product("P2", stock=-5)],
    )
    assert sorted(rows(result)) == [
        ("P1", "S", 5, 8, Decimal("56.3")),
        ("P2", "S", 0, 0, None),
    ]


def test_suppliers_with_equal_return_rates_share_a_rank(run):
    returns = [
        ("a", "Approved"),
        ("a", None),
        ("b", "COMPLETED"),
        ("b", "Rejected"),
        ("c", None),
    ]
    lines = [
        line("O1", product_id, returnstatus=status) for product_id, status in returns
    ]
    result = run(
        "supplier_return_ranking",
        direct_orders=[order("O1", "returned"), order("O2", "Shipped")],
        direct_order_items=[*lines, line("O2", "c", returnstatus="Approved")],
        direct_products=[product(p, supplierid=p, category=" Toys") for p in "abc"],
    )
    assert sorted(rows(result)) == [
        ("toys", "a", 2, 1, 50, 40, 1),
        ("toys", "b", 2, 1, 50, 40, 1),
        ("toys", "c", 1, 0, 0, 40, 3),
    ]


def test_direct_track_treats_cutoff_day_registrations_as_new(run):
    customers = [
        ("new", "", "2024-03-01"),
        ("old", "", "2024-02-29 23:59"),
        ("undated", "", None),
    ]
    orders = [
        ("new", "CANCELLED"),
        ("new", "cancelled"),
        ("new", "Canceled"),
        ("old", "x"),
    ]
    orders += [("undated", "x"), ("unknown", "cancelled")]
    tables = {
        "direct_customers": customers,
        "direct_orders": [
            order(f"O{n}", s, customerid=c) for n, (c, s) in enumerate(orders)
        ],
    }
    assert rows(run("new_customer_count", **tables)) == [(1,)]
    assert rows(run("new_customer_cancel_rate", **tables)) == [(Decimal("66.67"),)]
    z_score = pytest.approx(2 / 3 / math.sqrt(0.4 * 0.6 * (1 / 3 + 1 / 2)))
    assert rows(run("cohort_cancel_gap", **tables)) == [
        ("port harcourt", 3, 2, 2, 0, z_score)
    ]


def test_retention_uses_calendar_months_and_includes_inactive_customers(run):
    orders = [
        ("a", "2024-01-02"),
        ("a", "2024-02-01"),
        ("a", "2024-02-02"),
        ("b", "2024-02-29"),
    ]
    orders += [("c", "2023-12-31"), ("c", None)]
    result = run(
        "cohort_retention",
        direct_customers=[(customer, "", "2024-01-31") for customer in "abc"],
        direct_orders=[
            order(day, customerid=customer, orderdate=day) for customer, day in orders
        ],
    )
    assert sorted(rows(result)) == [
        (date(2024, 1, 1), 0, 3, 1, Decimal("33.33")),
        (date(2024, 1, 1), 1, 3, 2, Decimal("66.67")),
    ]


def test_delay_histogram_is_sorted_by_descending_frequency(run):
    orders = [order("O", **arriving(days)) for days in (20, -3, -3, -3, 0)] + [
        order("undated")
    ]
    orders.append(
        order("O", **arriving(0) | {"actualdeliverydate": "2024-06-10 23:59"})
    )
    assert rows(run("delay_histogram", direct_orders=orders)) == [
        (-3, 3),
        (0, 2),
        (20, 1),
    ]
