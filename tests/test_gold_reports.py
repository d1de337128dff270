"""Test the gold reports against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from quayside.cleansing.silver import build_silver_tables
from quayside.reports import gold
from tests.support import row_multiset, bronze, rows

CITY = "Port Harcourt"


def order(order_id, status="Delivered", delay=None, **overrides):
    record = {"orderid": order_id, "orderstatus": status, "shippingcity": CITY}
    if delay is not None:
        expected_date = date(2024, 6, 1)
        record["expecteddeliverydate"] = str(expected_date)
        record["actualdeliverydate"] = f"{expected_date + timedelta(delay)} 10:00:00"
    return record | overrides


def make_market_tables(spark, demand, city=CITY):
    """Build silver tables from (non-cancelled, cancelled) line counts per product.

    Product '?' is omitted from the products table.
    """
    order_items = [
        ("L", order_id, product_id)
        for product_id, counts in demand.items()
        for order_id, count in zip(("kept", "lost"), counts, strict=True)
        for _ in range(count)
    ]
    raw_tables = bronze(
        spark,
        orders=[
            order("kept", shippingcity=city),
            order("lost", "canceled", shippingcity=city),
        ],
        order_items=order_items,
        products=[{"productid": p, "stockquantity": 0} for p in demand if p != "?"],
    )
    silver = build_silver_tables(raw_tables)
    return silver.orders, silver.order_items, silver.products


SLOW_SELLERS = {name: (1, 0) for name in "WXYZ"}


def test_excludes_all_products_tied_at_demand_cutoff(spark):
    demand = {"A": (0, 9), "B": (0, 9), "C": (0, 5), "D": (0, 4), "E": (0, 1)}
    assert (
        rows(gold.top_demand_cancelled_products(*make_market_tables(spark, demand)))
        == []
    )


def test_cancel_rate_threshold_is_exclusive(spark):
    tables = make_market_tables(spark, {"A": (8, 2), **SLOW_SELLERS})
    assert rows(gold.top_demand_cancelled_products(*tables)) == []
    lower_threshold_df = gold.top_demand_cancelled_products(*tables, min_rate=19.99)
    assert rows(lower_threshold_df, "productid") == [("A",)]


def test_unknown_products_count_only_towards_market_total(spark):
    tables = make_market_tables(spark, {"A": (3, 20), "?": (133, 0), **SLOW_SELLERS})
    rate = Decimal("86.96")
    assert rows(gold.top_demand_cancelled_products(*tables)) == [
        ("A", None, 23, Decimal("14.38"), rate, 20, rate, 0, 0, 0)
    ]


def test_product_reports_sort_by_volume_or_cancel_rate(spark):
    tables = make_market_tables(spark, {"A": (10, 6), "B": (0, 4), "C": (0, 3)})
    by_volume_df = gold.top_demand_cancelled_products(*tables, top_percent=100)
    by_rate_df = gold.top_demand_by_cancel_rate(*tables, top_percent=100)
    assert [row[0] for row in rows(by_volume_df)] == ["A", "B", "C"]
    assert [row[0] for row in rows(by_rate_df)] == ["C", "B", "A"]


def test_special_characters_in_city_name_are_safe_in_sql(spark):
    city = "N'Djamena \\ {orders} $city ${env:HOME} --"
    tables = make_market_tables(spark, {"A": (0, 2), **SLOW_SELLERS}, city)
    assert rows(
        gold.top_demand_cancelled_products(*tables, city=city), "productid"
    ) == [("A",)]


def test_late_delivery_uses_baseline_delay_across_all_cities(spark):
    silver = build_silver_tables(
        bronze(
            spark,
            customers=[
                {"customerid": "C1", "registrationdate": "3/1/2024 23:59"},
                {"customerid": "C2", "registrationdate": "3/2/2024"},
            ],
            orders=[
                order("elsewhere", delay=1, shippingcity="Aba"),
                order("early", delay=-9, customerid="C1"),
                order("usual", delay=2, customerid="C1"),
                order("late", delay=3, customerid="C2"),
                order("waiting", customerid="C2", expecteddeliverydate="2024-06-01"),
                order("undated", "cancelled", customerid="C2"),
                order("unpromised", customerid="C2", actualdeliverydate="2024-06-01"),
                order("stranger", customerid="C3"),
            ],
        )
    )
    statuses_df = gold.order_delivery_status(silver.orders, silver.customers)
    assert row_multiset(
        statuses_df, "orderid", "cohort", "delivery_status"
    ) == row_multiset(
        [
            ("early", "Existing", "Intime delivey"),
            ("usual", "Existing", "Intime delivey"),
            ("late", "New", "Late delivery"),
            ("waiting", "New", "Not deliverd"),
            ("undated", "New", "Cancelled"),
            ("unpromised", "New", "Intime delivey"),
        ]
    )
    assert row_multiset(
        gold.cohort_behavior(silver.orders, silver.customers)
    ) == row_multiset(
        [("Existing", 1, 1, 100, 2, 0, 0, None), ("New", 1, 1, 100, 4, 1, 25, 25)]
    )


def test_counts_duplicate_key_matches_without_join_explosion(spark):
    num_copies = 3_000
    product = {
        "productid": "P",
        "supplierid": "S",
        "stockquantity": 1,
        "productstatus": "active",
    }
    silver = build_silver_tables(
        bronze(
            spark,
            orders=[order("O", "cancelled", delay=0, paymentstatus="paid")]
            * num_copies,
            order_items=[("L", "O", "P")] * num_copies,
            products=[product] * num_copies,
            suppliers=[("S",)] * num_copies,
        )
    )
    tables = silver.orders, silver.order_items, silver.products, silver.suppliers
    num_matches = num_copies**4
    assert rows(gold.supplier_fulfillment(*tables)) == [
        ("S", num_matches, 0, num_matches, *[0] * 6)
    ]
    any_payment_df = gold.supplier_fulfillment(*tables, any_payment=True)
    assert rows(any_payment_df, "cancel_dueto_notpaid") == [(num_matches,)]
