"""Data quality checks on data with injected defects. All emails and phone numbers are synthetic."""

from decimal import Decimal

import pytest

from quayside.cleansing.silver import build_silver_tables
from quayside.quality import audit, duplicates, keys, orders, previews, products
from quayside.storage.snapshots import Snapshots
from tests.support import row_multiset, bronze, direct, make_df, rows, settings


@pytest.mark.parametrize(
    ("parents", "expected"),
    [(["1"], ["2", "2"]), (["1", None], []), ([], ["1", "2", "2", None])],
)
def test_orphans_follow_sql_not_in_semantics(spark, parents, expected):
    child_df = make_df(spark, "k string", [("1",), ("2",), ("2",), (None,)])
    result = keys.orphans(
        child_df, make_df(spark, "k string", [(p,) for p in parents]), "k"
    )
    assert row_multiset(result) == row_multiset([(key,) for key in expected])


def test_negative_price_check_returns_each_row_of_affected_product_once(spark):
    prices = [("P1", -1), ("P1", -1), ("P1", 5), ("P2", 5), (None, -1)]
    raw = bronze(
        spark, products=[{"productid": p, "unitprice": price} for p, price in prices]
    )
    result = products.negative_price_products(raw.products)
    assert row_multiset(result, "productid", "unitprice") == row_multiset(prices[:3])


@pytest.mark.parametrize(
    "overrides",
    [{}, {"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "64"}],
    ids=["roomy filter", "overfull filter"],
)
def test_orders_with_invalid_lines_is_exact_regardless_of_bloom_filter_size(
    spark, overrides
):
    invalid_ids = ["", "é", "O1", *(f"O{number}" for number in range(500))]
    other_ids = [None, " ", "o1", "O1 ", "valid", "unknown", "no lines"]
    lines = [(order_id, 0) for order_id in invalid_ids]
    lines += [
        ("O2", -1),
        ("O2", 3),
        (None, 0),
        ("valid", 1),
        ("unknown", None),
        ("no order", 0),
    ]
    raw = bronze(
        spark,
        orders=[{"orderid": order_id} for order_id in invalid_ids + other_ids],
        order_items=[
            {"orderid": order_id, "quantity": quantity} for order_id, quantity in lines
        ],
    )
    with settings(spark, overrides):
        result = orders.orders_with_invalid_lines(raw.orders, raw.order_items)
        assert row_multiset(result, "orderid") == row_multiset(
            [(order_id,) for order_id in invalid_ids]
        )
    assert result.schema == raw.orders.schema


@pytest.mark.parametrize(
    "lines", [[], [{"orderid": "O1", "quantity": 1}], [{"quantity": 0}]]
)
def test_orders_without_matching_invalid_lines_are_excluded(spark, lines):
    raw = bronze(spark, orders=[{"orderid": "O1"}, {}], order_items=lines)
    assert rows(orders.orders_with_invalid_lines(raw.orders, raw.order_items)) == []


@pytest.mark.parametrize(
    ("order_id", "named_as"),
    [("7", "7L"), ("'07'", "7"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_invalid_line_join_respects_type_coercion_and_collation(
    spark, order_id, named_as
):
    order_df = spark.sql(f"SELECT {order_id} AS orderid")
    line_df = spark.sql(f"SELECT {named_as} AS orderid, 0 AS quantity")
    assert rows(orders.orders_with_invalid_lines(order_df, line_df)) == rows(order_df)


def test_order_totals_are_reconciled_exactly(spark):
    amounts = {"shippingcost_ngn": 5, "discountamount_ngn": 1, "totalamount_ngn": 30}
    raw = bronze(
        spark,
        orders=[
            {"orderid": "O1", **amounts},
            {"orderid": "O2"},
            {"orderid": None, **amounts},
        ],
        order_items=[
            {"orderid": "O1", "totalitemprice_ngn": "25.0001"},
            {"orderid": "O1"},
            {"orderid": None, "totalitemprice_ngn": 7},
        ],
    )
    result = orders.reconcile_order_totals(
        build_silver_tables(raw).orders, raw.order_items
    )
    assert row_multiset(
        result, "orderid", "line_count", "difference_ngn"
    ) == row_multiset([("O1", 2, Decimal("0.9999")), ("O2", 0, None), (None, 0, 26)])


def test_cleansing_losses_distinguish_filled_from_lost_values(spark):
    customers = [
        {"customerid": "C1", "phone": "123"},
        {"customerid": "C2", "phone": None, "postalcode": "1"},
        {"customerid": "C2D", "phone": "123"},
    ]
    losses = previews.cleansing_losses(bronze(spark, customers=customers))
    counts_by_column = {row[:2]: row[2:] for row in rows(losses)}
    assert len(counts_by_column) == 55
    assert counts_by_column["customers", "phone"] == (2, 1, 1, 0, 1, 2)
    assert counts_by_column["customers", "postalcode"] == (2, 1, 1, 1, 0, 0)


def test_audit_counts_a_row_once_per_check_and_stores_findings(spark, tmp_path):
    order = {
        "orderid": "O1",
        "customerid": "C1",
        "shippingmethod": " a",
        "paymentmethod": "b ",
    }
    raw = bronze(spark, customers=[("C1",)], orders=[order, order])
    summary = audit.audit(spark, raw, str(tmp_path))
    assert summary.count() == 15
    assert row_multiset(summary.filter("NOT passed")) == row_multiset(
        [
            ("duplicate_keys", "orders", 2, 2, False),
            ("padded_values", "orders", 2, 2, False),
        ]
    )
    assert {check_dir.name for check_dir in tmp_path.iterdir()} == set(audit.CHECKS)
    findings_df = Snapshots(spark, str(tmp_path / "padded_values")).read()
    assert row_multiset(findings_df, "raw_value", "row_count") == row_multiset(
        [(" a", 2), ("b ", 2)]
    )


def test_duplicate_customers_cluster_transitively_by_email_and_phone(spark):
    contacts = [
        ("C9", " A@shop.test", None),
        ("C10", "a@shop.test", "555-010-0001"),
        ("C2D", "unknown", "(555) 010 0001"),
        ("C2D", "b@shop.test", None),
        ("C3", "b@shop.test", "12345"),
        ("C4", "unknown", "12345"),
        (None, "b@shop.test", "555-010-0002"),
        ("C5", None, "555-010-0002"),
    ]
    columns = ("customerid", "email", "phone")
    raw = bronze(
        spark, customers=[dict(zip(columns, row, strict=True)) for row in contacts]
    )
    expected = [(customer_id, "C10", 4) for customer_id in ("C9", "C10", "C2D", "C3")]
    expected += [("C4", "C4", 1), ("C5", "C5", 1)]
    assert row_multiset(
        duplicates.duplicate_customer_clusters(raw.customers)
    ) == row_multiset(expected)


def test_watchlist_check_finds_missing_and_stale_entries(spark):
    stocks = {
        "listed": [-1] * 10,
        "new": [-1] * 10,
        "mended": [5] * 40,
        "fine": [0] * 40 + [None],
    }
    product_rows = [
        {"supplierid": s, "stockquantity": n}
        for s, levels in stocks.items()
        for n in levels
    ]
    raw = bronze(spark, products=product_rows)
    result = products.stock_watchlist_check(raw.products, ["listed", "mended"])
    assert row_multiset(result, "supplierid", "stock_rows", "advice") == row_multiset(
        [
            ("listed", 10, "keep"),
            ("new", 10, "add"),
            ("mended", 40, "drop"),
            ("fine", 40, None),
        ]
    )


def test_order_date_conflicts_ignore_time_of_day(spark):
    same_day_order = (
        "O1",
        "C1",
        "2024-05-02 18:00",
        "2024-05-02 09:00",
        "2024-05-02",
        None,
    )
    conflicting_order = (
        "O2",
        "C1",
        "2024-05-02",
        "2024-05-03",
        "2024-05-09",
        "2024-04-30",
    )
    tables = direct(spark, orders=[same_day_order, conflicting_order])
    assert row_multiset(orders.order_date_conflicts(tables.orders)) == row_multiset(
        [("O2", "delivered_before_ordered", 2), ("O2", "delivered_before_shipped", 3)]
    )


def test_market_spelling_variants_report_matches_per_track(spark):
    cities = [
        "Port Harcourt",
        "PORT HARCOURT",
        " port-harcourt",
        "Port Hacourt",
        "Portland",
        None,
    ]
    cities += ["PH", "Port Harcourt - note"]
    raw = bronze(spark, orders=[{"shippingcity": city} for city in cities])
    variants = orders.market_spelling_variants(raw.orders).drop(
        "total_orders", "cancelled_orders"
    )
    assert row_multiset(variants) == row_multiset(
        [
            ("Port Harcourt", 0, "same_letters", True, True),
            ("PORT HARCOURT", 0, "same_letters", False, True),
            (" port-harcourt", 0, "same_letters", False, False),
            ("Port Hacourt", 1, "typo", False, False),
            ("PH", 10, "initials", False, False),
            ("Port Harcourt - note", 4, "starts_with", False, False),
            ("Portland", 7, "other", False, False),
            (None, None, "other", None, None),
        ]
    )
