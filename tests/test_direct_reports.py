"""Test direct-track reports against hand-computed and brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from quayside.reports import (
    baskets,
    customers,
    delays,
    first_orders,
    inventory,
    markets,
    outliers,
    stockouts,
    suppliers,
)
from quayside.sources.tables import direct_tables
from quayside.sql_definitions import build_statement
from tests.support import row_multiset, direct, rows, run_duckdb_query

EXPECTED_DELIVERY_DATE = datetime(2024, 6, 1)
NEW_CUSTOMER = ("C1", "", "2024-03-01")


def order(order_id, status="Delivered", delay=None, **overrides):
    record = {
        "orderid": order_id,
        "customerid": "C1",
        "orderstatus": status,
        "shippingcity": "PORT harcourt",
        "shippingmethod": "Bus",
        "totalamount_ngn": 10,
    }
    if delay is not None:
        record["expecteddeliverydate"] = EXPECTED_DELIVERY_DATE
        record["actualdeliverydate"] = EXPECTED_DELIVERY_DATE + timedelta(
            days=delay, hours=10
        )
    return record | overrides


def product(product_id, status="OutOfStock", stock=0):
    record = {"productid": product_id, "productname": product_id, "category": "c"}
    return record | {
        "supplierid": "S1",
        "productstatus": status,
        "stockquantity": stock,
    }


def make_delayed_orders(spark, delays_by_method):
    records = [
        order(f"{method}{number}", delay=delay, shippingmethod=method)
        for method, days in delays_by_method.items()
        for number, delay in enumerate(days)
    ]
    return direct(spark, orders=records).orders


def test_delay_statistics_use_population_stddev(spark):
    orders = make_delayed_orders(spark, {"a": [1], "A": [3], "b": [30, 31], "c": [-31]})
    half = Decimal("0.5")
    assert row_multiset(delays.delay_by_shipping_method(orders)) == row_multiset(
        [("a", 2, 1), ("b", 30 + half, half), ("c", -31, 0)]
    )
    assert row_multiset(
        delays.trimmed_delay_by_shipping_method(orders)
    ) == row_multiset([("a", 2, 1), ("b", 30, 0), ("c", None, None)])


def clipped(values):
    sample, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(sample), statistics.pvariance(sample)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(sample):
            n_outliers = len(values) - len(sample)
            return (
                len(sample),
                n_outliers,
                iterations,
                min(sample),
                max(sample),
                float(mean),
                variance**0.5,
            )
        sample, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(3)
    samples = {
        "heavy tail": [
            int(rng.paretovariate(1.1)) * rng.choice([-1, 1]) for _ in range(800)
        ],
        "exactly three sigmas": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "equal": [4, 4],
        "single": [-7],
    }
    expected = [(method, *clipped(values)) for method, values in samples.items()]
    assert max(row[3] for row in expected) > 3
    assert row_multiset(
        outliers.delay_outlier_clipping(make_delayed_orders(spark, samples))
    ) == row_multiset(expected)


def test_delay_bucket_boundaries(spark):
    orders = make_delayed_orders(spark, {"bus": [0, 1, 3, 4, 7, 8]})
    buckets = customers.delay_buckets(
        orders, direct(spark, customers=[NEW_CUSTOMER]).customers
    )
    assert dict(rows(buckets, "delay_bucket", "total_orders")) == {
        "On time / Early": 1,
        "0-3 days late": 2,
        "4-7 days late": 2,
        "8+ days late": 1,
    }


def test_repeat_rate_includes_delays_in_other_cities(spark):
    tables = direct(
        spark,
        customers=[NEW_CUSTOMER, ("C2", "", "2024-05-01")],
        orders=[
            order("O1", "Pending"),
            order("O2", delay=4, shippingcity="Aba"),
            order("O3", "Cancelled", delay=9, customerid="C2"),
        ],
    )
    assert rows(customers.repeat_rate_by_delay(tables.orders, tables.customers)) == [
        (1, 1, 0, 0)
    ]


def test_repeat_rate_counts_second_orders_within_ninety_days(spark):
    first_order_at = datetime(2024, 1, 1, 23)
    tables = direct(
        spark,
        customers=[NEW_CUSTOMER, ("C2",), ("C3",)],
        orders=[
            order("O9", delay=0, orderdate=first_order_at),
            order("O10", "Cancelled", orderdate=first_order_at),
            order("O2", delay=4, customerid="C2", orderdate=first_order_at),
            order("O3", customerid="C2", orderdate=first_order_at + timedelta(days=90)),
            order("O4", delay=3, customerid="C3", orderdate=first_order_at),
            order(
                "O5",
                customerid="C3",
                orderdate=first_order_at + timedelta(days=90, hours=1),
            ),
        ],
    )
    assert row_multiset(
        first_orders.first_order_repeat_rate(tables.orders, tables.customers)
    ) == row_multiset(
        [("New", "cancelled", 1, 1, 100), ("Existing", "late", 1, 1, 100)]
        + [("Existing", "on_time", 1, 0, 0)]
    )


def test_second_order_curve_right_censors_recent_customers(spark):
    order_days = {"C1": [0, 2], "C2": [0, 10], "C3": [0], "C4": [5]}
    tables = direct(
        spark,
        customers=[(customer,) for customer in order_days],
        orders=[
            order(
                f"{customer}-{day}",
                customerid=customer,
                orderdate=EXPECTED_DELIVERY_DATE + timedelta(day),
            )
            for customer, days in order_days.items()
            for day in days
        ],
    )
    curve = first_orders.second_order_curve(tables.orders, tables.customers)
    assert row_multiset(curve.drop("cohort", "first_outcome")) == row_multiset(
        [(2, 4, 1, 0.25), (10, 2, 1, 0.625)]
    )


def test_cohort_late_gap_ignores_orders_without_delivery_dates(spark):
    delays_by_customer = {"C1": [4, 4, None], "C2": [3, -1]}
    tables = direct(
        spark,
        customers=[NEW_CUSTOMER, ("C2",)],
        orders=[
            order(f"{customer}-{n}", delay=delay, customerid=customer)
            for customer, customer_delays in delays_by_customer.items()
            for n, delay in enumerate(customer_delays)
        ],
    )
    gap = customers.cohort_late_gap(tables.orders, tables.customers)
    assert rows(gap) == [("port harcourt", 2, 2, 2, 0, 2.0)]


def test_late_orders_are_attributed_to_stage_with_largest_overrun(spark):
    def make_shipped_order(order_id, handling_days, delay):
        ordered_at = EXPECTED_DELIVERY_DATE - timedelta(days=3)
        timestamps = {
            "orderdate": ordered_at,
            "shipdate": ordered_at + timedelta(handling_days),
        }
        return order(
            order_id,
            delay=delay,
            actualdeliverydate=EXPECTED_DELIVERY_DATE + timedelta(delay),
            **timestamps,
        )

    bus_orders = [
        make_shipped_order("O1", 1, delay=0),
        make_shipped_order("O2", 4, delay=4) | {"shippingmethod": " bus "},
    ]
    invalid_orders = [make_shipped_order("O3", 9, delay=0), order("O4", delay=5)]
    late_barge_orders = [
        make_shipped_order(f"B{n}", 1, delay=40) | {"shippingmethod": "Barge"}
        for n in range(2)
    ]
    tables = direct(spark, orders=bus_orders + invalid_orders + late_barge_orders)
    assert sorted(rows(delays.late_delivery_stages(tables.orders).drop("city"))) == [
        ("barge", 0, 2, 0, None, 24, None, 42 * 24, "transit"),
        ("bus", 2, 2, 2, 24, 96, 48, 72, "handling"),
    ]


def test_only_cancellations_above_baseline_are_attributed_to_stockouts(spark):
    cases = [(["out"], "Cancelled")] * 3 + [
        (["out"], "Delivered"),
        (["in"], "Cancelled"),
    ]
    cases += [(["in", "unknown"], "Delivered")] * 3 + [
        (["in", "in", "out"], "Cancelled")
    ]
    tables = direct(
        spark,
        products=[product("out"), product("in") | {"productstatus": None}],
        orders=[order(f"O{n}", status) for n, (_, status) in enumerate(cases)],
        order_items=[
            (f"L{n}-{line}", f"O{n}", item, 1)
            for n, (items, _) in enumerate(cases)
            for line, item in enumerate(items)
        ],
    )
    inputs = tables.orders, tables.order_items, tables.products
    small, large = sorted(
        rows(stockouts.stockout_excess_cancellations(*inputs, prior_orders=4))
    )
    # The pooled rate is 1.5 / 5. The small-basket baseline shrinks towards it, giving 2.2 / 8.
    # The large-basket class has no control orders, so it uses the pooled rate alone.
    assert small[:8] == (1, 4, 3, 4, 1, 75, 25, pytest.approx(3 - 4 * 0.275))
    assert large[:8] == (2, 1, 1, 0, 0, 100, None, pytest.approx(1 - 0.3))
    assert small[8:] + large[8:] == pytest.approx(
        (-0.121, 3.921, -0.198, 1.598), abs=0.001
    )


def test_scorecard_counts_morning_delivery_on_expected_date_as_late(spark):
    tables = direct(
        spark,
        suppliers=[("S1", "Acme")],
        products=[product("P1", stock=-1)],
        customers=[NEW_CUSTOMER],
        orders=[order("O1", "CANCELLED", delay=0)],
        order_items=[("L1", "O1", "P1", 1, 1, 1, "approved"), ("L2", "O1", "P1", 1, 1)],
    )
    assert rows(suppliers.supplier_scorecard(tables)) == [
        ("S1", "Acme", 1, 2, 2, 2, 2, 2, 1, 1, 0)
    ]


def test_backorder_allocation_is_fifo(spark):
    tables = direct(
        spark,
        products=[product("P1", stock=5)],
        orders=[
            order("O1", "Pending"),
            order("O2", "processing", orderdate="2024-01-01"),
        ],
        order_items=[
            ("L1", "O1", "P1", 1),
            ("L9", "O2", "P1", 4),
            ("L10", "O2", "P1", 3),
        ],
    )
    result = inventory.backorder_allocation(
        tables.orders, tables.order_items, tables.products
    )
    assert row_multiset(
        result, "orderitemid", "allocated_units", "short_units"
    ) == row_multiset([("L10", 3, 0), ("L9", 2, 2), ("L1", 0, 1)])


def test_products_with_equal_losses_share_rank_and_percentage(spark):
    losses = {"P1": 50, "P2": 20, "P3": 20, "P4": 10}
    tables = direct(
        spark,
        products=[product(name) for name in losses],
        orders=[order("O1", "Cancelled")],
        order_items=[(name, "O1", name, 1, loss) for name, loss in losses.items()],
    )
    result = stockouts.stockout_lost_revenue(
        tables.orders, tables.order_items, tables.products
    )
    assert row_multiset(
        result, "productid", "loss_rank", "cumulative_percent"
    ) == row_multiset([("P1", 1, 50), ("P2", 2, 90), ("P3", 2, 90), ("P4", 4, 100)])


def test_orders_stay_in_backlog_until_delivery_or_last_order_date(spark):
    tables = direct(
        spark,
        orders=[
            order(
                "O1",
                "Shipped",
                orderdate="2024-01-01",
                expecteddeliverydate="2024-01-02",
            ),
            order("O2", orderdate="2024-01-01", actualdeliverydate="2024-01-02 18:00"),
            order("O3", orderdate="2024-01-02", actualdeliverydate="2024-01-01"),
            order("O4", "Cancelled", orderdate="2024-01-03"),
        ],
    )
    assert sorted(
        row[1:] for row in rows(markets.daily_open_backlog(tables.orders))
    ) == [
        (date(2024, 1, 1), 2, 0),
        (date(2024, 1, 2), 1, 0),
        (date(2024, 1, 3), 1, 1),
    ]


def test_growth_is_null_after_a_month_without_orders(spark):
    days = ["2023-12-01", "2023-12-31", "2024-01-01", "2024-03-01"]
    tables = direct(spark, orders=[order(day, orderdate=day) for day in days])
    growth = markets.monthly_market_growth(tables.orders)
    assert dict(rows(growth, "order_month", "growth_percent")) == {
        date(2023, 12, 1): None,
        date(2024, 1, 1): -50,
        date(2024, 3, 1): None,
    }


@pytest.mark.parametrize("tile_size", [1, 4])
def test_basket_pairs_are_independent_of_tile_size(spark, odd_dir, tile_size):
    tables = direct_tables(spark, odd_dir)
    inputs = tables.orders, tables.order_items, tables.products
    _, expected = run_duckdb_query(odd_dir, build_statement("stockout_basket_pairs"))
    assert expected
    assert row_multiset(
        baskets.stockout_basket_pairs(*inputs, tile_size=tile_size)
    ) == row_multiset(expected)


@pytest.mark.parametrize("data", ["shop_dir", "odd_dir"])
def test_restock_list_matches_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    lines_sql = (
        f"({build_statement('_shop_lines')}) WHERE stockout AND cancelled AND in_market"
    )
    orders_by_product = defaultdict(set)
    for product_id, order_id in run_duckdb_query(
        data_dir, f"SELECT productid, orderid FROM {lines_sql}"
    )[1]:
        orders_by_product[product_id].add(order_id)
    expected, covered = [], set()
    for rank in range(1, 11):
        best_product = min(
            orders_by_product,
            key=lambda name: (-len(orders_by_product[name] - covered), name),
        )
        if newly_covered := orders_by_product[best_product] - covered:
            covered |= newly_covered
            expected.append((rank, best_product, len(newly_covered), len(covered)))

    tables = direct_tables(spark, data_dir)
    result = stockouts.restock_priority_list(
        tables.orders, tables.order_items, tables.products
    )
    assert rows(result) == expected
