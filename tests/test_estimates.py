"""Test sketch-based approximate reports against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from quayside.reports import estimates, queries
from quayside.sql_definitions import build_statement
from tests.support import direct, rows, run_duckdb_query


@pytest.fixture(params=["large_shop_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_affected_customer_counts_are_within_five_percent(spark, folder):
    _, exact = run_duckdb_query(
        folder,
        f"""SELECT supplierid, period, count(*), count(DISTINCT customerid)
            FROM ({build_statement("_shop_lines")}),
                 unnest([strftime(orderdate, '%Y-%m'), 'all']) AS periods(period)
            WHERE stockout AND cancelled AND orderdate IS NOT NULL
            GROUP BY ALL""",
    )
    approx_rows = rows(queries.approx_customers_hit_by_stockouts(spark, folder))
    approx = {row[:2]: row[2:] for row in approx_rows}
    assert len(approx) == len(exact) > 0
    for supplier, period, line_count, customer_count in exact:
        assert approx[supplier, period] == (
            line_count,
            pytest.approx(customer_count, rel=0.05),
        )


def test_lead_time_percentile_rank_error_is_within_half_a_percent(spark, folder):
    _, exact = run_duckdb_query(
        folder,
        """SELECT lower(shippingcity), lower(shippingmethod),
                  list_sort(list(date_sub('minute', orderdate, actualdeliverydate)))
           FROM direct_orders
           WHERE actualdeliverydate >= orderdate
           GROUP BY ALL""",
    )
    approx = {
        row[:2]: row[2:]
        for row in rows(queries.approx_lead_time_percentiles(spark, folder))
    }
    assert len(approx) == len(exact) > 0
    for city, method, minutes in exact:
        order_count, *percentiles = approx[city, method]
        assert order_count == len(minutes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in minutes
            assert bisect_left(minutes, estimate) / order_count <= quantile + 0.005
            assert bisect_right(minutes, estimate) / order_count >= quantile - 0.005


def assert_frequent_products(approx, exact):
    total = sum(exact.values())
    assert (
        set(approx)
        >= {product_id for product_id, count in exact.items() if count >= 0.002 * total}
        != set()
    )
    for product_id, estimate in approx.items():
        assert exact[product_id] >= 0.001 * total
        assert abs(estimate - exact[product_id]) <= 0.0005 * total


def test_finds_all_frequently_cancelled_products(spark, folder):
    _, exact = run_duckdb_query(
        folder,
        """SELECT productid, count(*) FROM direct_order_items JOIN direct_orders USING (orderid)
           WHERE lower(orderstatus) = 'cancelled' GROUP BY ALL""",
    )
    approx = dict(rows(queries.approx_top_cancelled_products(spark, folder)))
    assert_frequent_products(approx, dict(exact))


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = F.when(row_id % 2 == 0, row_id).otherwise(-F.floor(F.sqrt(row_id)))
    items = spark.range(400_000).select(
        F.lit("O1").alias("orderid"), product_id.cast("string").alias("productid")
    )
    hot_key_items = items.limit(2_000).withColumn("productid", F.lit("hot"))
    items = items.unionByName(hot_key_items)
    orders = direct(
        spark, orders=[{"orderid": "O1", "orderstatus": "Cancelled"}]
    ).orders
    approx = dict(rows(estimates.approx_top_cancelled_products(orders, items)))
    assert_frequent_products(approx, dict(rows(items.groupBy("productid").count())))
