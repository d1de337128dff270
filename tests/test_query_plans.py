"""Tests for physical plan properties that determine how the jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.cleansing.silver import build_silver_tables
from quayside.defaults import SCORING_START
from quayside.jobs import get_all_jobs, get_area_jobs
from quayside.models import features
from quayside.plans.constraints import enforce_constraints
from quayside.quality import audit, keys, orders
from quayside.reports import (
    comparisons,
    customers,
    gold,
    inventory,
    stockouts,
    suppliers,
)
from quayside.reports.order_lines import join_order_lines
from quayside.schemas import CONSTRAINTS
from quayside.sources import direct_feeds
from quayside.sources.archive import restore_to_scratch
from quayside.sources.tables import Tables, bronze_tables, direct_tables
from quayside.storage.scratch import materialize
from tests.support import final_plan, settings

JOBS = get_all_jobs()

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's default AQE skew join rules, with size thresholds scaled down to the test data.
SMALL_PARTITIONS = NO_BROADCASTS | {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("name", get_area_jobs("cleansing"))
def test_cleansing_does_not_shuffle(spark, shop_dir, name):
    assert "Exchange" not in final_plan(JOBS[name](spark, shop_dir))


def test_product_report_pushes_down_market_filter_and_prunes_columns(spark, shop_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(JOBS["top_demand_cancelled_products"](spark, shop_dir))
    assert "EqualTo(shippingcity,Port Harcourt)" in plan
    assert "ReadSchema: struct<orderid:string,productid:string>" in plan
    assert "orderdate" not in plan


def test_reading_valid_csv_rows_scans_and_parses_each_line_once(spark, shop_dir):
    for job_name in ("read_orders_csv", "parse_direct_orders"):
        plan = final_plan(JOBS[job_name](spark, shop_dir))
        assert (plan.count("FileScan"), plan.count("from_csv")) == (1, 1)
        assert "Exchange" not in plan


def test_enforcing_constraints_parses_each_line_once(spark, shop_dir):
    source = restore_to_scratch(spark, shop_dir, ["order_items"])
    parsed_df = direct_feeds.parse_feed(spark, source, "order_items")
    validated_df = enforce_constraints(
        parsed_df, CONSTRAINTS["order_items"], direct_tables(spark, shop_dir)
    )
    plan = final_plan(validated_df)
    assert plan.count("ReusedExchange") == 1
    assert re.findall("FileScan (csv|text)", plan) == ["text"]


def test_drilldown_filters_products_with_broadcast_semi_join(spark, shop_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan = (
            JOBS["order_drilldown"](spark, shop_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert re.findall(r"(\w+Join) \[productid.*LeftSemi", plan.toString()) == [
        "BroadcastHashJoin"
    ]


def test_audit_scans_each_table_once_and_checks_each_date_once(spark, shop_dir):
    plan = final_plan(audit.flagged_values(bronze_tables(spark, shop_dir)))
    assert (plan.count("FileScan"), plan.count("RLIKE")) == (4, 5)


def test_orders_without_invalid_lines_are_not_shuffled(spark, shop_dir):
    with settings(spark, NO_BROADCASTS):
        result = JOBS["orders_with_invalid_lines"](spark, shop_dir)
        assert "Broadcast" not in final_plan(result)
    join_plan = result._jdf.queryExecution().executedPlan().executedPlan().plan()
    orders_shuffle_stage = join_plan.collectLeaves().head()
    assert "shippingaddress" in orders_shuffle_stage.schema().fieldNames()
    assert (
        orders_shuffle_stage.getRuntimeStatistics().rowCount().get()
        < 1.1 * result.count()
    )


def test_bloom_filter_and_join_reuse_invalid_lines_exchange(spark, shop_dir):
    with settings(spark, NO_BROADCASTS):
        plan = final_plan(JOBS["orders_with_invalid_lines"](spark, shop_dir))
    assert (plan.count("might_contain"), plan.count("ReusedExchange")) == (1, 1)


def with_hot_key(tables, table_name, key_col, hot_key):
    """Return the tables with one of them skewed by many extra rows that share the same key."""
    copies = (
        tables[table_name]
        .repartition(8)
        .withColumn("copy", F.explode(F.lit(list(range(20)))))
    )
    skewed_df = tables[table_name].unionByName(
        copies.drop("copy").withColumn(key_col, F.lit(hot_key))
    )
    skewed_df = materialize(skewed_df, "hot-key")
    return Tables(lambda name: skewed_df if name == table_name else tables[name])


def with_hot_order(load_tables):
    return lambda *args: with_hot_key(
        load_tables(*args), "order_items", "orderid", "ORD00001"
    )


def with_hot_customer(load_tables):
    return lambda *args: with_hot_key(
        load_tables(*args), "orders", "customerid", "C00001"
    )


def silver_tables(spark, folder):
    return build_silver_tables(bronze_tables(spark, folder))


SKEWED_JOBS = {
    "product report": (
        with_hot_order(silver_tables),
        lambda t: gold.top_demand_cancelled_products(
            t.orders, t.order_items, t.products
        ),
    ),
    "supplier report": (
        with_hot_order(silver_tables),
        lambda t: gold.supplier_fulfillment(
            t.orders, t.order_items, t.products, t.suppliers
        ),
    ),
    "facts": (
        with_hot_order(silver_tables),
        lambda t: comparisons.order_line_fact(t.orders, t.order_items, t.products),
    ),
    "delivery status": (
        with_hot_customer(silver_tables),
        lambda t: gold.order_delivery_status(t.orders, t.customers),
    ),
    "orphans": (with_hot_customer(bronze_tables), keys.orphan_rows),
    "reconciliation": (
        lambda *args: with_hot_key(silver_tables(*args), "orders", "orderid", None),
        lambda t: orders.reconcile_order_totals(t.orders, t.order_items),
    ),
    "orders with invalid lines": (
        lambda *args: with_hot_key(
            with_hot_order(bronze_tables)(*args), "orders", "orderid", "ORD00001"
        ),
        lambda t: orders.orders_with_invalid_lines(t.orders, t.order_items),
    ),
    "stockouts": (
        with_hot_order(direct_tables),
        lambda t: stockouts.stockout_cancellations(t.orders, t.order_items, t.products),
    ),
    "average stock": (
        with_hot_order(direct_tables),
        lambda t: inventory.market_average_stock(t.orders, t.order_items, t.products),
    ),
    "lines grouped by their order": (
        with_hot_order(direct_tables),
        lambda t: join_order_lines(t.order_items, t.orders)
        .groupBy("orderid", "productid")
        .count(),
    ),
    "lines grouped by their product": (
        lambda *args: with_hot_key(
            direct_tables(*args), "order_items", "productid", "P0001"
        ),
        lambda t: join_order_lines(
            t.order_items, t.orders.hint("broadcast"), t.products
        ).distinct(),
    ),
    "track records of the models": (
        lambda *args: with_hot_key(
            direct_tables(*args), "orders", "shippingcity", "Aba"
        ),
        lambda t: features.with_target_encodings(
            features.split_by_time(t.orders, F.lit(1), SCORING_START),
            ["shippingcity", "shippingmethod"],
        ),
    ),
    "scorecard": (with_hot_customer(direct_tables), suppliers.supplier_scorecard),
    "cancel gap": (
        with_hot_customer(direct_tables),
        lambda t: customers.cohort_cancel_gap(t.orders, t.customers),
    ),
}


@pytest.mark.parametrize("case", SKEWED_JOBS)
def test_skewed_partition_is_split_when_auto_broadcast_is_disabled(
    spark, shop_dir, case
):
    load_tables, job = SKEWED_JOBS[case]
    with settings(spark, SMALL_PARTITIONS):
        result = job(load_tables(spark, shop_dir))
        assert "skew=true" in final_plan(result.agg(F.bit_xor(F.xxhash64("*"))))


def test_product_report_joins_lines_to_orders_only_once(spark, shop_dir):
    load_tables, job = SKEWED_JOBS["product report"]
    with settings(spark, SMALL_PARTITIONS):
        plan = final_plan(job(load_tables(spark, shop_dir)))
    assert re.findall(r"Join(\S*) \[orderid", plan) == ["(skew=true)"]
