"""Tests that stages holding rows in memory scale their task count with table size."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.cleansing.silver import build_silver_tables
from quayside.reports import supplier_counts
from quayside.sources.tables import Tables
from quayside.storage.keyed_tables import KeyedTable, KeyLayout
from quayside.storage.scratch import materialize
from tests.support import row_multiset, bronze, final_plan, make_df, rows, settings

ROW_COUNT = 1_200_000
MAX_ROWS_PER_TASK = 500_000

ONE_PARTITION = {"spark.sql.shuffle.partitions": "1"}
LINE_KINDS = (
    "lines",
    "out_of_stock",
    "active",
    "returned",
    "return_approved",
    "negative_stock",
)
ORDER_KINDS = ("orders", "cancelled", "cancelled_unpaid", "cancelled_late")


def make_range_df(spark, *exprs, count=ROW_COUNT):
    return spark.range(0, count, numPartitions=6).selectExpr(*exprs)


def make_unit_counts(spark, count_columns, count=ROW_COUNT):
    count_exprs = (f"1L AS {column}" for column in count_columns)
    return make_range_df(spark, "concat('O', id) AS orderid", *count_exprs, count=count)


@pytest.mark.parametrize(
    "key", ["concat('O', id)", "'O1'"], ids=["many keys", "one hot key"]
)
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, key):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["seq"])
    table.initialize(
        make_range_df(spark, f"{key} AS key", "1 AS seq"), KeyLayout(partitions=1)
    )
    table.upsert(make_df(spark, "key string, seq int", [("new", 2)]))
    for version in (0, 1):
        row_counts = [
            pq.read_metadata(f).num_rows
            for f in tmp_path.glob(f"*{version}/*/*.parquet")
        ]
        assert (
            sum(row_counts) == ROW_COUNT + version
            and max(row_counts) <= MAX_ROWS_PER_TASK
        )


@pytest.mark.parametrize("expected_keys", [[], [("a",)]])
def test_inaccurate_size_estimate_preserves_all_rows(spark, tmp_path, expected_keys):
    keys = [(key,) for key in (*"abcdefgh", "a", None)]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    estimate_df = make_df(spark, "key string", expected_keys)
    table.initialize(
        make_df(spark, "key string", keys), KeyLayout(4, 0), sized_like=estimate_df
    )
    assert row_multiset(table.read()) == row_multiset(keys)


def test_lines_are_counted_in_tasks_of_bounded_size(spark):
    product = {"productid": "P1", "supplierid": "S1"}
    base_tables = build_silver_tables(
        bronze(spark, suppliers=[("S1",)], products=[product])
    )
    order_id_expr = "if(id % 4 = 0, 'hot', concat('O', id)) AS orderid"
    items = make_range_df(
        spark, order_id_expr, "'P1' AS productid", "'Unknown' AS returnstatus"
    )
    silver = Tables(lambda name: items if name == "order_items" else base_tables[name])
    with settings(spark, ONE_PARTITION):
        counts = supplier_counts.line_counts(silver).withColumn(
            "task", F.spark_partition_id()
        )
        task_stats = counts.groupBy("task").agg(
            F.count("*"), F.sum("lines"), F.max("lines")
        )
        _, row_counts, line_totals, max_lines = zip(*rows(task_stats))
    assert (sum(row_counts), sum(line_totals), max(max_lines)) == (
        ROW_COUNT * 3 // 4 + 1,
        ROW_COUNT,
        ROW_COUNT // 4,
    )
    assert max(row_counts) <= MAX_ROWS_PER_TASK


def test_lines_are_joined_to_many_changed_orders_in_tasks_of_bounded_size(spark):
    lines = make_unit_counts(spark, LINE_KINDS).withColumn("supplierid", F.lit("S1"))
    with settings(
        spark, ONE_PARTITION | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report = supplier_counts.apply_report_deltas(
            None, lines, make_unit_counts(spark, ORDER_KINDS, 900)
        )
        task_counts = re.findall(
            r"Exchange hashpartitioning\(orderid#\d+, (\d+)\)", final_plan(report)
        )
        assert rows(report, "supplierid", "products_supplied") == [("S1", 900)]
    assert len(task_counts) == 2 and all(
        ROW_COUNT / int(count) <= MAX_ROWS_PER_TASK for count in task_counts
    )


def test_lines_are_not_shuffled_for_a_few_changed_orders(spark):
    lines = make_unit_counts(spark, LINE_KINDS).withColumn("supplierid", F.lit("S1"))
    order_deltas = materialize(make_unit_counts(spark, ORDER_KINDS, 3), "order-changes")
    plan = final_plan(supplier_counts.apply_report_deltas(None, lines, order_deltas))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning\(orderid.*ENSURE_REQUIREMENTS", plan)
