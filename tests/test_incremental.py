"""Test upserts and the incremental report with late, replayed and interrupted batches."""

import pytest
from pyspark.sql import functions as F

from quayside.cleansing.silver import build_silver_tables
from quayside.plans.history import order_status_history, status_waiting_times
from quayside.plans.incremental import (
    CurrentOrders,
    SupplierReport,
    split_by_export_time,
)
from quayside.schemas import ORDER_UPDATES
from quayside.sources.tables import bronze_tables, order_updates
from quayside.sql_definitions import build_statement
from quayside.storage.keyed_tables import KeyedTable, KeyLayout
from quayside.storage.snapshots import Snapshots
from quayside.storage.summary_tables import SummaryTable
from tests.support import row_multiset, bronze, make_df, rows, run_duckdb_query


def expected(data_dir, query_name):
    return row_multiset(run_duckdb_query(data_dir, build_statement(query_name))[1])


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.write(make_df(spark, "n int", [(1,)]))
    incomplete_version = snapshots.write(make_df(spark, "n int", [(2,)]))
    (tmp_path / f"{incomplete_version:08d}" / "_SUCCESS").unlink()
    assert rows(Snapshots(spark, str(tmp_path)).read()) == [(1,)]
    assert snapshots.write(make_df(spark, "n int", [(3,)])) == 3
    assert [version for version, _ in snapshots.complete()] == [3, 1]
    snapshots.write(make_df(spark, "n int", [(22,)]), incomplete_version)
    assert row_multiset(snapshots.read_range(0, 3)) == row_multiset([(1,), (22,), (3,)])


@pytest.mark.parametrize("max_pending", [1, 2, 100])
def test_summary_add_is_idempotent_regardless_of_compaction(
    spark, tmp_path, max_pending
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    batches = [[("a", 1), ("a", 2), (None, 4)], [], [("a", 8), (None, 16)]]
    for batch_id in (0, 0, 1, 2, 2):
        table = SummaryTable(spark, str(tmp_path), sum_by_key, max_pending)
        table.add(make_df(spark, "key string, n bigint", batches[batch_id]), batch_id)
    assert row_multiset(table.read()) == row_multiset([("a", 11), (None, 20)])


@pytest.mark.parametrize("partitions", [1, 2, 100])
def test_upsert_ignores_stale_rows_for_any_partition_count(spark, tmp_path, partitions):
    def make_batch(*records):
        return make_df(spark, "key string, seq int, value string", records)

    table = KeyedTable(spark, str(tmp_path), ["key"], ["seq"])
    initial = [
        ("a", None, "old"),
        ("a", None, "old too"),
        ("b", None, "kept"),
        ("b", None, "kept"),
    ]
    table.initialize(make_batch(*initial), KeyLayout(partitions, ignored_characters=0))
    table.upsert(make_batch(("a", 5, None), (None, 1, "first")))
    table.upsert(make_batch(("c", 1, "new"), (None, 2, "second")))
    table.upsert(make_batch(("a", 4, "stale")))
    table.initialize(make_batch())
    final = [("a", 5, None), *initial[2:], ("c", 1, "new"), (None, 2, "second")]
    assert row_multiset(table.read()) == row_multiset(final)
    assert row_multiset(table.read(version=0)) == row_multiset(initial)


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    def upsert_and_expire(table, *record):
        table.upsert(make_df(spark, "key string, seq int", [record]))
        table.expire()

    old_writer, new_writer = (
        KeyedTable(spark, str(tmp_path), ["key"], ["seq"]) for _ in range(2)
    )
    upsert_and_expire(old_writer, "a001", 1)
    existing_paths = set(tmp_path.iterdir())
    upsert_and_expire(new_writer, "idle001", 1)
    for seq in range(2, 7):
        upsert_and_expire(new_writer, "a001", seq)
    assert (
        existing_paths < set(tmp_path.iterdir())
        and len(list(tmp_path.iterdir())) == 2 + 3
    )
    assert row_multiset(new_writer.read()) == row_multiset(
        [("a001", 6), ("idle001", 1)]
    )


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["seq"])
    for seq in (1, 2):
        table.upsert(make_df(spark, "key string, seq int", [("a", seq)]))
    max(tmp_path.glob("*/_partitions.json")).unlink()
    table.upsert(make_df(spark, "key string, seq int", [("b", 1)]))
    assert row_multiset(table.read()) == row_multiset([("a", 1), ("b", 1)])


def test_summary_directory_count_is_bounded(spark, tmp_path):
    table = SummaryTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("n").alias("n")), 2
    )
    for batch_id in range(9):
        table.add(make_df(spark, "n bigint", [(1,)]), batch_id)
        assert len(list(tmp_path.glob("*/*"))) <= 5
    assert rows(table.read()) == [(9,)]


def test_single_order_batch_reads_and_rewrites_only_affected_files(
    spark, tmp_path, monkeypatch
):
    def make_order(number, status):
        return {
            "orderid": f"O{number:05}",
            "shippingcity": "Port Harcourt",
            "orderstatus": status,
        }

    def count_files(pattern):
        return len(list(tmp_path.glob(f"orders/{pattern}/*/*.parquet")))

    def spy_on_near(table, keys_df, original_near=KeyedTable.near):
        pruned_df = original_near(table, keys_df)
        input_file_counts.append(len(pruned_df.inputFiles()))
        return pruned_df

    raw_tables = bronze(
        spark,
        suppliers=[("S1",)],
        products=[{"productid": "P1", "supplierid": "S1"}],
        orders=[make_order(number, "Pending") for number in range(2_000)],
        order_items=[("L", f"O{number:05}", "P1") for number in range(2_000)],
    )
    input_file_counts = []
    orders = CurrentOrders(spark, str(tmp_path))
    monkeypatch.setattr(KeyedTable, "near", spy_on_near)
    report = SupplierReport(
        spark, f"{tmp_path}/report", orders, build_silver_tables(raw_tables)
    )
    orders.initialize(build_silver_tables(raw_tables).orders)
    report.refresh()
    # Subsequent runs do not need the source order items or products.
    report = SupplierReport(
        spark, f"{tmp_path}/report", orders, build_silver_tables(bronze(spark))
    )
    for update_id, status in enumerate(["Shipped", "Cancelled"]):
        update = {"updateid": update_id, "changedat": "2025-01-01"} | make_order(
            77, status
        )
        orders.apply(make_df(spark, ORDER_UPDATES, [update]))
        report.refresh()

    assert rows(report.read(), "products_supplied", "total_cancelled_products") == [
        (2_000, 1)
    ]
    assert count_files("*0") >= 16 and count_files("*1") == count_files("*2") == 1
    assert [len(df.inputFiles()) for df in orders.table.difference(0, 2)] == [1, 1]
    # The "Shipped" update affects no report metrics, so its refresh reads no order item files.
    assert input_file_counts[0] >= 16 and input_file_counts[1:] == [0, 1]


def test_handles_late_and_replayed_batches_across_restarts(spark, odd_dir, tmp_path):
    silver = build_silver_tables(bronze_tables(spark, odd_dir))
    updates_df = order_updates(spark, odd_dir)

    def restart():
        orders = CurrentOrders(spark, str(tmp_path))
        orders.initialize(silver.orders)
        return orders, SupplierReport(spark, f"{tmp_path}/report", orders, silver)

    first_batch, second_batch, third_batch = split_by_export_time(updates_df, 3)
    assert (
        first_batch.count() + second_batch.count() + third_batch.count()
        == updates_df.count()
    )
    orders, report = restart()
    report.refresh()
    assert row_multiset(report.read()) == expected(odd_dir, "supplier_fulfillment")
    orders.apply(third_batch)
    # Simulate a crash between the upsert and the refresh.
    orders, report = restart()
    orders.apply(first_batch)
    report.refresh()
    for batch in (second_batch, first_batch):
        orders.apply(batch)
        report.refresh()
        orders.table.expire()

    assert row_multiset(orders.read()) == expected(odd_dir, "merge_order_updates")
    assert row_multiset(report.read()) == expected(
        odd_dir, "incremental_supplier_fulfillment"
    )
    assert row_multiset(orders.quarantine.read()) == row_multiset(
        updates_df.filter("orderid IS NULL").distinct()
    )


def test_history_is_unchanged_when_orders_span_slices(spark, odd_dir):
    history_df = order_status_history(order_updates(spark, odd_dir), slices=17)
    assert row_multiset(history_df) == expected(odd_dir, "order_status_history")


def test_waiting_time_spans_first_status_update_to_next_status(spark):
    changes = [
        ("O1", "08:00", "Pending"),
        ("O1", "09:00", "pending"),
        ("O1", "09:30", "Shipped"),
    ]
    changes += [
        ("O2", "08:00", "Pending"),
        ("O2", "12:30", "Shipped"),
        ("O3", "08:00", "Pending"),
    ]
    updates = [
        {
            "updateid": n,
            "orderid": order_id,
            "changedat": f"2025-01-01 {time}",
            "orderstatus": status,
        }
        for n, (order_id, time, status) in enumerate(changes)
    ]
    waits_df = status_waiting_times(make_df(spark, ORDER_UPDATES, updates * 2))
    pending = ("PENDING", None, True, 1, 4.5, 4.5)
    shipped = ("SHIPPED", None, True, 2, 1.5, 3)
    assert row_multiset(waits_df) == row_multiset(
        [("PENDING", "SHIPPED", False, 2, 3, 4.5), pending, shipped]
    )
