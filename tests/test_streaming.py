"""Tests for streaming jobs with out-of-order input and restarts after an uncommitted batch."""

import pyarrow.parquet as pq
import pytest

from quayside.cleansing.products import clean_products
from quayside.plans.incremental import split_by_export_time
from quayside.schemas import ORDER_UPDATES, SOURCE_LINES
from quayside.sources.tables import bronze_tables, order_updates
from quayside.sql_definitions import build_statement
from quayside.streaming.cancellations import DailyCancellations, StockoutCancellations
from quayside.streaming.order_files import OrderFileIngest
from quayside.streaming.order_states import LatestOrderStates, OverdueOrders
from quayside.streaming.queries import stream_order_files_to_silver
from quayside.streaming.runtime import stream_updates
from tests.support import (
    make_arrow_table,
    row_multiset,
    make_df,
    rows,
    settings,
    run_duckdb_query,
)

JOBS = {
    "stream_latest_order_state": LatestOrderStates,
    "stream_overdue_orders": OverdueOrders,
    "stream_daily_cancellations": DailyCancellations,
    "stream_stockout_cancellations": StockoutCancellations,
}


def remove_last_commit(job_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing and committing."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(
            (entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()),
            key=int,
        )
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_batch_result(spark, odd_dir, tmp_path, name):
    raw = bronze_tables(spark, odd_dir)
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"
    needs_lines = JOBS[name] is StockoutCancellations
    static_dfs = (raw.order_items, clean_products(raw.products)) if needs_lines else ()

    def append_and_run(*batches):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
        job = JOBS[name](spark, str(job_dir))
        job.start(
            stream_updates(spark, input_dir, bytes_per_batch=1), *static_dfs
        ).awaitTermination()
        return job

    earlier_df, later_df = split_by_export_time(order_updates(spark, odd_dir), 2)
    append_and_run(later_df)
    remove_last_commit(job_dir)
    job = append_and_run(earlier_df, later_df)
    _, expected = run_duckdb_query(odd_dir, build_statement(name))
    assert expected
    assert row_multiset(job.read()) == row_multiset(expected)
    assert row_multiset(JOBS[name](spark, str(job_dir)).read()) == row_multiset(
        expected
    )


def test_order_without_updates_becomes_overdue_until_delivery_is_reported(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = OverdueOrders(spark, str(tmp_path / "job"))
    query = job.start(stream_updates(spark, str(input_dir)), every="100 milliseconds")

    def update_and_read_overdue(order_id, status, day):
        changed_at = f"2025-01-{day:02}"
        update = {
            "updateid": day,
            "changedat": changed_at,
            "exportedat": changed_at,
            "orderid": order_id,
        }
        update |= {"orderstatus": status, "expecteddeliverydate": "2025-01-05"}
        make_df(spark, ORDER_UPDATES, [update]).write.mode("append").parquet(
            str(input_dir)
        )
        # The first call can return after a directory listing that began before the file existed.
        for _ in range(2):
            query.processAllAvailable()
        return rows(job.read(), "orderid", "days_overdue")

    try:
        assert update_and_read_overdue("silent", "Shipped", 2) == []
        assert update_and_read_overdue("other", "Delivered", 9) == [("silent", 4)]
        assert update_and_read_overdue("silent", "Delivered", 6) == []
    finally:
        query.stop()


def test_order_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()

    def write_and_ingest(filename, *lines):
        (input_dir / filename).write_text("".join(f"{line}\n" for line in lines))
        job = OrderFileIngest(spark, str(input_dir), str(job_dir))
        job.start().awaitTermination()
        return job

    # The blank and truncated lines are synthetic records that should be rejected.
    line = "O1,C1,,,,,canceled,,,,Aba,,,,,Paid,,,10"
    write_and_ingest("monday.csv", "HEADER", line, line, "")
    remove_last_commit(job_dir)
    job = write_and_ingest("tuesday.csv", "", line.replace("O1", "O2"), "O3,C1")
    assert row_multiset(job.read(), "orderid", "orderstatus") == row_multiset(
        [("O1", "CANCELLED"), ("O1", "CANCELLED"), ("O2", "CANCELLED")]
    )
    assert row_multiset(job.rejected(), "filename", "rawline") == row_multiset(
        [("monday.csv", ""), ("tuesday.csv", "O3,C1")]
    )


def test_order_file_job_resumes_with_newly_archived_lines(spark, tmp_path):
    def archive_and_run(*line_positions):
        lines = [
            (0, "orders", name, n, f"{name}{n}" + "," * 18)
            for name, n in line_positions
        ]
        pq.write_table(
            make_arrow_table(SOURCE_LINES, lines), tmp_path / "source_csv_lines.parquet"
        )
        return row_multiset(
            stream_order_files_to_silver(spark, str(tmp_path), f"{tmp_path}/job"),
            "orderid",
        )

    initial = [("a", 1), ("a", 2)]
    assert (
        archive_and_run(*initial)
        == archive_and_run(*initial)
        == row_multiset([("a2",)])
    )
    assert archive_and_run(*initial, ("a", 3), ("b", 1), ("b", 2)) == row_multiset(
        [("a2",), ("a3",), ("b2",)]
    )


@pytest.mark.parametrize(
    ("job", "most"), [(OverdueOrders, 8), (StockoutCancellations, 2)]
)
def test_retained_versions_stay_bounded_across_micro_batches(
    spark, tmp_path, job, most
):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    for day in range(1, 13):
        update = {
            "updateid": day,
            "changedat": f"2025-01-{day:02}",
            "orderid": f"O{day % 2}",
        }
        update |= {
            "shippingcity": "Port Harcourt",
            "expecteddeliverydate": "2025-01-01",
        }
        update["orderstatus"] = "Cancelled" if day % 2 else "Pending"
        pq.write_table(
            make_arrow_table(ORDER_UPDATES, [update]), input_dir / f"{day}.parquet"
        )
    lines = make_df(spark, "orderid string, productid string", [("O1", "P1")])
    static_dfs = (lines, lines.selectExpr("productid", "'OUTOFSTOCK' AS productstatus"))

    stream_job = job(spark, str(job_dir))
    updates = stream_updates(spark, str(input_dir), bytes_per_batch=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stream_job.start(
            updates, *(static_dfs if job is StockoutCancellations else ())
        ).awaitTermination()
    version_dirs = [
        path for path in job_dir.rglob("[0-9]" * 8) if "checkpoint" not in path.parts
    ]
    assert stream_job.read().count() == 1 and len(version_dirs) <= most
