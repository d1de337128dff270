"""End-to-end tests for the warehouse and direct pipelines, from CSV files to reports.

Failure cases are included. The malformed input lines are synthetic.
"""

import csv
import uuid
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import cli
from quayside.jobs import get_all_jobs
from quayside.plans.direct import DirectTrack
from quayside.plans.loading import CleansingLossError, RejectedLinesError
from quayside.plans.warehouse import Warehouse
from quayside.schemas import TABLE_NAMES
from quayside.sources.tables import Tables, direct_tables
from quayside.sql_definitions import build_statement
from quayside.streaming.order_files import OrderFileIngest
from tests.support import (
    row_multiset,
    bronze,
    make_df,
    rows,
    settings,
    run_duckdb_query,
)

FEEDS = {
    "suppliers": ["S1,Acme,,,,,,4.5", "S2,Best,,,,,,"],
    "suppliers_slim": ["S1,Acme,4.5", "S2,Best,3", "S2,Best,4"],
    "products": [
        'P1," Fan, 12"" ", local crafts,S1,10,0,outofstock,2023/3/4,1',
        *(f"P{n},Pot,Cookware,S2,10,5,active,2023/3/4,1" for n in range(2, 6)),
        "P6,Pan,Cookware,S1,n/a,5,active,2023/3/4,1",
    ],
    "customers": ["C1,,,,,,,4/1/2024,,,,"],
    "customers_slim": ["C1,Aba,4/1/2024 9:00,,New", "C2," + "x" * 51 + ",,,"],
    "orders": [
        "O1,C1,,,,,Cancelled,,,,Port Harcourt,,,,,Paid,,,10",
        "O2,C1,,,,,Delivered,,,,Port Harcourt,,,,,Paid,,,10",
        'O3,"C1',
    ],
    "orders_slim": [
        "O1,C1,,,,,Cancelled,Bus,,Port Harcourt,,10,",
        "O1,C1,,,,,Cancelled,Bus,,Port Harcourt,,10.0,",
        "O2,C2,,,,,Delivered,Bus,,Port Harcourt,,10,",
        "",
    ],
    "order_items": [
        "L0,O1,P1,2,10,,",
        "L1,O1,P1,1,10,10,",
        *(f"L{n},O2,P{n},1,10,10," for n in range(2, 6)),
    ],
}

SUPPLIER_VIEW = "supplier_fulfillment_metrics_portharcourt_view"


def unique_prefix():
    return f"test_{uuid.uuid4().hex}_"


def write_source_files(folder, feeds):
    folder.mkdir(exist_ok=True)
    for feed, lines in feeds.items():
        (folder / f"{feed}.csv").write_text(
            "".join(f"{line}\r\n" for line in ["HEADER", *lines])
        )
    return str(folder)


def read_exported_rows(folder):
    """Read the data rows of all CSV files under a folder, using a parser independent of Spark."""
    part_files = sorted(folder.rglob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture
def source(tmp_path):
    return write_source_files(tmp_path / "source", FEEDS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the layers"), unique_prefix())


def test_full_refresh_is_idempotent(warehouse, source, tmp_path):
    export_dir = tmp_path / "exports"
    runs = []
    for _ in range(2):
        views = warehouse.full_refresh(source, str(export_dir))
        runs.append({view: read_exported_rows(export_dir / view) for view in views})
    assert runs[0] == runs[1]
    (product,) = runs[0]["top_demand_cancelled_products"]
    assert (product["productname"], product["total_orders_percent"]) == (
        ' Fan, 12" ',
        "33.33",
    )
    assert [row["supplierid"] for row in runs[0][SUPPLIER_VIEW]] == ["S2", "S1"]
    assert warehouse.bronze.table("orders").count() == 2
    assert rows(warehouse.quarantine.table("orders")) == [
        ("orders", "orders.csv", 'O3,"C1', "malformed")
    ]


def test_failed_strict_load_preserves_existing_tables(warehouse, source, tmp_path):
    warehouse.load_bronze(source)
    other_source = write_source_files(tmp_path / "other", FEEDS | {"suppliers": []})
    with pytest.raises(RejectedLinesError, match="products, orders"):
        warehouse.load_bronze(other_source, strict=True)
    assert warehouse.bronze.table("suppliers").count() == 2


def test_failed_silver_load_preserves_tables_and_views_reflect_next_load(
    warehouse, source
):
    def get_ingestion_times():
        tables = (warehouse.silver.table(name) for name in TABLE_NAMES)
        return {
            timestamp for df in tables for (timestamp,) in rows(df, "ingestion_time")
        }

    def with_suppliers(suppliers_df):
        return Tables(lambda name: suppliers_df if name == "suppliers" else raw[name])

    first_ts = datetime(2025, 1, 1)
    second_ts = datetime(2025, 1, 2)
    warehouse.load_bronze(source)
    warehouse.load_silver(loaded_at=first_ts)
    warehouse.publish_gold()
    assert warehouse.gold.table(SUPPLIER_VIEW).count() == 2

    raw = Tables(warehouse.bronze.table)
    failing_df = raw.suppliers.withColumn(
        "country", F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        warehouse.load_silver(with_suppliers(failing_df), second_ts)
    assert get_ingestion_times() == {first_ts}

    warehouse.load_silver(
        with_suppliers(raw.suppliers.filter("supplierid = 'S1'")), second_ts
    )
    assert get_ingestion_times() == {second_ts}
    assert rows(warehouse.gold.table(SUPPLIER_VIEW), "supplierid") == [("S1",)]


def test_silver_load_fails_when_unparseable_dates_exceed_loss_threshold(
    spark, warehouse
):
    dates = ["2024-05-01"] * 3 + ["1 May 2024", None]
    raw = bronze(spark, orders=[{"orderdate": date_str} for date_str in dates])
    with pytest.raises(CleansingLossError, match="in: orders.orderdate$"):
        warehouse.load_silver(raw, max_loss_percent=24)
    assert not spark.catalog.databaseExists(warehouse.silver.namespace)
    warehouse.load_silver(raw, max_loss_percent=25)
    assert warehouse.silver.table("orders").count() == 5


def test_export_gold_includes_only_gold_views(spark, warehouse, tmp_path):
    numbers_df = make_df(spark, "n int", [(1,), (2,)])
    numbers_df.createOrReplaceTempView("passing_thought")
    gold = warehouse.gold
    gold.replace(["stored"], lambda _: numbers_df)
    gold.define_view("counted", f"SELECT sum(n) n FROM {gold.full_name('stored')}")
    assert list(warehouse.export_gold(str(tmp_path))) == ["counted"]
    assert read_exported_rows(tmp_path / "counted") == [{"n": "3"}]


def test_direct_pipeline_enforces_constraints_and_is_idempotent(
    spark, source, tmp_path
):
    pipeline = DirectTrack(spark, str(tmp_path), unique_prefix())
    for _ in range(2):
        pipeline.full_run(source)
        assert row_multiset(pipeline.load_outcomes()) == row_multiset(
            [
                ("suppliers", "loaded", 1),
                ("suppliers", "key_conflict", 2),
                ("products", "loaded", 1),
                ("products", "orphan", 4),
                ("products", "null_required", 1),
                ("customers", "loaded", 1),
                ("customers", "too_long", 1),
                ("orders", "loaded", 1),
                ("orders", "repeat", 1),
                ("orders", "orphan", 1),
                ("orders", "malformed", 1),
                ("order_items", "loaded", 2),
                ("order_items", "orphan", 4),
            ]
        )
        assert rows(pipeline.tables.table("suppliers")) == [("S1", "Acme", 0)]
        assert rows(pipeline.reports.table("out_of_stock_products"), "category") == [
            ("Local Crafts",)
        ]
        assert row_multiset(
            pipeline.tables.table("order_items"), "totalitemprice_ngn"
        ) == row_multiset([(20,), (10,)])
    assert len(spark.catalog.listTables(pipeline.reports.namespace)) >= 12
    assert len(list((tmp_path / "direct" / "order_items").iterdir())) == 2
    assert sorted(rows(pipeline.tables.table("fix_log"))) == [
        ("order_items", "L0", "totalitemprice_ngn", None, "20.00"),
        ("products", "P1", "category", " local crafts", "Local Crafts"),
        ("suppliers", "S1", "supplierrating", None, "0"),
    ]


def test_delivered_reports_preserve_sort_order_across_files(
    spark, large_shop_dir, tmp_path
):
    sort_columns_by_report = {
        "out_of_stock_products": ["outofstockcount"],
        "stockout_cancellations": ["cancelledorders"],
        "delay_histogram": ["frequency"],
        "supplier_scorecard": ["cancelledduetostockout", "productsoutofstock"],
    }
    pipeline = DirectTrack(spark, str(tmp_path), unique_prefix())
    pipeline.tables.replace(
        TABLE_NAMES, direct_tables(spark, large_shop_dir).__getitem__
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pipeline.deliver_reports()
        for name, columns in sort_columns_by_report.items():
            for report in (
                pipeline.reports.table(name),
                get_all_jobs()[name](spark, large_shop_dir),
            ):
                keys = [
                    [(row[c] is not None, row[c]) for c in columns]
                    for row in report.collect()
                ]
                assert len(keys) > 1 and keys == sorted(keys, reverse=True)


def test_cli_refreshes_warehouse_for_non_default_city(spark, source, tmp_path):
    path_args = [
        "--source",
        source,
        "--root",
        str(tmp_path),
        "--exports",
        str(tmp_path / "out"),
    ]
    cli.main(["warehouse", *path_args, "--prefix", unique_prefix(), "--city", "Aba"])
    assert len(list((tmp_path / "out").iterdir())) == 3
    assert read_exported_rows(tmp_path / "out" / SUPPLIER_VIEW) == []


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "market_order_totals" in capsys.readouterr().out
    command = [
        "run",
        "market_order_totals",
        "--data",
        odd_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main([*command, "--csv"])
    assert list(read_exported_rows(tmp_path / "out")[0]) == [
        "totalorders",
        "cancelledorders",
    ]
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(command)


def test_cli_passes_options_only_to_jobs_that_accept_them(spark, odd_dir, tmp_path):
    command = ["run", "market_order_totals", "--data", odd_dir]
    cli.main([*command, "--city", "aba", "--output", f"{tmp_path}/out"])
    _, expected = run_duckdb_query(
        odd_dir, "SELECT count(*) FROM direct_orders WHERE shippingcity = 'Aba'"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "totalorders") == expected
    with pytest.raises(SystemExit, match="does not take --cutoff"):
        cli.main([*command, "--cutoff", "2024-01-01"])


def test_cli_ingests_each_order_file_exactly_once(spark, tmp_path):
    inbox = write_source_files(tmp_path / "inbox", {"monday": FEEDS["orders"]})
    root = str(tmp_path / "job")
    for _ in range(2):
        cli.main(["ingest", "--inbox", inbox, "--root", root])
    assert row_multiset(
        OrderFileIngest(spark, inbox, root).read(), "orderid"
    ) == row_multiset([("O1",), ("O2",)])


@pytest.mark.parametrize(
    "name",
    [
        "order_line_fact",
        "load_bronze",
        "merge_order_updates",
        "stream_daily_cancellations",
    ],
)
def test_job_rerun_with_same_output_dir_is_idempotent(spark, odd_dir, tmp_path, name):
    job = get_all_jobs()[name]
    job(spark, odd_dir, output_dir=str(tmp_path))
    _, expected = run_duckdb_query(odd_dir, build_statement(name))
    assert row_multiset(job(spark, odd_dir, output_dir=str(tmp_path))) == row_multiset(
        expected
    )
