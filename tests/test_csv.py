"""Tests for reading and writing CSV files. The corrupted lines are synthetic test data."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import schemas
from quayside.sources import (
    archive,
    csv_export,
    csv_lines,
    direct_feeds,
    warehouse_feeds,
)
from tests.support import row_multiset, make_df, rows, settings


def write_feed_file(directory, filename, *lines, ending="\n"):
    path = directory / filename
    path.write_bytes("".join(line + ending for line in ("HEADER", *lines)).encode())
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_text_and_distinguishes_null_from_empty_string(
    spark, tmp_path, ending
):
    lines = [' a ,,"","x, ""y""",c:\\,#é😀,"""",in\rside', "\0,null,\\N,,,,,"]
    path = write_feed_file(tmp_path, "suppliers.csv", *lines, ending=ending)
    assert rows(warehouse_feeds.read_raw_csv(spark, path, "suppliers")) == [
        (" a ", None, "", 'x, "y"', "c:\\", "#é😀", '"', "in\rside"),
        ("\0", "null", "\\N", None, None, None, None, None),
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    name = 'a,"' * 100_000
    path = write_feed_file(
        tmp_path, "suppliers.csv", 'S1,"' + name.replace('"', '""') + '",,,,,,'
    )
    assert rows(
        warehouse_feeds.read_raw_csv(spark, path, "suppliers"), "suppliername"
    ) == [(name,)]


def test_skips_only_first_line_of_multi_partition_file(spark, tmp_path):
    lines = [f"S{n},,,,,,," for n in range(500)] + ["HEADER"]
    path = write_feed_file(tmp_path, "suppliers.csv", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        lines_df = csv_lines.read_lines(spark, path)
        assert lines_df.rdd.getNumPartitions() > 10
        assert row_multiset(lines_df, "rawline") == row_multiset(
            [(line,) for line in lines]
        )


@pytest.mark.parametrize("header", ["", " ", "\r"])
def test_blank_header_is_skipped_without_data_loss(spark, tmp_path, header):
    for number in range(30):
        content = f"{header}\nS{number},,,,,,,\n\nS,,,,,,,\n"
        (tmp_path / f"{number}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        lines_df = csv_lines.read_lines(spark, str(tmp_path))
        parsed_df = warehouse_feeds.parse_lines(lines_df, "suppliers")
        valid_rows = [
            (supplier_id, None)
            for number in range(30)
            for supplier_id in (f"S{number}", "S")
        ]
        assert row_multiset(parsed_df, "supplierid", "reason") == row_multiset(
            valid_rows + [(None, "malformed")] * 30
        )


def test_each_line_is_accepted_or_rejected_with_reason(spark, tmp_path):
    reasons = {
        "L,O,P, +2 ,0.00005,-1,": None,
        "L,O,P,,,,": None,
        "": "malformed",
        " \t": "malformed",
        "L,O,P,1,1,1": "malformed",
        "L,O,P,1,1,1,,": "malformed",
        'L,O,"P,1,1,1,': "malformed",
        'L,O,P"",1,1,1,': "malformed",
        'L,O,"P"x,1,1,1,': "malformed",
        'L,O, "P",n/a,1,1,': "malformed",
        "L,O,P,1.0,1,1,": "bad_number",
        "L,O,P,2147483648,1,1,": "bad_number",
        'L,O,P,1,"",1,': "bad_number",
        'L,O,P,1,"1,250.00",1,': "bad_number",
        "L,O,P,1,1e3,1,": "bad_number",
        "L,O,P,1,.5,1,": "bad_number",
        "L,O,P,1,99999999999999.99995,1,": "bad_number",
    }
    write_feed_file(tmp_path, "order_items.csv", *reasons, ending="\r\n")
    parsed_df = warehouse_feeds.parse_feed(spark, str(tmp_path), "order_items")
    assert row_multiset(warehouse_feeds.rejected_lines(parsed_df)) == row_multiset(
        [
            ("order_items", "order_items.csv", line, reason)
            for line, reason in reasons.items()
            if reason
        ]
    )
    assert rows(warehouse_feeds.filter_accepted_rows(parsed_df)) == [
        ("L", "O", "P", 2, Decimal("0.0001"), -1, None),
        ("L", "O", "P", None, None, None, None),
    ]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders"):
        csv_lines.locate_feed(spark, str(tmp_path), "orders")


DIRECT_CASES = {
    "suppliers": {
        'S1,"Acme, Ltd", 3 ': ("S1", "Acme, Ltd", 3),
        ",,4.5": ("", "", None),
        "S3,x,-1": ("S3", "x", None),
    },
    "customers": {
        "C1,,3/10/2024 2:30,, a ": (
            "C1",
            "",
            datetime(2024, 3, 10, 2, 30),
            None,
            " a ",
        ),
        "C2,x,3/10/2024,########,": ("C2", "x", None, None, ""),
    },
    "products": {
        "P,n,c,S,-1.5,2.5, active ,2023/3/4,n/a": (
            *"PncS",
            Decimal("-1.5"),
            3,
            "active",
            datetime(2023, 3, 4),
            None,
        ),
        "P,n,c,S,,, ,2023-03-04,0.005": (
            *"PncS",
            None,
            None,
            None,
            None,
            Decimal("0.01"),
        ),
    },
    "order_items": {
        'L,O,P,-2.5,100000000,"1,250.00", Approved': (
            *"LOP",
            -3,
            None,
            None,
            "Approved",
        ),
    },
}


@pytest.mark.parametrize("table", DIRECT_CASES)
def test_direct_feeds_convert_unparseable_values_to_null(spark, tmp_path, table):
    cases = DIRECT_CASES[table]
    path = write_feed_file(tmp_path, "feed.csv", *cases, "too,short", "")
    assert rows(direct_feeds.read_typed_csv(spark, path, table)) == list(cases.values())


def test_large_archived_file_is_restored_as_part_files(spark, tmp_path):
    filename = "week 1+2: 50%/é.csv"
    lines = [
        (n, "suppliers", filename, n, "" if n % 5 == 0 else f"line {n}")
        for n in range(1, 30)
    ]
    source_dir = tmp_path / "source"
    archive_df = make_df(spark, schemas.SOURCE_LINES, lines).coalesce(1)
    archive.restore_files(archive_df, ["suppliers"], str(source_dir), part_lines=10)
    assert len(list(source_dir.rglob("*.txt"))) == 3
    restored_df = warehouse_feeds.parse_feed(spark, str(source_dir), "suppliers")
    assert row_multiset(restored_df, "filename", "rawline") == row_multiset(
        [(filename, line[4]) for line in lines[1:]]
    )


@pytest.mark.parametrize("part_lines", [1, 100])
def test_restore_preserves_lines_across_partitions(spark, tmp_path, part_lines):
    # Synthetic corrupted lines, any of which may be the first or last line of a part file.
    texts = [None, "", "\r", "a\r", "a\r\r", "a\rb", "\ufeffa", " ", "\0"]
    lines = [
        (n, "suppliers", "feed.csv", n, text) for n, text in enumerate(texts, start=2)
    ]
    archive_df = make_df(spark, schemas.SOURCE_LINES, lines).repartition(3)
    source_dir = tmp_path / "source"
    archive.restore_files(archive_df, ["suppliers"], str(source_dir), part_lines)
    assert len(list(source_dir.rglob("*.txt"))) == max(3, len(texts) // part_lines)
    restored_df = warehouse_feeds.parse_feed(spark, str(source_dir), "suppliers")
    assert row_multiset(restored_df, "rawline") == row_multiset(
        [((text or "").removesuffix("\r"),) for text in texts]
    )


def test_report_export_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a, "b" ',
        "\\",
        'end\\"',
        "#1",
        "é😀",
        "two\nlines",
        "cr\r\nlf",
        '""',
    ]
    timestamp = datetime(2024, 3, 10, 2, 30)
    records = [(text, text, Decimal("1.50"), timestamp) for text in texts] + [
        (None,) * 4
    ]
    report_df = make_df(
        spark, "a string, b string, figure decimal(12,2), at timestamp_ntz", records
    )
    export = csv_export.ReportExport(spark, str(tmp_path), "report")
    for _ in range(2):
        export.replace(report_df)
    assert row_multiset(export.read(report_df.schema)) == row_multiset(records)


def test_export_is_replaced_only_on_success_and_keeps_unrelated_files(spark, tmp_path):
    first_df, second_df = (make_df(spark, "n int", [(n,)]) for n in (1, 2))
    export = csv_export.ReportExport(spark, str(tmp_path), "report")
    export.replace(first_df)
    unrelated_file = tmp_path / "report" / "note.txt"
    unrelated_file.write_text("left here by a reader")

    with pytest.raises(PySparkException):
        export.replace(second_df.withColumn("n", F.raise_error("lost").cast("int")))
    assert rows(export.read(first_df.schema)) == [(1,)]
    export.replace(second_df)
    assert rows(export.read(first_df.schema)) == [(2,)]
    assert unrelated_file.exists()


def test_spark_csv_reader_loads_only_latest_export_from_fixed_path(spark, tmp_path):
    for numbers in (range(20), range(50, 53)):
        report_df = make_df(spark, "n int", [(n,) for n in numbers]).repartition(3)
        csv_export.ReportExport(spark, str(tmp_path), "report").replace(report_df)
    exported_df = spark.read.csv(str(tmp_path / "report"), header=True)
    assert sorted(rows(exported_df)) == [("50",), ("51",), ("52",)]


def test_empty_report_is_exported_with_header(spark, tmp_path):
    csv_export.write_report(
        make_df(spark, "a string, b int", []), str(tmp_path / "report")
    )
    assert [part.read_text() for part in tmp_path.glob("report/*.csv")] == ["a,b\n"]
