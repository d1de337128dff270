"""Fuzz the parsers against Python reference implementations by mutating valid, synthetic input."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from quayside.cleansing import customers, orders, products, suppliers
from quayside.functions.dates import parse_timestamp
from quayside.functions.numbers import parse_number
from quayside.sources import csv_export, csv_lines
from tests.support import row_multiset, make_df, rows

FUZZ_CHARACTERS = '0011223569   //--::..,""+TZaApPmMe\\#\t\r\0\xa0\ufeff\u2028٣é😀'
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def mutate_examples(examples, count=6_000):
    """Return the examples plus copies with up to three characters inserted, deleted or replaced."""
    rng = random.Random(3)
    texts = set(examples)
    for _ in range(count):
        text = rng.choice(examples)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *rng.choices(FUZZ_CHARACTERS, k=3)])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        texts.add(text)
    return sorted(texts)


def reference_parse_timestamp(text, *formats):
    """Parse ``text`` with the first matching format, returning None if it is invalid.

    In a format, each of the letters Y, m, d, H, M and S matches one digit.
    """
    for fmt in formats:
        pattern = re.sub(
            r"(([YmdHMS])\2*\??)", lambda m: f"(?P<{m[2]}>{format_to_regex(m[1])})", fmt
        )
        if match := re.fullmatch(pattern, text, re.IGNORECASE | re.ASCII):
            try:
                return datetime(
                    *(int(match.groupdict().get(part) or 0) for part in "YmdHMS")
                )
            except ValueError:
                return None
    return None


def format_to_regex(token):
    return re.sub("[A-Za-z]", "[0-9]", token)


def order_time(text):
    text = text.strip(" ")
    match = re.fullmatch(
        r"(\d\d)-(\w{3})-(\d{4}) (\d\d):(\d\d)([ap])m", text.lower(), re.ASCII
    )
    if match and match[2] in MONTHS and 1 <= int(match[4]) <= 12:
        hour = int(match[4]) % 12 + 12 * (match[6] == "p")
        text = f"{MONTHS.index(match[2]) + 1:02}/{match[1]}/{match[3]} {hour:02}:{match[5]}"
    return reference_parse_timestamp(
        text, "mm/dd/YYYY HH:MM", "YYYYmmddHHMMSS", "YYYY-mm-dd([ T]HH:MM:SS)?"
    )


def day(text, *formats):
    timestamp = reference_parse_timestamp(text, *formats)
    return timestamp and timestamp.date()


def number(text, scale, max_value):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    value = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=100)
    )
    return value if -max_value - (scale == 0) <= value <= max_value else None


def digits(text):
    return "".join(character for character in text if character in "0123456789")


def customer_phone(text):
    phone = digits(text)
    if len(phone) < 10:
        return None
    return (
        "+1" + phone[3:13]
        if phone[:3] == "001"
        else "+1" * (phone[0] == "1") + phone[:10]
    )


def phone_extension(text):
    phone = digits(text)
    return phone[13 if phone[:3] == "001" else 10 :] if len(phone) > 10 else " "


def supplier_phone(text):
    phone = digits(text)
    if len(phone) > 10 and phone[0] in "01":
        return "+1 " * (phone[0] == "1") + phone[1:11]
    return phone[:10]


ORDER_TIMES = [
    "2024-02-29 23:59:59",
    "2024-03-10t02:30:00",
    "1582-10-10",
    "12/31/2023 20:05",
]
ORDER_TIMES += ["30-Sep-2024 12:05AM", "01-MAY-0001 10:00pm", "20241103013000"]
DAYS = [
    "2/29/2024",
    "12/31/0001 23:50",
    "3/10/2024 2:30",
    "10/10/1582 20:00",
    " 01/2/2023 09:05",
]
NUMBERS = [
    "0.005",
    "-12.5",
    " +7 ",
    "2147483647.4",
    "-2147483648",
    "99999999.994",
    "0" * 45 + "1",
]
NUMBERS += ["0." + "4" * 45, "9" * 40]
PHONES = [
    "555-010-0000",
    "1-555-010-0001",
    "001-555-010-0002x7",
    "0015550100",
    "08030100003",
]

PARSERS = {
    "order time": (ORDER_TIMES, orders.parse_mixed_timestamp, order_time),
    "customer date": (
        DAYS,
        customers.parse_customer_date,
        lambda text: day(text.strip(" ").split(" ")[0], "mm?/dd?/YYYY"),
    ),
    "login time": (
        DAYS,
        lambda text: parse_timestamp(text, "M/d/yyyy H:mm"),
        lambda text: reference_parse_timestamp(text.strip(" "), "mm?/dd?/YYYY HH?:MM"),
    ),
    "launch date": (
        ["29/02/2024", "2023/3/4", "2023-12-31", "10/10/1582 noon"],
        products.parse_launch_date,
        lambda text: day(text[:10], "dd/mm/YYYY")
        or day(text.strip(" "), "YYYY/mm?/dd?", "YYYY-mm?-dd?"),
    ),
    "whole number": (
        NUMBERS,
        lambda text: parse_number(text, IntegerType()),
        lambda text: number(text, 0, 2**31 - 1),
    ),
    "amount": (
        NUMBERS,
        lambda text: parse_number(text, DecimalType(10, 2)),
        lambda text: number(text, 2, Decimal("99999999.99")),
    ),
    "customer phone": (PHONES, customers.normalize_customer_phone, customer_phone),
    "phone extension": (PHONES, customers.extract_phone_extension, phone_extension),
    "supplier phone": (PHONES, suppliers.normalize_supplier_phone, supplier_phone),
}


@pytest.mark.parametrize("name", PARSERS)
def test_parser_matches_python_reference(spark, name):
    examples, parser, reference_parser = PARSERS[name]
    input_df = make_df(
        spark, "text string", [(text,) for text in mutate_examples(examples)]
    )
    parsed_rows = rows(input_df.withColumn("value", parser(F.col("text"))))
    assert sum(value is not None for _, value in parsed_rows) > 100
    assert [
        (text, value) for text, value in parsed_rows if value != reference_parser(text)
    ] == []


def reference_parse_fields(line, num_fields):
    """Parse a CSV line character by character and return ``(is_malformed, *fields)``.

    All fields are None if the line is malformed.
    """
    fields, state = [None], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, None], "start"
        elif character == '"' and state in ("start", "quoted"):
            fields[-1], state = fields[-1] or "", (
                "quoted" if state == "start" else "closed"
            )
        elif state != "quoted" and (character == '"') != (state == "closed"):
            return True, *[None] * num_fields
        else:
            fields[-1] = (fields[-1] or "") + character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    is_malformed = state == "quoted" or len(fields) != num_fields
    return is_malformed, *([None] * num_fields if is_malformed else fields)


def test_csv_line_parsing_matches_python_reference(spark, tmp_path):
    lines = mutate_examples(
        ['a,"b, ""c""",', ',"", d ', '"x",y,"z"', ",,", '"""","\\",\\', " "], 20_000
    )
    path = tmp_path / "feed.csv"
    path.write_bytes("".join(f"{line}\n" for line in ["HEADER", *lines]).encode())
    parsed_df = csv_lines.with_fields(
        csv_lines.read_lines(spark, str(path)), ["a", "b", "c"]
    )
    expected = row_multiset(
        [
            (line, *reference_parse_fields(line, 3))
            for line in (x.removesuffix("\r") for x in lines)
        ]
    )
    actual = row_multiset(parsed_df.drop("path"))
    assert (list(actual - expected), list(expected - actual)) == ([], [])


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = mutate_examples(["", "plain", ' a, "b" ', "two\nlines", '\\"'])
    records = [(text, texts[-position]) for position, text in enumerate(texts)]
    report_df = make_df(spark, "a string, b string", records)
    csv_export.write_report(report_df, str(tmp_path / "report"))
    actual = row_multiset(
        csv_export.read_report(spark, str(tmp_path / "report"), report_df.schema)
    )
    assert (
        list(actual - row_multiset(records)),
        list(row_multiset(records) - actual),
    ) == ([], [])
