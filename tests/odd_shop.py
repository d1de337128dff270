"""Generate a random shop dataset with edge cases and data quality issues.

All names, emails, phone numbers and corrupted lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from quayside import schemas
from quayside.sources.direct_feeds import FEEDS
from tests.support import make_arrow_table

SCHEMAS = {
    **{f"bronze_{name}": schema for name, schema in schemas.BRONZE.items()},
    **{f"direct_{name}": schema for name, schema in schemas.DIRECT.items()},
    "order_updates": schemas.ORDER_UPDATES,
    "source_csv_lines": schemas.SOURCE_LINES,
}

SIZES = {
    "suppliers": 8,
    "products": 40,
    "customers": 60,
    "orders": 300,
    "order_items": 900,
}
ID_FORMATS = {
    "supplierid": ("S{:03}", "suppliers"),
    "productid": ("P{}", "products"),
    "customerid": ("C{}", "customers"),
    "orderid": ("ORD{:05}", "orders"),
    "orderitemid": ("OI{}", "order_items"),
}

TEXTS = [
    "plain",
    "",
    " ",
    " padded ",
    "a, b",
    'say "hi"',
    "back\\slash",
    "\tÉdé\xa0",
    "#😀",
    "null",
]
AMOUNTS = ["0", "10", "10", "20", "2.5", "-10", "19.995", "-0.005", "99999999.99"]
VALUES = {
    "orderstatus": ["Cancelled"] * 4
    + [
        "Delivered",
        "delivered",
        "Returned",
        "Pending",
        "PROCESSING",
        "Shipped",
        "CANCELLED",
    ]
    + ["Canceled", " cancelled", "\tshipped", "partially shipped!", "lost", ""],
    "shippingcity": ["Port Harcourt"] * 5
    + ["PORT HARCOURT", "Port Harcourt ", "Ìbàdàn", "Aba", ""],
    "shippingmethod": ["Standard", "standard", "Std.", "std", " Express "]
    + ["Local Pickup (PH Only)"],
    "paymentmethod": [
        "credit",
        "Card",
        "cash ",
        "Bank wire",
        "ussd",
        "PayPal",
        "barter",
    ],
    "paymentstatus": [
        "Paid",
        " paid in full",
        "pending",
        "Failed",
        "Refunded",
        "authorized",
        "?",
    ],
    "productstatus": [
        "outofstock",
        "OutOfStock",
        "active",
        "active",
        " outofstock",
        "coming soon",
    ],
    "returnstatus": ["Completed", "Approved", "completed", " Approved", "Rejected", ""],
    "category": [
        "local crafts",
        " Local Crafts",
        "AUTOMOTIVE PARTS (OLD) ",
        "Décor",
        "décor\t",
    ],
    "customersegment": [
        " vip member",
        "Std.",
        "std",
        "Gold+",
        "newcomer",
        "",
        "x" * 51,
    ],
    "email": ["a@b.test", " A@B.test ", "unknown", ""]
    + [f"{n}@b.test" for n in range(40)],
    "phone": [
        "555-010-0000",
        "1-555-010-0001",
        "001-555-010-0002x7",
        "0015550100",
        "12345",
        "n/a",
    ]
    + ["08030100003", "1555010000", "555.010.0004 x89"],
    "yearsinbusiness": ["12.0", "12.5", "-2.5", " 7 ", "ten", "1e3", "99999999999", ""],
    "supplierrating": ["4", " 3 ", "4.75 stars", "10/10", "n/a", "-1", "4."],
    "stockquantity": [-3, 0, 0, 1, 7, 50],
    "quantity": [-2, 0, 1, 1, 1, 2, 2, 5],
}
RAW_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 3 + [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S",
    "%m/%d/%Y %H:%M",
    " %d-%b-%Y %I:%M%p",
    "%Y%m%d%H%M%S",
]
INVALID_TIMESTAMPS = [
    "",
    "Invalid Date String",
    "2024-02-30",
    "13/45/2024 10:00",
    "0000-00-00 00:00:00",
]


def _random_timestamp(rng, column, ordered_at):
    if column == "registrationdate":
        return datetime(2024, 3, 1) + timedelta(
            days=rng.choice([-200, -1, 0, 0, 1, 40])
        )
    if column == "expecteddeliverydate":
        return ordered_at.replace(hour=0, minute=0) + timedelta(days=5)
    if column == "actualdeliverydate":
        return ordered_at + timedelta(
            days=rng.choice([-40, 0, 4, 5, 5, 6, 8, 9, 13, 35, 36])
        )
    return ordered_at


def _format_timestamp(rng, column, ts, is_direct_feed):
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    if column == "launchdate":
        return ts.strftime(rng.choice(["%Y/%m/%d"] * 10 + ["%Y-%m-%d", "%d/%m/%Y"]))
    if is_direct_feed or column in ("registrationdate", "lastlogindate", "dateofbirth"):
        date_str = f"{ts.month}/{ts.day}/{ts.year}"
        return (
            date_str
            if column == "expecteddeliverydate"
            else f"{date_str} {ts.hour}:{ts:%M}"
        )
    return ts.strftime(rng.choice(RAW_TIME_FORMATS))


def _format_id(column, number):
    # Offset order IDs so that the first one matches the drill-down's default order.
    return ID_FORMATS[column][0].format(number + 595 if column == "orderid" else number)


def _record(rng, table, row_number, kind):
    """Generate a row of the given kind.

    'typed' satisfies the table constraints, 'raw' is a bronze row, and 'slim' is a
    direct-track CSV row.
    """
    constraints = schemas.CONSTRAINTS[table]
    columns = (schemas.BRONZE if kind == "raw" else schemas.DIRECT)[table].names
    # The base timestamp falls in a daylight-saving gap in New York.
    ordered_at = datetime(2024, 3, 10, 2, 30) + timedelta(days=rng.randrange(0, 280, 7))

    def generate_value(column):
        is_required = column in constraints.required and (
            kind == "typed" or column == "supplierid"
        )
        if not is_required and rng.random() < 0.06:
            return None
        if column == constraints.primary_key:
            is_duplicate = kind != "typed" and rng.random() < 0.04
            return _format_id(column, 2 if is_duplicate else row_number)
        if column in ID_FORMATS:
            max_id = SIZES[ID_FORMATS[column][1]] + 1
            return _format_id(
                column, 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)
            )
        if "date" in column:
            ts = _random_timestamp(rng, column, ordered_at)
            return (
                ts
                if kind == "typed"
                else _format_timestamp(rng, column, ts, kind == "slim")
            )
        if column == "supplierrating" and kind == "typed":
            return rng.randint(1, 5)
        is_amount = column.endswith(("_ngn", "_kg", "unitprice"))
        value = rng.choice(VALUES.get(column, AMOUNTS if is_amount else TEXTS))
        return f"{float(value):.2f}" if is_amount and kind == "typed" else value

    return {column: generate_value(column) for column in columns}


def _generate_records(rng, table, kind):
    records = [_record(rng, table, n, kind) for n in range(1, SIZES[table] + 1)]
    return (
        records
        if kind == "typed"
        else records + rng.choices(records, k=len(records) // 8)
    )


def _generate_updates(rng):
    updates = []
    for update_id in range(250):
        order_number = 1 if rng.random() < 1 / 3 else rng.randint(250, 330)
        changed_at = datetime(2024, 11, 1) + timedelta(hours=rng.randrange(0, 400, 12))
        exported_at = changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 200]))
        metadata = {
            "updateid": update_id,
            "changedat": changed_at,
            "exportedat": exported_at,
        }
        updates.append(metadata | _record(rng, "orders", order_number, "raw"))
    return updates + rng.choices(updates, k=30)


def _generate_csv_line(rng, record):
    def format_field(value):
        text = "" if value is None else str(value)
        should_quote = (
            value == "" or '"' in text or "," in text or (text and rng.random() < 0.05)
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    line = ",".join(map(format_field, record.values()))
    corrupted_lines = ["", " ", line + ",x", '"' + line, line + '"', line[:-9]]
    corrupted_lines.append(line.replace(",10,", ",1e1,"))
    return rng.choice(corrupted_lines) if rng.random() < 0.05 else line


def _generate_archive(rng):
    feeds = {feed: (table, "slim") for table, feed in FEEDS.items()}
    feeds |= {table: (table, "raw") for table in schemas.TABLE_NAMES}
    archive = []
    for feed, (table, kind) in feeds.items():
        lines = [
            _generate_csv_line(rng, record)
            for record in _generate_records(rng, table, kind)
        ]
        for filename, ending, file_lines in (
            ("007", "", lines[::2]),
            ("é a+b:50%.csv", "\r", lines[1::2]),
        ):
            for line_number, line in enumerate(["ANY,HEADER", *file_lines], start=1):
                archive.append(
                    (len(archive), feed, filename, line_number, line + ending)
                )
    return archive


def tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **{
            f"bronze_{name}": _generate_records(rng, name, "raw")
            for name in schemas.TABLE_NAMES
        },
        **{
            f"direct_{name}": _generate_records(rng, name, "typed")
            for name in schemas.TABLE_NAMES
        },
        "order_updates": _generate_updates(rng),
        "source_csv_lines": _generate_archive(rng),
    }


def write(data_dir, records):
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``records`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)
