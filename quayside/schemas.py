"""Fixed schemas of the shop's tables. Columns are in file order, because loads are positional."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# In dependency order: parent tables precede the tables that reference them.
TABLE_NAMES = ("suppliers", "products", "customers", "orders", "order_items")

_INT = IntegerType()
_TIMESTAMP = TimestampNTZType()
_RAW_NUMBER = DecimalType(18, 4)
_AMOUNT = DecimalType(15, 4)
_DECIMAL_10_2 = DecimalType(10, 2)


def _schema(columns: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string."""
    return StructType(
        [StructField(c, types.get(c, StringType())) for c in columns.split()]
    )


BRONZE = {
    "suppliers": _schema(
        "supplierid suppliername country region contactemail phone yearsinbusiness supplierrating"
    ),
    "products": _schema(
        "productid productname category supplierid unitprice stockquantity productstatus"
        " launchdate weight_kg",
        unitprice=_RAW_NUMBER,
        stockquantity=_RAW_NUMBER,
        weight_kg=_RAW_NUMBER,
    ),
    "customers": _schema(
        "customerid firstname lastname email address city postalcode registrationdate"
        " lastlogindate customersegment dateofbirth phone"
    ),
    "orders": _schema(
        "orderid customerid orderdate shipdate expecteddeliverydate actualdeliverydate orderstatus"
        " shippingmethod shippingcost_ngn shippingaddress shippingcity shippingstate"
        " shippingpostalcode shippingcountry paymentmethod paymentstatus discountcode"
        " discountamount_ngn totalamount_ngn",
        shippingcost_ngn=_RAW_NUMBER,
        discountamount_ngn=_RAW_NUMBER,
        totalamount_ngn=_RAW_NUMBER,
    ),
    "order_items": _schema(
        "orderitemid orderid productid quantity unitpriceatpurchase_ngn totalitemprice_ngn"
        " returnstatus",
        quantity=_INT,
        unitpriceatpurchase_ngn=_RAW_NUMBER,
        totalitemprice_ngn=_RAW_NUMBER,
    ),
}

# Order change log. Each update carries the full raw order row.
ORDER_UPDATES = StructType(
    _schema(
        "updateid changedat exportedat",
        updateid=LongType(),
        changedat=_TIMESTAMP,
        exportedat=_TIMESTAMP,
    ).fields
    + BRONZE["orders"].fields
)

# Sort key for updates to the same order. Greater values are newer.
UPDATE_SEQUENCE = ("changedat", "updateid")

# Delivered CSV files, archived as one row per line. Line 1 of a file is its header.
SOURCE_LINES = _schema(
    "lineid feed filename lineno rawline", lineid=LongType(), lineno=_INT
)

DIRECT = {
    "suppliers": _schema("supplierid suppliername supplierrating", supplierrating=_INT),
    "products": _schema(
        "productid productname category supplierid unitprice_ngn stockquantity productstatus"
        " launchdate weight_kg",
        unitprice_ngn=_AMOUNT,
        stockquantity=_INT,
        launchdate=_TIMESTAMP,
        weight_kg=_DECIMAL_10_2,
    ),
    "customers": _schema(
        "customerid city registrationdate lastlogindate customersegment",
        registrationdate=_TIMESTAMP,
        lastlogindate=_TIMESTAMP,
    ),
    "orders": _schema(
        "orderid customerid orderdate shipdate expecteddeliverydate actualdeliverydate orderstatus"
        " shippingmethod shippingcost_ngn shippingcity paymentstatus totalamount_ngn shippingtype",
        orderdate=_TIMESTAMP,
        shipdate=_TIMESTAMP,
        expecteddeliverydate=_TIMESTAMP,
        actualdeliverydate=_TIMESTAMP,
        shippingcost_ngn=_AMOUNT,
        totalamount_ngn=_AMOUNT,
    ),
    "order_items": _schema(
        "orderitemid orderid productid quantity unitpriceatpurchase_ngn totalitemprice_ngn"
        " returnstatus",
        quantity=_INT,
        unitpriceatpurchase_ngn=_DECIMAL_10_2,
        totalitemprice_ngn=_DECIMAL_10_2,
    ),
}


@dataclass(frozen=True)
class Constraints:
    """Constraints that every row of a direct-track table must satisfy.

    ``widths`` are in characters. ``foreign_keys`` maps a column to its parent table, whose
    primary key has the same name.
    """

    primary_key: str
    required: tuple[str, ...]
    widths: Mapping[str, int]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


CONSTRAINTS = {
    "suppliers": Constraints(
        primary_key="supplierid",
        required=("supplierid", "suppliername"),
        widths={"supplierid": 20, "suppliername": 100},
    ),
    "products": Constraints(
        primary_key="productid",
        required=(
            "productid",
            "productname",
            "category",
            "supplierid",
            "unitprice_ngn",
            "launchdate",
        ),
        widths={
            "productid": 20,
            "productname": 255,
            "category": 100,
            "supplierid": 20,
            "productstatus": 50,
        },
        foreign_keys={"supplierid": "suppliers"},
    ),
    "customers": Constraints(
        primary_key="customerid",
        required=("customerid",),
        widths={"customerid": 50, "city": 50, "customersegment": 50},
    ),
    "orders": Constraints(
        primary_key="orderid",
        required=(
            "orderid",
            "customerid",
            "orderstatus",
            "shippingmethod",
            "shippingcity",
            "totalamount_ngn",
        ),
        widths={
            "orderid": 20,
            "customerid": 20,
            "orderstatus": 50,
            "shippingmethod": 50,
            "shippingcity": 50,
            "paymentstatus": 50,
            "shippingtype": 50,
        },
        foreign_keys={"customerid": "customers"},
    ),
    "order_items": Constraints(
        primary_key="orderitemid",
        required=(
            "orderitemid",
            "orderid",
            "productid",
            "quantity",
            "unitpriceatpurchase_ngn",
        ),
        widths={"orderitemid": 20, "orderid": 20, "productid": 20, "returnstatus": 50},
        foreign_keys={"orderid": "orders", "productid": "products"},
    ),
}
