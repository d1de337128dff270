"""The supplier report split into what depends on the lines and what depends on the orders.

Each of its figures is a sum of line counts times order counts. While the lines stay the same, the
report therefore follows a change of some orders from the counts of those orders alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_if
from quayside.functions.terms import delivery_delay
from quayside.operators.frames import any_of, count_by
from quayside.operators.joins import join_aggregate, repartition_evenly
from quayside.operators.sizing import get_task_count
from quayside.sources.tables import Tables

# The only order columns the report depends on.
ORDER_COLUMNS = (
    "orderid",
    "shippingcity",
    "orderstatus",
    "paymentstatus",
    "expecteddeliverydate",
    "actualdeliverydate",
)

# Maps each metric to its (line count column, order count column).
_METRICS = {
    "products_supplied": ("lines", "orders"),
    "products_outofstock_count": ("out_of_stock", "orders"),
    "total_cancelled_products": ("lines", "cancelled"),
    "cancel_dueto_outofstock": ("out_of_stock", "cancelled"),
    "cancel_dueto_notpaid": ("active", "cancelled_unpaid"),
    "due_to_delays_cancel": ("active", "cancelled_late"),
    "total_returned": ("returned", "orders"),
    "total_return_approved": ("return_approved", "orders"),
    "total_invalid_stocks": ("negative_stock", "orders"),
}


def line_counts(silver: Tables) -> DataFrame:
    """Count lines meeting each condition per order and supplier, including duplicate matches."""
    conditions = {
        "lines": F.lit(True),
        "out_of_stock": F.col("productstatus") == "OUTOFSTOCK",
        "active": F.col("productstatus") == "ACTIVE",
        "returned": F.col("returnstatus") == "Completed",
        "return_approved": F.col("returnstatus") == "Approved",
        "negative_stock": F.col("stockhealth") == "Negative Stock",
    }
    product_columns = ("productid", "supplierid", "productstatus", "stockhealth")
    products = count_by(silver.products, *product_columns, name="copies")
    catalogue = join_aggregate(
        products, count_by(silver.suppliers, "supplierid"), "supplierid"
    )
    items = silver.order_items.dropna(subset="orderid")
    # A hash join buffers only one catalogue partition; sort-merge would buffer a hot key's lines.
    lines = join_aggregate(items, catalogue.hint("shuffle_hash"), "productid").select(
        "orderid",
        "supplierid",
        (F.col("copies") * F.col("row_count")).alias("copies"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    keys = ("orderid", "supplierid")
    num_partitions = get_task_count(silver.order_items.count())
    return (
        repartition_evenly(lines, num_partitions, *keys)
        .groupBy(*keys, "share")
        .agg(*(sum_if(F.col(name), "copies").alias(name) for name in conditions))
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def compute_order_count_deltas(
    before: DataFrame, after: DataFrame, city: str
) -> DataFrame:
    """Compute each order's row count delta for each condition, omitting unchanged orders."""
    cancelled = F.col("orderstatus") == "CANCELLED"
    conditions = {
        "orders": F.lit(True),
        "cancelled": cancelled,
        "cancelled_unpaid": cancelled & (F.col("paymentstatus") != "PAID"),
        "cancelled_late": cancelled & (delivery_delay() > 0),
    }
    return (
        before.withColumn("sign", F.lit(-1))
        .unionByName(after.withColumn("sign", F.lit(1)))
        .filter(F.col("shippingcity") == city)
        .groupBy("orderid")
        .agg(
            *(
                sum_if(condition, "sign").alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(any_of(F.col(name) != 0 for name in conditions))
    )


def apply_report_deltas(
    report: DataFrame | None, lines: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Update the report (empty if None) from ``compute_order_count_deltas`` and ``line_counts``."""
    metrics = (
        (F.col(count) * F.col(delta)).alias(name)
        for name, (count, delta) in _METRICS.items()
    )
    # Spark shuffles the lines to match the deltas' partition count, unless it broadcasts the deltas.
    partitioned_deltas = deltas.repartition(
        get_task_count(lines.count() + deltas.count()), "orderid"
    )
    metric_deltas = lines.join(partitioned_deltas, "orderid").select(
        "supplierid", *metrics
    )
    return (
        (metric_deltas if report is None else metric_deltas.unionByName(report))
        .groupBy("supplierid")
        .agg(*(F.sum(name).alias(name) for name in _METRICS))
        .filter(F.col("products_supplied") > 0)
    )
