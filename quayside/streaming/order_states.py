"""Streaming jobs that track the latest state of each order and overdue open orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.cleansing.orders import clean_orders
from quayside.defaults import LATE_AFTER_DAYS
from quayside.operators.frames import literal_frame
from quayside.schemas import UPDATE_SEQUENCE
from quayside.storage.keyed_tables import KeyedTable, KeyLayout
from quayside.storage.scratch import temporary_table
from quayside.storage.summary_tables import SummaryTable
from quayside.streaming.runtime import deduplicate_stream, start_aggregate

# Statuses of orders that are still awaiting delivery.
OPEN_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "PARTIALLY SHIPPED")


def _latest_update(*columns: str) -> Column:
    """Build an aggregate that selects the sequence columns and ``columns`` of the latest update."""
    return F.max(F.struct(*UPDATE_SEQUENCE, *columns)).alias("newest")


def _is_open() -> Column:
    return F.isnotnull("orderid") & F.col("orderstatus").isin(*OPEN_STATUSES)


class LatestOrderStates:
    """Maintains the latest update and the distinct update count for each order."""

    _COLUMNS = (
        "orderstatus",
        "paymentstatus",
        "shippingcity",
        "expecteddeliverydate",
        "actualdeliverydate",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._states = SummaryTable(spark, f"{folder}/states", self._per_order)

    def _per_order(self, updates: DataFrame) -> DataFrame:
        return (
            updates.groupBy("orderid")
            .agg(
                _latest_update(*self._COLUMNS),
                F.sum("update_count").alias("update_count"),
            )
            .select("orderid", "newest.*", "update_count")
            .select(*updates.columns)
        )

    def start(self, raw_updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over order updates."""
        cleaned = clean_orders(raw_updates.dropna(subset="orderid"))
        cleaned = cleaned.select("orderid", "updateid", "changedat", *self._COLUMNS)
        updates = deduplicate_stream(cleaned, "updateid").withColumn(
            "update_count", F.expr("1L")
        )
        self._states.declare(updates.schema)
        return start_aggregate(updates, self._states.add, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the order states as of the last micro-batch."""
        return self._states.read()


class OverdueOrders:
    """Tracks open orders that are more than ``late_days`` past their expected delivery date.

    The as-of date comes from the stream's maximum event time, so replays are deterministic. That
    time is stored in a separate one-row table. Each micro-batch upserts only its changed orders
    into the open orders table, where orders with no further updates remain and become overdue as
    event time advances.
    """

    _COLUMNS = ("orderstatus", "shippingcity", "expecteddeliverydate")

    def __init__(
        self, spark: SparkSession, folder: str, late_days: int = LATE_AFTER_DAYS
    ):
        self.late_days = late_days
        self._checkpoint = f"{folder}/checkpoint"
        self._open = KeyedTable(
            spark, f"{folder}/open_orders", ["orderid"], UPDATE_SEQUENCE
        )
        self._clock = SummaryTable(
            spark, f"{folder}/clock", self._newest_change, max_pending=4
        )

    @staticmethod
    def _newest_change(df: DataFrame) -> DataFrame:
        return df.agg(F.max("changedat").alias("changedat"))

    def start(self, raw_updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over order updates."""
        spark = raw_updates.sparkSession
        states = (
            clean_orders(raw_updates)
            .groupBy("orderid")
            .agg(_latest_update(*self._COLUMNS))
        )
        states = states.select("orderid", "newest.*")
        # As with the state store, the table's partition count is fixed at creation.
        layout = KeyLayout(int(spark.conf.get("spark.sql.shuffle.partitions")))
        self._open.initialize(literal_frame(spark, [], states.schema), layout)
        self._clock.declare(states.select("changedat").schema)
        return start_aggregate(states, self._watch, self._checkpoint, every)

    def _watch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the batch is read twice but must be computed only once.
        with temporary_table(batch_df, "changed-orders") as materialized_df:
            self._open.upsert(materialized_df, keep=_is_open())
            self._clock.add(materialized_df, batch_id)
        self._open.expire()

    def read(self) -> DataFrame:
        """Return the overdue orders and their ``days_overdue`` as of the last micro-batch."""
        max_event_time = self._clock.read().scalar()
        days_overdue = F.datediff(max_event_time, "expecteddeliverydate").alias(
            "days_overdue"
        )
        open_orders = self._open.read().select("orderid", *self._COLUMNS, days_overdue)
        return open_orders.filter(F.col("days_overdue") > self.late_days)
