"""Streaming cancellation metrics by city and day, and by out-of-stock product."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.cleansing.orders import normalize_order_status
from quayside.defaults import MARKET_CITY
from quayside.operators.frames import literal_frame
from quayside.operators.joins import semi_join
from quayside.storage.keyed_tables import KeyedTable, KeyLayout
from quayside.storage.scratch import create_scratch_folder, temporary_table
from quayside.storage.summary_tables import SummaryTable
from quayside.streaming.runtime import deduplicate_stream, start_aggregate


class DailyCancellations:
    """Counts updates, cancelled orders and late-exported updates by change date and city.

    Late updates are counted on their event date.
    """

    _GROUP = ("change_date", "shippingcity")
    _COUNTS = ("update_count", "cancelled_orders", "late_updates")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=24),
    ):
        self.late_after = late_after
        self._checkpoint = f"{folder}/checkpoint"
        self._days = SummaryTable(spark, f"{folder}/days", self._per_day)

    def _per_day(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._GROUP).agg(
            *(F.sum(c).alias(c) for c in self._COUNTS)
        )

    def start(self, raw_updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over order updates.

        Streaming does not support distinct counts, and a set per group would put a high-volume city
        in a single state row. Instead, each update is expanded into up to two events, one for the
        update and one for the order's cancellation, which are deduplicated and then counted.
        """
        is_cancelled = normalize_order_status("orderstatus") == "CANCELLED"
        is_late = F.col("exportedat") - F.col("changedat") > self.late_after
        events = raw_updates.withColumns(
            {"cancelled": is_cancelled, "late": is_late}
        ).selectExpr(
            "to_date(changedat) AS change_date",
            "shippingcity",
            "stack(2, updateid, late, NULL, NULL, NULL, if(cancelled, orderid, NULL))"
            " AS (updateid, late, orderid)",
        )
        valid_events = events.dropna("all", subset=["updateid", "orderid"])
        counts = deduplicate_stream(
            valid_events, "updateid", "orderid", *self._GROUP
        ).selectExpr(
            *self._GROUP,
            "bigint(updateid IS NOT NULL) AS update_count",
            "bigint(orderid IS NOT NULL) AS cancelled_orders",
            "bigint(late IS TRUE) AS late_updates",
        )
        self._days.declare(counts.schema)
        return start_aggregate(counts, self._days.add, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the counts as of the last micro-batch."""
        return self._days.read()


class StockoutCancellations:
    """Attributes a city's cancelled orders to the out-of-stock products in their line items.

    Cancellations are aggregated to one row per order before the join, so repeated updates do not
    fan out across line items. Later updates do not retract an attribution. Line items and
    attributions are partitioned by order ID, so a micro-batch reads only the partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, city: str = MARKET_CITY):
        self.city = city
        self._checkpoint = f"{folder}/checkpoint"
        self._hits = KeyedTable(
            spark, f"{folder}/hits", ["orderid", "productid"], ["sightings"]
        )

    def start(
        self,
        raw_updates: DataFrame,
        items: DataFrame,
        products: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query, given the order items and cleaned products."""
        stockouts = products.filter(F.col("productstatus") == "OUTOFSTOCK")
        lines = semi_join(
            items.select("orderid", "productid").distinct(), stockouts, "productid"
        )
        spark = items.sparkSession
        layout = KeyLayout.for_rows(items.count())
        lookup = KeyedTable(
            spark, create_scratch_folder(spark, "stockout-lines"), lines.columns
        )
        lookup.initialize(lines, layout, sized_like=items)
        is_cancelled = normalize_order_status("orderstatus") == "CANCELLED"
        cancelled_orders = (
            raw_updates.filter(is_cancelled & (F.col("shippingcity") == self.city))
            .groupBy("orderid")
            .agg(
                F.min("changedat").alias("first_seen"),
                F.max("changedat").alias("last_seen"),
                F.count("*").alias("sightings"),
            )
        )

        def upsert_attributions(batch_df: DataFrame, _batch_id: int) -> None:
            # Materialize first so the join has size statistics for the batch and can handle skew.
            with temporary_table(batch_df, "cancelled-orders") as materialized_df:
                self._hits.upsert(
                    lookup.near(materialized_df).join(materialized_df, "orderid")
                )
            self._hits.expire()

        empty_df = literal_frame(
            spark, [], lines.join(cancelled_orders, "orderid").schema
        )
        self._hits.initialize(empty_df, layout)
        return start_aggregate(
            cancelled_orders, upsert_attributions, self._checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return the cancelled order count and first and last cancellation times per product."""
        return (
            self._hits.read()
            .groupBy("productid")
            .agg(
                F.count("*").alias("cancelled_orders"),
                F.min("first_seen").alias("first_cancelled_at"),
                F.max("last_seen").alias("last_cancelled_at"),
            )
        )
