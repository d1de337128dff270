"""Streaming ingestion and cleansing of order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.cleansing.orders import clean_orders
from quayside.schemas import BRONZE
from quayside.sources import warehouse_feeds
from quayside.sources.csv_lines import stream_lines
from quayside.streaming.runtime import build_stream_writer


class OrderFileIngest:
    """Appends rows from incoming CSV files to a silver table and quarantines rejected lines.

    Both outputs are partitions of a single file sink, so each line is parsed once and the sink's
    metadata log ensures that it is committed exactly once, to one of the two.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._tables = f"{folder}/orders"
        parsed = warehouse_feeds.parse_lines(
            stream_lines(spark, inbox, files_per_batch), "orders"
        )
        layer = F.when(F.isnull("reason"), "silver").otherwise("quarantine")
        self._rows = clean_orders(parsed).withColumn("layer", layer)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an interval, process all available data and stop."""
        writer = build_stream_writer(self._rows, self._checkpoint, every).partitionBy(
            "layer"
        )
        return writer.start(self._tables, format="parquet")

    def _read(self, layer: str) -> DataFrame:
        df = self.spark.read.schema(self._rows.schema).parquet(self._tables)
        return df.filter(F.col("layer") == layer)

    def read(self) -> DataFrame:
        """Return the cleaned orders ingested so far."""
        return self._read("silver").select(*BRONZE["orders"].names)

    def rejected(self) -> DataFrame:
        """Return the lines quarantined so far."""
        return self._read("quarantine").select(*warehouse_feeds.REJECT_COLUMNS)
