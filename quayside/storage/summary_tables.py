"""Incrementally maintained aggregate tables that avoid a full rewrite per batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.storage.snapshots import Snapshots

# Number of pending batches that triggers compaction into a new full snapshot.
MAX_PENDING = 32


class SummaryTable:
    """A merge-on-read aggregate, stored as a full snapshot plus subsequent batches.

    ``summarize`` aggregates to one row per group and must accept its own output as input.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        summarize: Callable[[DataFrame], DataFrame],
        max_pending: int = MAX_PENDING,
    ):
        self.summarize = summarize
        self.max_pending = max_pending
        self._copies = Snapshots(spark, f"{folder}/full")
        self._batches = Snapshots(spark, f"{folder}/changes")

    def declare(self, schema: StructType) -> None:
        """Set the schema so that reads before the first write return an empty DataFrame."""
        self._copies.declare(schema)
        self._batches.declare(schema)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the aggregate. Idempotent for each zero-based ``batch_id``.

        A replayed batch is rewritten rather than skipped, because a stream commits its state only
        when the batch is computed. Each compaction deletes the data that this instance wrote
        before the previous snapshot.
        """
        version = batch_id + 1
        base_version = self._copies.latest() or 0
        self._batches.write(self.summarize(batch_df), version)
        if version - base_version >= self.max_pending:
            self._copies.write(self.read(), version)
            self._copies.expire(before=base_version)
            self._batches.expire(before=base_version + 1)

    def read(self) -> DataFrame:
        """Return the aggregate of all batches added so far."""
        base_version = self._copies.latest() or 0
        version = self._batches.latest() or 0
        if base_version >= version:
            return self._copies.read()
        delta = self._batches.read_range(base_version, version)
        return self.summarize(
            self._copies.read(base_version).unionByName(delta)
            if base_version
            else delta
        )
