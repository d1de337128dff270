"""Parquet tables that support upserts by rewriting only the partitions affected by a batch."""

import json
import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frames import count_by, literal_frame
from quayside.operators.joins import semi_join_null_safe, anti_join_null_safe
from quayside.operators.ranking import latest_per_key
from quayside.operators.sizing import get_task_count
from quayside.storage import files
from quayside.storage.scratch import temporary_table
from quayside.storage.snapshots import VersionedOutput

ROWS_PER_PARTITION = 5_000_000
MIN_PARTITIONS = 16

_PARTITION_COLUMN = "key_partition"
_WRITER_COLUMN = "key_writer"
_MANIFEST_FILE = "_partitions.json"


@dataclass(frozen=True)
class KeyLayout:
    """Hash partitioning on the prefix of a string key, ignoring its trailing characters.

    Sequential IDs are grouped into contiguous ranges, so changes to recent IDs affect few
    partitions. Other IDs are distributed evenly.
    """

    partitions: int = MIN_PARTITIONS
    ignored_characters: int = 3

    @classmethod
    def for_rows(cls, row_count: int) -> "KeyLayout":
        """Build a layout sized so that each partition holds a few ID ranges."""
        partitions = max(MIN_PARTITIONS, row_count // ROWS_PER_PARTITION)
        return cls(partitions, int(math.log10(max(row_count / partitions / 3, 1))))

    def partition_of(self, key: str) -> Column:
        """Return an expression for each row's partition ID."""
        prefix = F.left(key, F.length(key) - self.ignored_characters)
        return F.pmod(F.xxhash64(prefix), F.lit(self.partitions)).cast("int")

    def touched_by(self, df: DataFrame, key: str) -> Counter[int]:
        """Return the row count for each partition that ``df`` maps to."""
        return Counter(dict(sorted(count_by(df, self.partition_of(key)).collect())))

    def write(self, df: DataFrame, key: str, folder: str, sizes: Counter[int]) -> None:
        """Write ``df`` to a new directory, given estimated row counts per partition.

        Each task sorts its entire output, so large partitions are split across tasks. Hot keys are
        split too, by salting with the input partition ID. Inaccurate sizes only cause task skew.
        """
        task_counts = [
            get_task_count(sizes[n]) if sizes[n] else 0 for n in range(self.partitions)
        ]
        offset = F.lit([0, *accumulate(task_counts)])[F.col(_PARTITION_COLUMN)]
        buckets = F.greatest(F.lit(task_counts)[F.col(_PARTITION_COLUMN)], F.lit(1))
        salt = (
            F.pmod(F.xxhash64(key, _PARTITION_COLUMN), buckets) + F.spark_partition_id()
        ) % buckets
        partitioned_df = (
            df.withColumn(_PARTITION_COLUMN, self.partition_of(key))
            .withColumn(_WRITER_COLUMN, offset + salt.cast("int"))
            .repartitionById(max(sum(task_counts), 1), _WRITER_COLUMN)
            .drop(_WRITER_COLUMN)
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)


@dataclass(frozen=True)
class _Listing:
    """Manifest of a table version, mapping each non-empty partition to its version directory."""

    layout: KeyLayout
    schema: StructType
    written_in: dict[int, str]

    def to_json(self) -> str:
        partitions = list(self.written_in.items())
        return json.dumps([asdict(self.layout), self.schema.jsonValue(), partitions])

    @classmethod
    def from_json(cls, text: str) -> "_Listing":
        layout, schema, partitions = json.loads(text)
        return cls(KeyLayout(**layout), StructType.fromJson(schema), dict(partitions))


class KeyedTable:
    """A single-writer table that supports upserts, partitioned by its first key column.

    For each changed key, the row with the highest ``newest_by`` values is kept. This is independent
    of arrival order, so late and replayed batches are safe. A batch writes its partitions to a new
    version directory, then commits by writing a manifest of all current partitions. Reads are
    therefore plain scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self._versions = VersionedOutput(spark, folder, marker=_MANIFEST_FILE)

    def version(self) -> int | None:
        """Return the latest version: 0 before the first batch, or None if uninitialized."""
        return self._versions.latest()

    def _listing(self, version: int | None = None) -> _Listing:
        path = f"{self._versions.path(version)}/{_MANIFEST_FILE}"
        return _Listing.from_json(files.read_text(self.spark, path))

    def _scan(self, manifest: _Listing, partitions: Collection[int]) -> DataFrame:
        paths = [
            f"{self._versions.folder}/{manifest.written_in[part_id]}/{_PARTITION_COLUMN}={part_id}"
            for part_id in partitions
            if part_id in manifest.written_in
        ]
        if not paths:
            return literal_frame(self.spark, [], manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        sizes: Counter[int],
        base: _Listing,
        version: int | None = None,
    ) -> None:
        _, folder = self._versions.new_folder(version)
        base.layout.write(df.select(*base.schema.names), self.keys[0], folder, sizes)
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, folder)
        )
        written = {
            int(part_id): folder.rpartition("/")[2]
            for _, _, part_id in name_parts
            if part_id
        }
        manifest = _Listing(base.layout, base.schema, base.written_in | written)
        files.write_text(self.spark, f"{folder}/{_MANIFEST_FILE}", manifest.to_json())

    def initialize(
        self,
        df: DataFrame,
        layout: KeyLayout | None = None,
        sized_like: DataFrame | None = None,
    ) -> None:
        """Store the starting rows, unless the table exists already. Their number sets the layout.

        They may repeat keys. Those that are null in the ``newest_by`` columns lose to any upsert.
        If they are costly to compute, ``sized_like`` gives similar keys to count for the write.
        """
        if self.version() is None:
            layout = layout or KeyLayout.for_rows(df.count())
            sizes = layout.touched_by(
                df if sized_like is None else sized_like, self.keys[0]
            )
            self._commit(df, sizes, _Listing(layout, df.schema, {}), version=0)

    def upsert(self, df: DataFrame, keep: Column | str = "true") -> None:
        """Upsert a batch atomically, deleting keys whose latest row does not satisfy ``keep``."""
        with temporary_table(df, "batch") as changes:
            self.initialize(changes.limit(0), KeyLayout())
            manifest = self._listing()
            if not (affected := manifest.layout.touched_by(changes, self.keys[0])):
                return
            existing = self._scan(manifest, affected)
            # The null filter is pushed down to the Parquet reader, which skips the initial rows.
            matched = semi_join_null_safe(
                existing.dropna(subset=self.newest_by[0]), changes, self.keys
            )
            latest = latest_per_key(
                matched.unionByName(changes), self.keys, self.newest_by
            )
            merged = anti_join_null_safe(existing, changes, self.keys).unionByName(
                latest.filter(keep)
            )
            unchanged = {
                n: folder
                for n, folder in manifest.written_in.items()
                if n not in affected
            }
            sizes = affected + manifest.layout.touched_by(existing, self.keys[0])
            self._commit(
                merged, sizes, _Listing(manifest.layout, manifest.schema, unchanged)
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        manifest = self._listing(version)
        return self._scan(manifest, manifest.written_in)

    def layout(self) -> KeyLayout:
        """Return the table's partition layout."""
        return self._listing().layout

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that could contain the keys in ``keys_df``."""
        manifest = self._listing()
        return self._scan(manifest, manifest.layout.touched_by(keys_df, self.keys[0]))

    def difference(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows of the partitions rewritten between two versions."""
        before = self._listing(old_version)
        after = self._listing(new_version)
        rewritten = {
            part_id
            for part_id, _ in before.written_in.items() ^ after.written_in.items()
        }
        return self._scan(before, rewritten), self._scan(after, rewritten)

    def expire(self) -> None:
        """Delete directories written by this instance that the last two versions do not need."""
        recent = self._versions.newest(2)
        in_use = {
            name
            for version in recent
            for name in self._listing(version).written_in.values()
        }
        self._versions.expire(before=min(recent, default=0), besides=in_use)
