"""Versioned output directories that become visible only once committed."""

import logging
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.frames import literal_frame
from quayside.storage import files

log = logging.getLogger(__name__)

# Write options that force a _SUCCESS marker, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_FOLDER_PATTERN = re.compile(r"(?P<version>\d+)(-retry-\w+)?")


class VersionedOutput:
    """A versioned output location that supports one writer at a time.

    Each write goes to its own directory and supersedes earlier versions on commit, so an
    interrupted job never affects readers. A write is committed once its directory contains the
    ``marker`` file. An instance can expire only the directories that it allocated.
    """

    def __init__(self, spark: SparkSession, folder: str, marker: str = "_SUCCESS"):
        self.spark = spark
        self.folder = folder
        self._marker = marker
        self._own: dict[str, int] = {}

    def _attempts(self) -> list[tuple[int, str]]:
        """List the version and path of every write attempt, newest first."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        attempts = ((int(m["version"]), f"{self.folder}/{m[0]}") for m in matches if m)
        return sorted(attempts, reverse=True)

    def complete(
        self, after: int = -1, up_to: int | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield the version and path of committed writes in ``(after, up_to]``, newest first."""
        for version, path in self._attempts():
            in_range = version > after and (up_to is None or version <= up_to)
            if in_range and files.exists(self.spark, f"{path}/{self._marker}"):
                yield version, path

    def newest(self, limit: int) -> list[int]:
        """Return up to ``limit`` committed versions, newest first."""
        return [version for version, _ in islice(self.complete(), limit)]

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.newest(1), default=None)

    def path(self, version: int | None = None) -> str:
        """Return the path of a committed version, defaulting to the latest."""
        matches = (
            self.complete() if version is None else self.complete(version - 1, version)
        )
        if latest := next(matches, None):
            return latest[1]
        raise FileNotFoundError(f"No such complete version in {self.folder}")

    def new_folder(self, version: int | None = None) -> tuple[int, str]:
        """Allocate an unused path for the given or next version and return ``(version, path)``."""
        attempted_versions = [v for v, _ in self._attempts()]
        if version is None:
            version = max(attempted_versions, default=0) + 1
        retry_suffix = (
            f"-retry-{uuid.uuid4().hex[:8]}" if version in attempted_versions else ""
        )
        name = f"{version:08d}{retry_suffix}"
        self._own[name] = version
        return version, f"{self.folder}/{name}"

    def expire(self, before: int, besides: Collection[str] = ()) -> None:
        """Delete this instance's directories below version ``before``, unless in ``besides``."""
        for name, version in list(self._own.items()):
            if version < before and name not in besides:
                files.remove_own_folder(self.spark, f"{self.folder}/{name}")
                del self._own[name]


class Snapshots(VersionedOutput):
    """Versioned snapshots of a Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._schema: StructType | None = None

    def declare(self, schema: StructType) -> None:
        """Set the schema so that reads before the first write return an empty DataFrame."""
        self._schema = schema

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` as the given or next version and return the version number."""
        version, path = self.new_folder(version)
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
        log.info("Stored %s", path)
        self._schema = df.schema
        return version

    def _read(self, *paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        if version is None and self._schema and self.latest() is None:
            return literal_frame(self.spark, [], self._schema)
        return self._read(self.path(version))

    def read_range(self, after: int, up_to: int) -> DataFrame:
        """Read the non-empty version range ``(after, up_to]``, using one write per version."""
        return self._read(*dict(self.complete(after, up_to)).values())


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the latest version of the table in ``folder`` and read it back."""
    table = Snapshots(df.sparkSession, folder)
    return table.read(table.write(df))
