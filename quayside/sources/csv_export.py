"""Write and read reports as standard CSV, with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.csv_lines import QUOTE_OPTIONS
from quayside.storage import files
from quayside.storage.snapshots import SUCCESS_MARKER_OPTIONS, VersionedOutput

# By default Spark trims whitespace and escapes quotes with a backslash.
_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_report(df: DataFrame, folder: str) -> None:
    """Write a CSV report to ``folder``, which must not exist yet.

    Every part file has a header, and reading the parts in filename order preserves row order. Null
    is written as an empty field and the empty string as two double quotes.
    """
    df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(folder)


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report``."""
    # Unquoted empty fields are always null. A random null sentinel preserves quoted empty strings.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST", pathGlobFilter="part-*")


class ReportExport:
    """A recurring report export to the folder ``<export_dir>/<name>``.

    Each export is written to a sibling staging folder and swapped in only once complete. The
    previous export is archived under ``<export_dir>/_replaced/<name>``. Unrelated files in the
    export folder are preserved.
    """

    def __init__(self, spark: SparkSession, export_dir: str, name: str):
        self._spark = spark
        self._export_dir = export_dir
        self._name = name

    def folder(self) -> str:
        """Return the folder containing the current export."""
        return f"{self._export_dir}/{self._name}"

    def replace(self, df: DataFrame) -> None:
        """Replace the current export with ``df``."""
        spark, current_dir = self._spark, self.folder()
        staging_dir = f"{self._export_dir}/_{self._name}-{uuid.uuid4().hex}"
        write_report(df, staging_dir)
        _, backup_dir = VersionedOutput(
            spark, f"{self._export_dir}/_replaced/{self._name}"
        ).new_folder()
        if files.exists(spark, current_dir):
            files.rename(spark, current_dir, backup_dir)
        files.rename(spark, staging_dir, current_dir)
        for name in files.list_names(spark, backup_dir):
            if not name.startswith(("part-", "_SUCCESS")):
                files.rename(spark, f"{backup_dir}/{name}", f"{current_dir}/{name}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export."""
        return read_report(self._spark, self.folder(), schema)
