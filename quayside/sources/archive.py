"""Read the archive of delivered CSV files (one row per line) and restore files from it."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import join_aggregate
from quayside.sources.csv_lines import from_stored_rows, strip_carriage_return
from quayside.sources.tables import read_table
from quayside.storage import files
from quayside.storage.scratch import create_scratch_folder


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``source_csv_lines`` archive table from a data folder."""
    return read_table(spark, data_dir, "source_csv_lines", schemas.SOURCE_LINES)


def _filter_data_rows(archive: DataFrame, feeds: Collection[str]) -> DataFrame:
    return archive.filter(F.col("feed").isin(*feeds) & (F.col("lineno") > 1))


def get_archived_lines(archive: DataFrame, feed: str) -> DataFrame:
    """Return a feed's data lines, ready to be parsed without restoring its files."""
    return from_stored_rows(_filter_data_rows(archive, [feed]))


def restore_files(
    archive: DataFrame,
    feeds: Collection[str],
    source_dir: str,
    part_lines: int = 250_000,
) -> None:
    """Write the feeds' files to the new folder ``source_dir``, in the layout the load jobs expect.

    Each file becomes a folder of part files of at most ``part_lines`` lines. Each task writes its
    own input, so there is no shuffle. Fields are mapped by position, and part headers are blank.
    """
    # Write the LF of each CRLF as a prefix of the next line. Every part file then starts with a
    # blank header line, without having to identify its first row.
    line = F.concat_ws("", F.lit("\n"), strip_carriage_return("rawline"))
    (
        _filter_data_rows(archive, feeds)
        .select("feed", "filename", line)
        .write.partitionBy("feed", "filename")
        .options(lineSep="\r", maxRecordsPerFile=part_lines)
        .text(source_dir)
    )
    for feed in feeds:
        files.make_folder(archive.sparkSession, f"{source_dir}/feed={feed}")


def restore_to_scratch(
    spark: SparkSession, data_dir: str, feeds: Collection[str]
) -> str:
    """Restore feeds from ``source_csv_lines`` into a scratch folder and return that folder."""
    source_dir = create_scratch_folder(spark, "source") + "/feeds"
    restore_files(read_archive(spark, data_dir), feeds, source_dir)
    return source_dir


def deliver_new_lines(archive: DataFrame, feed: str, inbox: str) -> str:
    """Restore the lines of a feed that are not in the inbox yet, and return the path to watch.

    Each delivery is published atomically and records a high-water mark (last line number) per file.
    """
    spark = archive.sparkSession
    delivery_id = uuid.uuid4().hex
    lines = _filter_data_rows(archive, [feed])
    if any(entry.startswith("delivery-") for entry in files.list_names(spark, inbox)):
        manifests = spark.read.parquet(f"{inbox}/delivery-*/notes")
        high_water_marks = manifests.groupBy("filename").agg(
            F.max("last_line").alias("last_line")
        )
        lines = join_aggregate(lines, high_water_marks, "filename", "left")
        lines = lines.filter(F.col("lineno") > F.zeroifnull("last_line"))
    restore_files(lines, [feed], f"{inbox}/arriving-{delivery_id}/files")
    manifest = lines.groupBy("filename").agg(F.max("lineno").alias("last_line"))
    manifest.write.parquet(f"{inbox}/arriving-{delivery_id}/notes")
    files.rename(
        spark, f"{inbox}/arriving-{delivery_id}", f"{inbox}/delivery-{delivery_id}"
    )
    return f"{inbox}/delivery-*/files"
