"""Line-level CSV reading, validation and parsing.

Spark's CSV parser silently repairs invalid quoting and does not expose a row's raw line. Load jobs
must reject such lines and return them to the sender, so files are read line by line and each line
is validated before it is parsed. Large files are still split across tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import fullmatch
from quayside.operators.frames import literal_frame
from quayside.storage import files

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# The lower 33 bits of monotonically_increasing_id() hold the row number within the partition.
_ROWS_PER_PARTITION_ID = 1 << 33

# Embedded quotes are doubled. Without the second option the parser drops NUL from quoted text.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Unquoted empty fields are always null. A null sentinel that cannot occur keeps "" non-null.
_FIELD_OPTIONS = {**QUOTE_OPTIONS, "lineSep": "\n", "nullValue": "\n"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def locate_feed(spark: SparkSession, source_dir: str, feed: str) -> str:
    """Return a feed's path: the folder ``<feed>`` or ``feed=<feed>`` or the file ``<feed>.csv``."""
    for name in (feed, f"feed={feed}", f"{feed}.csv"):
        if files.exists(spark, f"{source_dir}/{name}"):
            return f"{source_dir}/{name}"
    raise FileNotFoundError(f"No feed '{feed}' in {source_dir}")


def _percent_decode(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _source_filename(path: str) -> Column:
    """Extract the filename from a ``filename=<name>`` partition folder, or else the basename."""
    partition_value = F.regexp_substr(path, F.lit("(?<=/filename=)[^/]+"))
    return _percent_decode(
        F.coalesce(_percent_decode(partition_value), F.substring_index(path, "/", -1))
    )


def strip_carriage_return(column: str) -> Column:
    """Strip one trailing carriage return, if any, and alias the result as ``rawline``."""
    stripped = F.when(
        F.endswith(column, F.lit("\r")), F.left(column, F.length(column) - 1)
    )
    return stripped.otherwise(F.col(column)).alias("rawline")


def _drop_headers(
    raw_lines: DataFrame, is_split_start: Callable[[Column], Column]
) -> DataFrame:
    """Drop the first line of each file, regardless of its content.

    Files are read in splits. ``is_split_start`` takes the split ID and flags each split's first line.
    """
    path = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    is_header = is_split_start(F.xxhash64(path, offset)) & (offset == 0)
    flagged = raw_lines.select(
        path.alias("path"), "value", is_header.alias("is_header")
    )
    return flagged.filter("NOT is_header").select(
        "path", strip_carriage_return("value")
    )


def _single_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session, raising the file open cost so that each split gets its own partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", partition_bytes)
    session.conf.set("spark.sql.sources.useV1SourceList", "text")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of LF or CRLF files as ``path`` and ``rawline``, in a single scan.

    Spark's header option uses the first non-blank line and drops all blank lines. To avoid that,
    the files are read in a session that assigns each file split its own partition, so headers can
    be identified by row number.
    """
    raw_lines = _single_split_session(spark).read.options(**_LINE_OPTIONS).text(path)
    row_number = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    lines = _drop_headers(raw_lines, lambda _: row_number == 0)
    # The union binds the result to the caller's session, while the scan keeps its own settings.
    return literal_frame(spark, [], lines.schema).limit(0).union(lines)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream data lines from files as they arrive in a folder, in the ``read_lines`` format.

    Streaming DataFrames have no row numbers, so an Arrow UDF flags the start of each split. It
    receives only the split ID of each line, never the text.
    """

    def flag_split_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = pa.array([None], pa.int64())
        for split_ids in batches:
            shifted = pa.concat_arrays([previous_id, split_ids])
            previous_id = shifted[-1:]
            yield pc.not_equal(split_ids, shifted[:-1]).fill_null(True)

    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    raw_lines = spark.readStream.options(**_LINE_OPTIONS, **options).text(folder)
    return _drop_headers(
        raw_lines, F.arrow_udf(flag_split_starts, "boolean").asNondeterministic()
    )


def from_stored_rows(df: DataFrame) -> DataFrame:
    """Convert data lines stored as ``filename`` and ``rawline`` to the ``read_lines`` format."""
    return df.select(
        F.replace(F.url_encode("filename"), F.lit("+"), F.lit("%20")).alias("path"),
        strip_carriage_return("rawline"),
    )


def with_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parse each line by position into the given string columns and add a ``malformed`` flag.

    A field may be enclosed in double quotes, with embedded quotes doubled. Any other use of quotes,
    or a wrong field count, makes the line malformed. An empty field is null unless it is quoted.
    """
    is_valid = fullmatch(
        "rawline", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}+"
    )
    schema = ", ".join(f"{name} string" for name in columns)
    fields = F.when(is_valid, F.from_csv("rawline", schema, _FIELD_OPTIONS))
    # explode() blocks predicate pushdown, so a line is parsed once however many filters use it.
    parsed = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    return parsed.select(
        "path", "rawline", F.isnull("fields").alias("malformed"), "fields.*"
    )


def with_reject_origin(lines: DataFrame) -> DataFrame:
    """Set ``filename`` and ``rawline`` for lines with a reject ``reason``; null both otherwise."""
    is_rejected = F.isnotnull("reason")
    source_columns = {"filename": _source_filename("path"), "rawline": F.col("rawline")}
    reject_columns = {
        column: F.when(is_rejected, value) for column, value in source_columns.items()
    }
    return lines.withColumns(reject_columns).drop("path")
