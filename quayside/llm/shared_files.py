"""Helpers for reading and writing files in shared storage directly from tasks.

Paths must be absolute and may use any scheme that PyArrow supports, such as file, hdfs, s3 or gs.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from quayside.storage import files
from quayside.storage.scratch import create_scratch_folder

_ROWS_PER_READ = 1024


def new_folder(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """Create an empty folder, in scratch space by default, and return its absolute path."""
    if folder and files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = folder or create_scratch_folder(spark, purpose)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def publish(path: str, content: bytes | memoryview | pa.Buffer) -> None:
    """Write a file atomically, so that task retries never expose a partial file."""
    file_system, target = _resolve(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve(path)
    return file_system.open_input_file(location)


def read_parquet_batches(path: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield small record batches from one Parquet file, preserving row order."""
    with open_file(path) as source:
        reader = pq.ParquetFile(source, buffer_size=1 << 20)
        yield from reader.iter_batches(
            _ROWS_PER_READ, columns=columns, use_threads=False
        )


def memory_map(path: str) -> pa.Buffer:
    """Memory-map an immutable file so that workers on the same machine share its pages.

    Remote files are first cached in the executor's ``SparkFiles`` directory.
    """
    file_system, location = _resolve(path)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_key = hashlib.sha256(path.encode()).hexdigest()
        location = os.path.abspath(SparkFiles.get(cache_key))
        if not os.path.exists(location):
            with open_file(path) as source:
                publish(location, source.read_buffer())
    with pa.memory_map(location) as mapped:
        return mapped.read_buffer()
