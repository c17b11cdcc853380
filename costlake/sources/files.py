"""Distributed listing and reading of raw files.

Spark's built-in file sources ignore names starting with ``_`` or ``.``, skip empty files and hold
the full listing on the driver. Here the listing is a DataFrame. Tasks access files through
PyArrow, so the files must be on a shared mount, HDFS, S3 or another store that PyArrow supports.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from costlake.schema import BOOLEAN, STRING, struct
from costlake.session import create_local_df, get_shuffle_partitions
from costlake.shipping import ship_package
from costlake.storage import materialize, qualify_path

_ENTRY_SCHEMA = struct(file_name=STRING, is_folder=BOOLEAN)
_CONTENT_SCHEMA = "file_name string, content binary"
_BATCH_BYTES = 8 * 1024 * 1024


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def find_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """List each ``file_name`` relative to ``folder``, using one job per directory level."""
    ship_package(spark)
    list_entries = partial(_list_entries, qualify_path(spark, folder))
    folders = create_local_df(spark, [{"file_name": ""}], _ENTRY_SCHEMA)
    files_by_level = []
    while True:
        entries = materialize(
            folders.mapInArrow(list_entries, _ENTRY_SCHEMA), "listing"
        )
        files_by_level.append(entries.where("NOT is_folder").select("file_name"))
        if not recursive or entries.where("is_folder").isEmpty():
            return reduce(DataFrame.union, files_by_level)
        folders = entries.where("is_folder").repartition(
            get_shuffle_partitions(spark), "file_name"
        )


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_name`` in ``folder`` into a ``content`` string, which must be under 2 GB."""
    spark = files.sparkSession
    ship_package(spark)
    repartitioned = files.repartition(get_shuffle_partitions(spark), "file_name")
    contents = repartitioned.mapInArrow(
        partial(_read_contents, qualify_path(spark, folder)), _CONTENT_SCHEMA
    )
    return contents.withColumn("content", contents["content"].cast(STRING))


def _iter_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (name for batch in batches for name in batch["file_name"].to_pylist())


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each input folder. Folder names have a trailing slash."""
    file_system, root = resolve_filesystem(uri)
    for folder in _iter_file_names(batches):
        entries = file_system.get_file_info(FileSelector(f"{root}/{folder}"))
        folder_flags = [entry.type == FileType.Directory for entry in entries]
        names = [
            folder + entry.base_name + "/" * is_folder
            for entry, is_folder in zip(entries, folder_flags)
        ]
        yield pa.record_batch([names, folder_flags], to_arrow_schema(_ENTRY_SCHEMA))


def _read_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(uri)
    buffer, buffered_bytes = [], 0
    for name in _iter_file_names(batches):
        with file_system.open_input_stream(f"{root}/{name}", compression=None) as file:
            buffer.append({"file_name": name, "content": file.read()})
        buffered_bytes += len(name) + len(buffer[-1]["content"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
