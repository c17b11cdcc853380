"""File listing on shared storage, and scratch space for intermediate results.

Paths are resolved through the Hadoop FileSystem API, so any URI that Spark can read is supported.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from costlake.session import batched_listing_settings, create_local_df, write_settings

LOCAL_SCRATCH_VARIABLE = "COSTLAKE_LOCAL_SCRATCH"

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_NAMES_PER_PROBE = 500
_MAX_CONCURRENT_PROBES = 16

# Maps each ``materialize`` result to its scratch folder. ``release`` only deletes these folders.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the content of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_entry_names(spark: SparkSession, statuses) -> list[str]:
    """Return the entry names in a Hadoop listing, fetched from the JVM in bulk."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0")]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        _get_entry_names(spark, file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def find_existing_folders(
    spark: SparkSession, path: str, names: Sequence[str]
) -> list[str]:
    """Return the literal (non-glob) ``names`` that exist under ``path``, without listing it."""

    def probe_batch(offset: int) -> list[str]:
        # If glob alternatives contain a slash, Hadoop looks each one up instead of listing the parent.
        alternatives = ",".join(
            f"{name}/" for name in names[offset : offset + _NAMES_PER_PROBE]
        )
        file_system, pattern = _resolve(spark, f"{path}/{{{alternatives}}}")
        return _get_entry_names(spark, file_system.globStatus(pattern))

    with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
        return list(
            chain.from_iterable(
                pool.map(probe_batch, range(0, len(names), _NAMES_PER_PROBE))
            )
        )


def list_files(
    spark: SparkSession,
    path: str,
    partition_col: str,
    partition_type: DataType,
    folders: Sequence[str],
) -> DataFrame:
    """List the data files in the given ``folders`` of the table at ``path``, without opening them.

    Returns one row per file with its partition value, ``length`` and ``path``.
    """
    schema = StructType.fromDDL(_FILE_COLUMNS).add(partition_col, partition_type)
    if not folders:
        return create_local_df(spark, [], schema).select(
            partition_col, "length", "path"
        )
    with batched_listing_settings(spark):
        files_df = spark.read.load(list(folders), "binaryFile", schema, basePath=path)
    return files_df.select(partition_col, "length", "path")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or f"{warehouse_dir}/costlake-scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out. It then uses the folder that the environment
    variable ``COSTLAKE_LOCAL_SCRATCH`` names, or else its warehouse.
    """
    path = f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    with write_settings(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and store it in scratch space.

    The result survives executor loss, has its lineage truncated, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    return materialize_sequentially([rows], label)


def materialize_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize the union of one or more DataFrames with the same schema, using one job each."""
    folder = None
    for rows in dfs:
        folder = folder or create_scratch_folder(rows.sparkSession, label)
        with write_settings(rows.sparkSession):
            rows.write.mode("append").parquet(f"{folder}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch folders of ``materialize`` results; other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            file_system, hadoop_path = _resolve(df.sparkSession, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame within a ``with`` block and release it on exit."""
    materialized_df = materialize(rows, label)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block; lost partitions are recomputed."""
    with write_settings(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
