"""Spark session configuration and creation of small DataFrames without a Python worker."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_WRITE_SETTINGS = {
    # Adaptive query execution splits oversized partitions and skewed join keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Per-file overhead dominates small batches, so keep them spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # Wide rows generate methods too long for the JVM to JIT-compile, which run six times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# At this many open files, a task falls back to sorting its remaining rows and may spill to disk.
MAX_OPEN_FILES = 40

# Rows are up to 30x larger in memory than in Parquet, so Spark's 128 MB splits would not fit a
# task. The file open cost is scaled down equally to keep the same number of small files per task.
_READ_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 512 * 1024,
}

# Results never depend on these; they only make jobs faster and their output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the value of each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "costlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        values = _overrides.setdefault(
            (spark, name), {None: spark.conf.get(name, None)}
        )
        spark.conf.set(name, value)
        values[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            if len(values) == 1:
                del _overrides[spark, name]
            if (restore_value := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restore_value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    Contexts on different threads, such as streaming queries, may overlap and exit in any order.
    Overrides are visible across threads, so only use settings that do not affect results.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the library's write settings, overriding the session's values."""
    return overriding(spark, _WRITE_SETTINGS)


def small_split_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size so tasks stay small as input grows. Lower limits are preserved."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current = {name: parse_bytes(spark.conf.get(name)) for name in _READ_LIMITS}
    return overriding(
        spark, {name: str(min(current[name], _READ_LIMITS[name])) for name in current}
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Use small splits and concurrent file writers to avoid sorting rows by partition."""
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    with small_split_settings(spark), overriding(spark, writer_conf):
        yield


def batched_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery with one task per core instead of one per directory."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return overriding(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or metadata. Missing values become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
